"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than blank, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, which may use it often.

    Without it, an expression named inside a lambda is evaluated again for every
    element the lambda visits."""
    return F.transform(F.array(value), body)[0]


def quoted(name: str) -> str:
    """A column name that is safe in ``F.col``, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def only(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with just these columns, whatever characters their names hold."""
    return df.select(*[F.col(quoted(c)) for c in columns])
