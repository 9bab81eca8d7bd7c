"""Resolving raw codes through code lists.

A raw code matches a code-list entry when the two are equal ignoring case and
trailing blanks; leading blanks count. The entry's own code and description are
output, so a matched code comes out in its canonical spelling and an unknown
code comes out NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.spec import CodeLookup


def code_key(c: Column) -> Column:
    """Comparison form of a code: trailing blanks dropped, lower case."""
    return F.lower(F.rtrim(c))


def code_list(ref_codes: DataFrame, code_set: str, code_out: str, description_out: str | None,
              key_name: str) -> DataFrame:
    """One code set as a lookup table ``(key_name, code_out[, description_out])``."""
    cols = [code_key(F.col("code")).alias(key_name), F.col("code").alias(code_out)]
    if description_out:
        cols.append(F.col("description").alias(description_out))
    return ref_codes.where(F.col("code_set") == code_set).select(*cols)


def resolve_codes(df: DataFrame, ref_codes: DataFrame, lookups: Iterable[CodeLookup]) -> DataFrame:
    """Replace raw code columns by their code-list entry (NULL when none matches).

    A code list below Spark's broadcast threshold makes each lookup a map-side
    hash join with no shuffle of ``df``."""
    out = df
    for i, lk in enumerate(lookups):
        key = f"_code_key_{i}"
        raw = f"_raw_code_{i}"
        out = out.withColumnRenamed(lk.raw, raw)
        drop = [c for c in (lk.code_out, lk.description_out) if c and c in out.columns]
        out = out.drop(*drop)
        table = code_list(ref_codes, lk.code_set, lk.code_out, lk.description_out, key)
        out = out.join(table, code_key(F.col(raw)) == F.col(key), "left").drop(key, raw)
    return out
