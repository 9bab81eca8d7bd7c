import pytest

SCHEMA = "doc_id long, text string, source string, extra.column string, `Row` int".replace("extra.column", "`extra.column`")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text, source); the other columns have awkward names."""
    def build(rows):
        return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: NULLs, blanks, repeats, equal ids, and one very long text."""
    line = "the quick brown fox jumps over the lazy dog near the old river bank"
    long = " ".join(f"word{k % 4001}" for k in range(60_000))
    return [(1, line, "a"), (2, line, "a"), (2, line, "a"), (3, None, "a"), (4, "", None), (None, "\n \t", "b"),
            (5, long, "b"), (6, line + " today", None), (7, "one two three", "c"), (None, line, None)]
