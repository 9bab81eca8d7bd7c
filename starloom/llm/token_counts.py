"""Exact token counts of a corpus for every context limit.

Documents are encoded once and summed up by their length in tokens. From this
histogram, running sums answer what any context limit would keep: documents that
fit, tokens left after truncation, and quantiles of length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.workspace import Workspace

# How the rank file's vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 4096


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """A byte-pair encoder from the content of a rank file (base64 token, rank per line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_length(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Number of tokens of a text; NULL and empty texts have none.

    The rank file is read where the job is started and sent to the tasks once."""
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoder(ranks.value)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_table(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, read as a context limit.

    Columns: context_limit, n_docs (of just this length), docs_within and docs_beyond
    the limit, share_within (so the smallest limit with a share of at least q is the
    q-quantile), tokens_from (tokens in documents of this length or longer),
    truncated_tokens (what is left when every document is cut at the limit) and
    total_tokens. Running sums go block by block of lengths, then over the sums of
    blocks, so no task sorts all lengths. An empty table gives an empty result."""
    counts = lengths.groupBy(F.col(length).alias("context_limit")).agg(F.count("*").alias("n_docs"))
    counts = Workspace.fresh(lengths.sparkSession, "token-counts").stash(
        counts.withColumn("tokens", F.col("context_limit") * F.col("n_docs"))
        .withColumn("block", F.floor(F.col("context_limit") / _BLOCK)), "histogram")
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        F.col("block").alias("of"), F.coalesce(F.sum("d").over(later_blocks), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later_blocks), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("total_tokens"))
    onwards = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = counts.join(blocks, F.col("block") == F.col("of")).select(
        "context_limit", "n_docs", "all_docs", "total_tokens",
        (F.col("later_docs") + F.sum("n_docs").over(onwards)).alias("docs_from"),
        (F.col("later_tokens") + F.sum("tokens").over(onwards)).alias("tokens_from"))
    beyond = F.col("docs_from") - F.col("n_docs")
    return suffix.select(
        "context_limit", "n_docs", (F.col("all_docs") - beyond).alias("docs_within"), beyond.alias("docs_beyond"),
        ((F.col("all_docs") - beyond) / F.col("all_docs")).alias("share_within"), "tokens_from",
        (F.col("total_tokens") - F.col("tokens_from") + F.col("context_limit") * F.col("docs_from")).alias("truncated_tokens"),
        "total_tokens")
