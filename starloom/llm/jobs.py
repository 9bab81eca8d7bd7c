"""Corpus jobs: each applies one operator to a folder of corpus tables.

Every job takes a session and a folder with ``<table>.parquet`` tables and returns a
DataFrame. The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs that
take a DataFrame work on its rows instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (class_model, decontamination, line_dedup, mixing, near_duplicates, periodic_runs, prefix_trie,
                          pseudonyms, quality_classifier, quality_rules, sharding, token_counts, toxicity)
from starloom.operators.workspace import Workspace

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
# Names the setting with the secret key for pseudonyms, and the key for trial runs without one.
PSEUDONYM_KEY = "spark.starloom.pseudonymKey"
TRIAL_KEY = "a key for trials, not a secret"
RANK_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """A document's fold, from its id alone, so that labels can be held out for good."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict for every document, learned on two of three folds of the labels.

    Columns: doc_id, held_out (labels of this fold were not learned), score, predicted."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, the text's own verdict and, with its source's, whether to keep the document."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge(docs, carry=["doc_id"]).select("doc_id", "verdict.*")


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal values replaced: doc_id, text, n_replaced.

    The key is ``key`` or the one in the session's settings; only a local session may go without."""
    key = key or spark.conf.get(PSEUDONYM_KEY, None)
    if key is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{PSEUDONYM_KEY} must hold a secret key")
    key = (key or TRIAL_KEY).encode()
    docs = table(spark, folder, "documents").select("doc_id", pseudonyms.pseudonymized(F.col("text"), key).alias("new"))
    return docs.select("doc_id", "new.text", "new.n_replaced")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, shards even to a row.

    Columns: doc_id, size (bytes of text plus one), text_crc32, law, shard, slot,
    grown_shard (NULL: where a document goes depends on the other rows, too)."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_evenly(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def boilerplate_free_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page without the lines its site repeats on many pages."""
    pages = table(spark, folder, "pages")
    return line_dedup.drop_boilerplate(pages, "page_id", line_dedup.host_of(F.col("url")), line_dedup.html_lines(F.col("html")))


def token_length_table(spark: SparkSession, folder: str) -> DataFrame:
    """For every document length in tokens: what a context limit of that length keeps.

    The vocabulary is read from the folder that TOKENIZER_DIR names."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = table(spark, folder, "documents")
    return token_counts.length_table(docs.select(token_counts.token_length(spark, F.col("text"), rank_file).alias("n_tokens")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids,
    comma-joined), contaminated."""
    found = decontamination.passages(F.col("text"), table(spark, folder, "benchmark"))
    docs = table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return docs.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                       decontamination.is_contaminated(F.col("found")).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict for every document, learned on four of five folds of the labels.

    Columns: doc_id, held_out (labels of this fold were not learned), score, predicted."""
    docs = table(spark, folder, "documents").select(
        "doc_id", quality_classifier.statistics_column(F.col("text")).alias("statistics"))
    docs = Workspace.fresh(spark, "quality-scores").stash(docs, "statistics")
    held_out = _fold(5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality_classifier.fit(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, so that sources reach their weights.

    Columns: doc_id, size, source_size, target (of its source), taken."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: doc_id, fingerprint, component_id."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """What periodic runs each document has, with checksums of all of them and of the text left without repeats.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (length by period,
    in thousandths) of the longest run; runs_sha256, collapsed_sha256."""
    found = docs.select("doc_id", periodic_runs.collapse(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix that conversations share or have, what it saves to keep it once, and who ends there.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256 (of the ids of conversations that end there)."""
    nodes, ended = prefix_trie.prefix_trie(turns, conversations)
    nodes = nodes.join(prefix_trie.id_digests(ended), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a class-based language model of nine tenths of them.

    Columns: doc_id, held_out (not learned), n_tokens, n_known, train_tokens, base_score
    (by single words), score (by the class model), both as log10 of a probability."""
    docs = table(spark, folder, "documents")
    held_out = _fold(10) == 0
    return class_model.likelihoods(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
