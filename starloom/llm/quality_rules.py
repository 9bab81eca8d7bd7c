"""Quality rules for documents and for the hosts they come from.

A document fails on its own text when it is too short or repeats itself. Hosts
are judged by how often their documents fail: the failure rate of each host is
shrunk towards the rate of the whole corpus by a beta prior fitted to all hosts,
so a host with three bad pages out of three is not condemned on little evidence,
while one with thousands is. Documents of a condemned host go, too.

Everything is column expressions: the text never leaves the row it is in, and
only one small row per document or host is grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import free_name, let, only, quoted, words
from starloom.operators.workspace import Workspace

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
MAX_HOST_FAILURE_RATE = 0.8
# The prior counts as this many documents at most: hosts that differ by no more
# than chance would otherwise give it infinite weight.
MAX_PRIOR_STRENGTH = 1e6


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more.

    Windows are compared by a 64-bit hash. Sorting (hash, position) pairs puts
    equal windows side by side; their positions in order then give the number of
    words covered, each counted once."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            twin = F.filter(p, lambda x, k: (F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
                                             | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))))
            return F.sort_array(F.transform(twin, lambda x: x["i"]))

        return F.aggregate(
            let(pairs, starts),
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    def of(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) > window, let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return let(tokens, of)


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (bigint)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = {
        "n_words": lambda w: F.size(w),
        "word_chars": lambda w: F.char_length(F.array_join(w, "")),
        "n_symbols": lambda w: F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": lambda w: let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words,
    }
    return let(words(text), lambda w: F.struct(*[f(w).cast("long").alias(k) for k, f in measured.items()]))


def fails(stats: Column) -> Column:
    """True for a text that is too short or repeats too many of its words."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def host_rates(docs: DataFrame, host: str, failed: str, work: Workspace) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the corpus prior.

    The prior's mean is the failure rate of all documents. Its strength comes from
    how much more the hosts differ than documents drawn at that rate would. Hosts
    are summed before anything is shuffled; the prior is one row. Columns: host,
    n_docs, n_failed, failure_rate. Documents without a host are left out."""
    hosts = (docs.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")))
    hosts = work.stash(hosts, "hosts")
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_docs").alias("n"), F.sum("n_failed").alias("f"),
        F.sum(F.col("n_docs").cast("double") ** 2).alias("nn"),
        F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_docs")).alias("ff")).first()
    mean, strength = fit_prior(total["hosts"], total["n"] or 0, total["f"] or 0, total["nn"] or 0.0, total["ff"] or 0.0)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength)))


def fit_prior(hosts: int, n: int, failed: int, sum_n2: float, sum_f2_n: float) -> tuple[float, float]:
    """Mean and strength (alpha + beta) of the beta prior, by moments.

    ``sum_n2`` is the sum of squared host sizes, ``sum_f2_n`` that of squared
    failures over size."""
    if not n:
        return 0.0, 1.0
    mean = failed / n
    noise = mean * (1 - mean)
    spread = sum_f2_n - n * mean * mean - (hosts - 1) * noise
    room = n - sum_n2 / n
    if noise == 0 or room <= 0 or spread <= 0:
        return mean, MAX_PRIOR_STRENGTH
    return mean, min(MAX_PRIOR_STRENGTH, max(1.0, noise * room / spread - 1))


def judge(docs: DataFrame, text: str = "text", host: str = "source", carry: list[str] | None = None,
          max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The columns named in ``carry`` (all by default) and one struct column, last, with the verdict.

    The struct holds the text statistics, ``base_failed`` (the text fails by
    itself), ``host_failure_rate`` (NULL without a host) and ``kept``. NULL and
    empty texts have no words and fail; documents without a host are judged by
    their text alone; equal rows get equal verdicts; an empty table gives an empty
    result. Texts are measured once; the result is written before hosts are
    counted, so that counting reads two small columns, and the counts per host are
    written, so that Spark knows their size when it joins them."""
    carry = docs.columns if carry is None else carry
    verdict, at, bad, at_rates, rate_name = (
        free_name(docs, x) for x in ("verdict", "host_key", "failed", "rated_host", "host_rate"))
    measured = docs.select(*[F.col(quoted(c)) for c in carry], F.col(quoted(host)).alias(at),
                           text_statistics(F.col(quoted(text))).alias(verdict))
    work = Workspace.fresh(docs.sparkSession, "quality-rules")
    measured = work.stash(measured.withColumn(bad, fails(F.col(verdict))), "measured")
    rates = host_rates(measured, at, bad, work).select(F.col("host").alias(at_rates),
                                                  F.col("failure_rate").alias(rate_name))
    rate = F.col(rate_name)
    return measured.join(rates, F.col(at) == F.col(at_rates), "left").select(
        *[F.col(quoted(c)) for c in carry],
        F.struct(f"{verdict}.*", F.col(bad).alias("base_failed"), rate.alias("host_failure_rate"),
                 (~F.col(bad) & (F.coalesce(rate, F.lit(0.0)) <= max_host_failure_rate)).alias("kept")).alias(verdict))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass both their own rules and those of their host."""
    judged = judge(docs, text, host)
    return only(judged.where(F.col(judged.columns[-1])["kept"]), docs.columns)
