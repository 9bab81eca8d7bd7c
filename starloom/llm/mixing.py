"""Mixing sources of text to target weights.

Each source should give its weighted share of the words of the whole corpus, but no
text may be seen more than ``max_epochs`` times. Shares fill up like basins under one
rising water level: a source that reaches its limit stays there, and what it cannot
take raises the level of the others, in proportion to their weights.

A source whose target is 2.4 times its size is taken twice as a whole, and documents
in a seeded random order make up the remaining 0.4. Where the next one does not fit,
some later, shorter ones fill the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import free_name, only, quoted, words
from starloom.operators.workspace import Workspace

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 20240229
_BUCKET_BITS = 12
# Documents tried per source and power of two of their size, to fill the gap at the end.
TRIED = 16


def size_in_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def _order(doc_id: Column, seed: int) -> Column:
    """The seeded order in which documents fill up a source."""
    return F.xxhash64(F.lit(seed), doc_id)


def water_fill(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, in words.

    Sources in code-point order, NULL last, weigh ``weights`` in turn. Sorted by the
    level at which each reaches its limit, the sources that stay at it come first;
    the level of the rest follows from running sums. There is one row per source."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    sized = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    cap = max_epochs * F.col("source_size")
    by_level = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    upto = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    filled = sized.select(
        "source", "source_size", "weight", cap.alias("cap"),
        (F.sum("source_size").over(everything) - (F.sum(cap).over(upto) - cap)).alias("left_over"),
        (F.sum("weight").over(everything) - (F.sum("weight").over(upto) - F.col("weight"))).alias("open_weight"))
    level = F.col("left_over") / F.col("open_weight")
    # The first source whose limit lies above the level at its turn stops the rise; later
    # turns would give lower levels.
    final = filled.withColumn("level", F.max(F.when(level <= F.col("cap") / F.col("weight"), level)).over(everything))
    return final.select("source", "source_size",
                        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).cast("double").alias("target"))


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: source_size, target and ``take``: whole repetitions and where the fraction ends.

    ``sizes`` (source, size, turn) must be a written table. ``turn`` orders documents
    within a source. The order is cut into buckets, whose sums tell in which one the
    fraction ends; only that bucket is sorted. Then shorter documents beyond the end fill
    the gap, the longest that fits first, and at last one that fits by half or more."""
    bucket = F.shiftrightunsigned("turn", 64 - _BUCKET_BITS)
    sums = sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    work = Workspace.fresh(sizes.sparkSession, "mix")
    sums = work.stash(sums, "sums")
    plan = water_fill(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("long")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = work.stash(plan, "targets")
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (sums.withColumn("through", F.sum("size").over(running)).alias("s")
            .join(plan.alias("p"), F.expr("s.source <=> p.source and through - s.size <= rest and through > rest"))
            .select("s.source", "bucket", (F.col("rest") - (F.col("through") - F.col("s.size"))).alias("room")))
    ends = work.stash(ends, "ends")
    inside = sizes.withColumn("bucket", bucket).alias("d").join(
        ends.alias("e"), F.expr("d.source <=> e.source and d.bucket = e.bucket")).select("d.source", "turn", "size", "room")
    before = Window.partitionBy("source").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = inside.withColumn("through", F.sum("size").over(before)).where("through <= room")
    last = taken.groupBy(F.col("source").alias("of")).agg(F.max("turn").alias("last_inside"), F.max("through").alias("filled"))
    ends = (ends.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("cut"), F.col("bucket").alias("cut_bucket"), "last_inside",
                    (F.col("room") - F.coalesce("filled", F.lit(0))).alias("gap")))
    ends = work.stash(ends, "cuts")
    beyond = sizes.withColumn("bucket", bucket).join(ends, F.col("source").eqNullSafe(F.col("cut"))).where(
        "size > 0 and size < 2 * gap and (bucket > cut_bucket or bucket = cut_bucket and (last_inside is null or turn > last_inside))")
    # Rows of equal turn are taken alike.
    beyond = beyond.groupBy("source", "gap", "turn").agg(F.sum("size").alias("size"))
    tried = Window.partitionBy("source", F.floor(F.log2("size"))).orderBy("turn")
    more = (beyond.withColumn("nth", F.row_number().over(tried)).where(F.col("nth") <= TRIED)
            .groupBy(F.col("source").alias("of")).agg(_fill_gap(F.first("gap"), F.collect_list(F.struct("size", "turn"))).alias("more")))
    return work.stash(
        plan.join(ends, F.col("source").eqNullSafe(F.col("cut")), "left")
        .join(more, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", F.struct("whole", F.col("cut_bucket").alias("bucket"), "last_inside", "more").alias("take")), "plan")


def _fill_gap(gap: Column, tried: Column) -> Column:
    """Turns of the documents (size, turn) that fill ``gap``, longest first, then the shortest if it comes closer."""
    start = F.struct(gap.cast("double").alias("gap"), F.array().cast("array<bigint>").alias("turns"))
    filled = F.aggregate(F.sort_array(tried, asc=False), start, lambda s, d: F.when(
        d["size"] <= s["gap"], F.struct((s["gap"] - d["size"]).alias("gap"), F.array_append(s["turns"], d["turn"]).alias("turns"))).otherwise(s))
    shortest = F.array_min(F.filter(tried, lambda d: ~F.array_contains(filled["turns"], d["turn"])))
    return F.when(shortest["size"] < 2 * filled["gap"], F.array_append(filled["turns"], shortest["turn"])).otherwise(filled["turns"])


def _copies(turn: Column, take: Column) -> Column:
    """How often a document is taken, by its turn and its source's plan."""
    bucket = F.shiftrightunsigned(turn, 64 - _BUCKET_BITS)
    more = (bucket < take["bucket"]) | ((bucket == take["bucket"]) & (turn <= take["last_inside"]))
    filling = F.array_contains(take["more"], turn)
    return take["whole"] + (F.coalesce(more, F.lit(False)) | F.coalesce(filling, F.lit(False))).cast("long")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every document.

    ``taken`` is the number of words the mix takes, repeats counted. NULL and empty
    texts have size 0; NULL is a source of its own; rows of one id in one source are
    taken alike; an empty table gives an empty result."""
    sized = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(source)).alias("source"),
                        size_in_words(F.col(quoted(text))).alias("size"), _order(F.col(quoted(doc_id)), seed).alias("turn"))
    sized = Workspace.fresh(docs.sparkSession, "mix").stash(sized, "sizes")
    plan = plan_mix(sized, weights, max_epochs)
    return sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies(F.col("turn"), F.col("take"))).alias("taken"))


def repeat_to_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; rows taken zero times go."""
    turn = _order(F.col(quoted(doc_id)), seed)
    sized = docs.select(F.col(quoted(source)).alias("source"), size_in_words(F.col(quoted(text))).alias("size"), turn.alias("turn"))
    plan = plan_mix(Workspace.fresh(docs.sparkSession, "mix").stash(sized, "sizes"), weights, max_epochs)
    key, times = free_name(docs, "mix_source"), free_name(docs, "times")
    plan = plan.select(F.col("source").alias(key), F.col("take").alias(times))
    joined = docs.join(plan, F.col(quoted(source)).eqNullSafe(F.col(key)), "left")
    copies = _copies(turn, F.col(times)).cast("int")
    return only(joined.withColumn(times, F.explode(F.array_repeat(F.lit(0), copies))), docs.columns)
