"""A class-based bigram language model, and how likely it finds each document.

Words that keep similar company share a class. A word is as likely as its class is after
the class before it, times the word's share in its class:

    P(word | word before) = P(class | class before) * P(word | class)

Classes come from exchange clustering. The most frequent words start in classes of their
own and all others in one; then words go, from frequent to rare, to the class that makes
the classes of their neighbours likeliest. A band of words moves at a time, each word for
itself, so that moves are worked out side by side. Every text that is learned counts.

Texts are read once. Chunks of documents are kept as numbers with the list of their
words, and a word's count is sent only to the chunks that hold it, so neither texts nor
the whole vocabulary travel. Only what has a fixed size is collected or broadcast: words
share ``CODES`` codes by hash, and each code has one class.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import quoted
from starloom.operators.workspace import Workspace

CLASSES = 64
CODES = 1 << 19
# Sums for so many codes and neighbours are worked out together.
BLOCK = (1 << 13) * 2 * CLASSES
# Bands of codes by rank of frequency, and the order in which they are exchanged.
BANDS = (CLASSES, 1 << 10, 1 << 14)
EXCHANGES = (1, 2, 1, 2, 3)
CHUNK_TOKENS = 3 << 19
# A file of chunks is read as one batch, so this bounds the memory of a task.
CHUNKS_PER_FILE = 2
END = ""  # the token that ends a document; no word is empty
# Added to each count: for words of the plain unigram model, and for class transitions.
UNIGRAM_EXTRA = 0.1
TRANSITION_EXTRA = 8.0
HASH_SEED = 42  # as in the SQL function xxhash64

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Documents (id, text, learned) as chunks: one row for every ``size`` tokens."""
    ids, learned, lengths = [], [], []
    tokens = array("i")
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__

    def chunk() -> pd.DataFrame:
        at = np.array(tokens, np.int32)
        counts = np.bincount(at[np.repeat(learned, lengths)], minlength=len(number))
        codes = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) % CODES for w in number), np.int32, len(number))
        row = [list(ids), np.array(learned), np.array(lengths, np.int64), at, [w.decode() for w in number], codes, counts]
        return pd.DataFrame({name: [value] for name, value in zip(
            ("ids", "learned", "lengths", "tokens", "words", "codes", "counts"), row)})

    for batch in batches:
        for i, text, learn in zip(batch["id"].astype(object), batch["text"], batch["learned"]):
            words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
            words.append(END.encode())
            tokens.extend(map(number.__getitem__, words))
            ids.append(None if pd.isna(i) else i)
            learned.append(bool(learn))
            lengths.append(len(words))
            if len(tokens) >= size:
                yield chunk()
                for held in (ids, learned, lengths, number):
                    held.clear()
                del tokens[:]
    if ids:
        yield chunk()


def _learned_codes(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the learned tokens of a batch of chunks, and of the tokens before them."""
    end = xxhash.xxh64_intdigest(END.encode(), HASH_SEED) % CODES
    codes = [np.empty(0, np.int32)]
    for row in batch.itertuples():
        codes.append(row.codes[row.tokens[np.repeat(row.learned, row.lengths)]])
    now = np.concatenate(codes)
    return now, np.concatenate([np.array([end], np.int32), now[:-1]]) if len(now) else now


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs besides the counts of words."""

    classes: np.ndarray  # of each code
    transitions: np.ndarray  # log10 P(class | class before), the class before first
    mass: np.ndarray  # of each class: the counts of its words, less the discount
    discount: float
    unknown: float  # probability of a word that was not learned
    n_tokens: int
    n_words: int

    def log10(self, counts: np.ndarray, codes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 probability of tokens, given their counts and codes and the codes before them."""
        now = self.classes[codes]
        with np.errstate(divide="ignore", invalid="ignore"):
            known = (np.log10(1 - self.unknown) + self.transitions[self.classes[before], now]
                     + np.log10((counts - self.discount) / self.mass[now]))
        return np.where(counts > 0, known, np.log10(self.unknown))

    def unigram_log10(self, counts: np.ndarray) -> np.ndarray:
        """The same from word counts alone, ``UNIGRAM_EXTRA`` added to each."""
        return np.log10((counts + UNIGRAM_EXTRA) / (self.n_tokens + UNIGRAM_EXTRA * (self.n_words + 1)))


def _transitions(chunks: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each, the class before first."""
    held = chunks.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            now, before = _learned_codes(batch)
            total += np.bincount(held.value[before].astype(np.int64) * CLASSES + held.value[now], minlength=len(total))
        yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})

    found = (chunks.select("learned", "lengths", "tokens", "codes").mapInPandas(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(CLASSES * CLASSES)
    total[found["pair"].to_numpy(np.int64)] = found["n"]
    return total.reshape(CLASSES, CLASSES)


def _exchange(chunks: DataFrame, classes: np.ndarray, moving: np.ndarray, rare: bool) -> np.ndarray:
    """``classes`` after the codes marked ``moving`` went where their neighbours are likeliest.

    Of ``rare`` words, by far the most, only the words before them are asked."""
    seen = _transitions(chunks, classes) + 0.5
    after = np.log(seen / seen.sum(1, keepdims=True))
    before = np.log(seen / seen.sum(0, keepdims=True)).T
    likelihood = np.concatenate([before, after], axis=1)  # of a neighbour's side and class, for each class
    held = chunks.sparkSession.sparkContext.broadcast((classes, moving, rare))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, moving, rare = held.value
        for batch in batches:
            now, before = _learned_codes(batch)
            sides = [now[moving[now]] * 2 * CLASSES + classes[before[moving[now]]]]
            if not rare:
                sides.append(before[moving[before]] * 2 * CLASSES + CLASSES + classes[now[moving[before]]])
            key, n = np.unique(np.concatenate(sides), return_counts=True)
            yield pd.DataFrame({"block": key // BLOCK, "key": key, "n": n})

    def choose(block: pd.DataFrame) -> pd.DataFrame:
        first = int(block["block"].iloc[0]) * BLOCK
        counts = np.bincount(block["key"] - first, block["n"], BLOCK).reshape(-1, 2 * CLASSES)
        met = np.flatnonzero(counts.any(1))
        return pd.DataFrame({"code": first // (2 * CLASSES) + met, "class": (counts[met] @ likelihood.T).argmax(1)})

    counted = chunks.select("learned", "lengths", "tokens", "codes").mapInPandas(neighbours, "block int, key int, n int")
    summed = counted.repartition("block").groupBy("block", "key").agg(F.sum("n").alias("n"))
    chosen = summed.groupBy("block").applyInPandas(choose, "code int, class byte").toPandas()
    out = classes.copy()
    out[chosen["code"]] = chosen["class"]
    return out


def _fit(chunks: DataFrame, vocabulary: DataFrame) -> ClassModel:
    """Classes and probabilities from all learned texts. ``vocabulary`` has word and n."""
    by_code = vocabulary.groupBy(F.pmod(F.xxhash64("word"), F.lit(CODES)).cast("int").alias("code")).agg(
        F.sum("n").alias("n"), F.count("*").cast("int").alias("words")).toPandas()
    once, twice = vocabulary.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    n, words = np.zeros(CODES, np.int64), np.zeros(CODES, np.int64)
    n[by_code["code"]], words[by_code["code"]] = by_code["n"], by_code["words"]
    order = np.argsort(-n, kind="stable")
    band = np.empty(CODES, np.int8)
    band[order] = np.searchsorted(BANDS, np.arange(CODES), "right")
    classes = np.full(CODES, CLASSES - 1, np.uint8)
    classes[order[:CLASSES - 1]] = np.arange(CLASSES - 1)
    for moving in EXCHANGES:
        if (n[band == moving] > 0).any():
            classes = _exchange(chunks, classes, band == moving, moving == len(BANDS))
            # Spark deletes the shuffles of a step that is over when the driver collects its garbage.
            chunks.sparkSession.sparkContext._jvm.System.gc()
    seen = _transitions(chunks, classes)
    share = seen.sum(0) / max(seen.sum(), 1)
    smooth = (seen + TRANSITION_EXTRA * share) / (seen.sum(1, keepdims=True) + TRANSITION_EXTRA)
    discount = min(0.9, once / max(once + 2 * twice, 1))
    n_tokens, n_words = int(n.sum()), int(words.sum())
    with np.errstate(divide="ignore"):
        transitions = np.log10(smooth)
    return ClassModel(classes, transitions, np.bincount(classes, n - discount * words, CLASSES), discount,
                      (discount * n_words + UNIGRAM_EXTRA) / (n_tokens + UNIGRAM_EXTRA), n_tokens, n_words)


def likelihoods(docs: DataFrame, learned, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each document is under a model of those where the column ``learned`` is true.

    Columns: doc_id, n_tokens, n_known (tokens that were learned), train_tokens, base_score
    and score: log10 probability of the text by single words, and by the class model.
    A-Z are lower-cased; tokens are the words, parted by ASCII white space, and one end.
    Words that were not learned count as one word.

    NULL and blank texts have the end alone. Repeated rows are learned and scored each.
    Where nothing is learned all probabilities are one; an empty table gives an empty
    result. Other columns are ignored."""
    spark = docs.sparkSession
    work = Workspace.fresh(spark, "class-model")
    rows = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    id_type = rows.schema["id"].dataType.simpleString()
    size = CHUNK_TOKENS
    chunks = rows.mapInPandas(lambda batches: _chunks(batches, size), f"ids array<{id_type}>, learned array<boolean>, lengths array<long>, tokens array<int>, "
                              "words array<string>, codes array<int>, counts array<long>")
    # Numbers of frequent words are small, which this codec turns to account.
    (chunks.withColumn("chunk", F.monotonically_increasing_id()).write.option("compression", "zstd")
     .option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(work.path("chunks")))
    chunks = spark.read.parquet(work.path("chunks"))
    counted = chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
    vocabulary = work.stash(counted.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")), "vocabulary")
    model = spark.sparkContext.broadcast(_fit(chunks, vocabulary))

    def score(chunk: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for c in chunk.itertuples():
            n = np.zeros(len(c.codes), np.int64)
            n[counts["at"].to_numpy(np.int64)] = counts["n"]
            starts = np.concatenate([[0], np.cumsum(c.lengths)[:-1]])
            codes = c.codes[c.tokens]
            # Before the first word stands the end of the document before.
            before = np.concatenate([codes[-1:], codes[:-1]])
            n = n[c.tokens]
            m = model.value
            rows.append(pd.DataFrame({"doc_id": c.ids, "n_tokens": c.lengths, "n_known": np.add.reduceat((n > 0).astype(np.int64), starts),
                                      "train_tokens": m.n_tokens, "base_score": np.add.reduceat(m.unigram_log10(n), starts),
                                      "score": np.add.reduceat(m.log10(n, codes, before), starts)}))
        return pd.concat(rows) if rows else pd.DataFrame()

    words = chunks.select(F.col("chunk").alias("of"), F.posexplode("words").alias("at", "word")).join(vocabulary, "word")
    return (chunks.select("chunk", "ids", "lengths", "tokens", "codes").groupBy("chunk").cogroup(words.select("of", "at", "n").groupBy("of"))
            .applyInPandas(score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
