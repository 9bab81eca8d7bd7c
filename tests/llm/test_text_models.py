import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import decontamination, pseudonyms, quality_classifier, token_counts, toxicity

KEY = b"made up for the test"


def test_passages_are_found_in_words_and_offsets(spark, documents, odd_rows):
    question = " ".join(f"Q{k}" for k in range(20))
    bench = spark.createDataFrame([(1, question), (2, "short é item"), (3, None), (None, "..."), (2, "short é item")], "item_id long, text string")
    inside = "Être: " + " ".join(f"q{k}," for k in range(3, 18)) + " end. SHORT-é item! " + "pad " * 300
    docs = documents([(100, inside, None), *odd_rows])
    rows = {r["doc_id"]: r["p"] for r in docs.select("doc_id", decontamination.passages(F.col("text"), bench).alias("p")).collect()}
    found = rows.pop(100)
    assert (found["n_hit"], found["items"]) == (18, ["1", "2"])
    assert [inside[s["start"]:s["end"]] for s in found["spans"]] == [inside[6:inside.index(", end")], "SHORT-é item"]
    assert all(r["n_hit"] == 0 for r in rows.values())
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows)


def test_a_large_benchmark_is_found_as_by_brute_force(spark, documents):
    random.seed(8)
    # Made-up items of 3 to 40 words, over two million characters in all.
    items = [(k, " ".join(f"w{random.randrange(3000)}" for _ in range(random.randint(3, 40)))) for k in range(20_000)]
    assert sum(len(text) for _, text in items) > 2_000_000
    texts = []
    for k in range(60):
        inside = random.choice(items)[1].split()
        start = random.randrange(len(inside))
        texts.append(" ".join(["before"] * k + inside[start:start + random.randint(1, 40)] + ["after"] * 5))
    rows = documents([(k, t, None) for k, t in enumerate(texts)]).select("doc_id", decontamination.passages(
        F.col("text"), spark.createDataFrame(items, "item_id long, text string")).alias("p")).collect()
    windows = {}
    for item, text in items:
        words = text.split()
        for k in range(max(1, len(words) - 12)):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    for r in rows:
        words, hit, found = texts[r["doc_id"]].split(), set(), set()
        for k in range(len(words)):
            for n in range(3, 14):
                ids = windows.get(tuple(words[k:k + n])) if k + n <= len(words) else None
                if ids:
                    hit |= set(range(k, k + n))
                    found |= ids
        assert (r["p"]["n_hit"], r["p"]["items"]) == (len(hit), sorted(found))


def test_numbers_that_are_no_personal_data_stay():
    random.seed(4)
    replace = pseudonyms.Pseudonymizer(KEY).replace
    years = " ".join(str(random.randint(1900, 2099)) for _ in range(400))
    digits = "\n".join(" ".join(str(random.randrange(10)) for _ in range(16)) for _ in range(200))
    assert replace(years) == (years, 0) and replace(digits) == (digits, 0)


def test_a_date_before_a_time_is_replaced():
    new, n = pseudonyms.Pseudonymizer(KEY).replace("born 1984-02-29T10:00")
    assert n == 1 and "1984-02-29" not in new and new.endswith("T10:00")


def test_very_long_email_names_are_replaced():
    # Made-up addresses: names longer than a number can be printed in digits.
    replace = pseudonyms.Pseudonymizer(KEY).replace
    new, n = replace("to " + "ab7." * 2000 + "@example.com now")
    assert n == 1 and len(new) == len("to @example.com now") + 8000 and "ab7.ab7." not in new
    assert new.endswith("@example.com now") and new == replace("to " + "ab7." * 2000 + "@example.com now")[0]


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test.
    text = ("Ann (ann.b7@mail.example, +1 (415) 555-3221, born 1984-02-29 or 29.02.1984) paid with 4111 1111 1111 1111 "
            "from GB82 WEST 1234 5698 7654 32, SSN 123-45-6789, at 192.0.2.7; order 4111111111111112, version 2.0, 31.02.2000")
    rows = spark.createDataFrame([(text,), (text,), (None,), ("",)], "text string").select(
        pseudonyms.pseudonymized(F.col("text"), KEY).alias("p")).collect()
    new = rows[0]["p"]["text"]
    assert rows[0] == rows[1] and rows[0]["p"]["n_replaced"] == 8 and rows[2]["p"]["text"] is None and rows[3]["p"]["text"] == ""
    for value in ("ann.b7", "555-3221", "1984-02-29", "29.02.1984", "4111 1111 1111 1111", "5698", "123-45-6789", "192.0.2.7"):
        assert value not in new
    assert new.endswith("; order 4111111111111112, version 2.0, 31.02.2000") and "@mail.example, +1 (" in new
    assert pseudonyms.Pseudonymizer(KEY).replace(new)[1] == 8


def test_phones_outside_the_number_plan_are_replaced():
    # Phone numbers made up for the test.
    replace = pseudonyms.Pseudonymizer(KEY).replace
    phones = ["+1 (132) 555-1352", "(017) 555-7713", "415-155-3221", "132.555.1353", "+1 1325551354", "(415) 555-3221"]
    new = [replace(f"call {p} now") for p in phones]
    assert all(n == 1 and p not in text for p, (text, n) in zip(phones, new))
    assert len({re.sub(r"\D", "", text)[-10:] for text, _ in new}) == len(phones)
    assert all(replace(text)[1] == 1 for text, _ in new)
    assert replace("rows 132 5551352") == ("rows 132 5551352", 0)


@pytest.mark.parametrize("value, after", [
    # Card and account numbers made up for the test.
    ("4111 1111 1111 1111", " 12/27"), ("4111111111111111", " 123"), ("4111-1111-1111-1111", "-12 345"), ("3782 822463 10005", " 12/27"),
    ("AT61 1904 3002 3457 3201", " BIC"), ("AT611904300234573201", " BANK CODE BIC"), ("GB82 WEST 1234 5698 7654 32", " BIC")])
def test_values_are_found_before_short_numbers_and_words(value, after):
    replace = pseudonyms.Pseudonymizer(KEY).replace
    alone, _ = replace(value)
    assert alone != value
    assert replace(f"paid 12 {value}{after}") == (f"paid 12 {alone}{after}", 1)


def test_addresses_are_found_right_after_chinese_text():
    # An address made up for the test.
    replace = pseudonyms.Pseudonymizer(KEY).replace
    assert replace("联系john@example.com") == ("联系" + replace("john@example.com")[0], 1)


@pytest.mark.parametrize("size", [2, 3, 26, 1000])
def test_permutation_moves_every_number(size):
    step = pseudonyms.Permutation(KEY, "test", size)
    assert sorted(map(step, range(size))) == list(range(size)) and all(step(k) != k for k in range(size))


def test_token_table_answers_every_limit(spark):
    lengths = [0, 3, 3, 10, 5000, 5001, 90_000]
    rows = token_counts.length_table(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert len(rows) == 6
    for r in rows:
        limit = r["context_limit"]
        assert r["docs_within"] == sum(n <= limit for n in lengths) and r["docs_beyond"] == sum(n > limit for n in lengths)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths) and r["total_tokens"] == sum(lengths)
        assert r["tokens_from"] == sum(n for n in lengths if n >= limit)


def test_token_lengths_round_trip(spark, documents, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        encoding = token_counts.encoder(f.read())
    for r in documents(odd_rows).select("text", token_counts.token_length(spark, F.col("text"), path).alias("n")).collect():
        tokens = encoding.encode_ordinary(r["text"] or "")
        assert len(tokens) == r["n"] and encoding.decode(tokens) == (r["text"] or "")


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)

    def text(toxic):
        words = [rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(rng.randrange(5, 60))]
        return " ".join(words[:3] + (["vile", "fool"] if toxic else ["kind"]) + words[3:])

    rows = [(k, text(k % 5 == 0), int(k % 5 == 0)) for k in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 800").select("doc_id", "toxic"))
    scored = table.where("doc_id >= 800").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.7) == bool(r["toxic"]) for r in scored)
    assert len(model[0]) < 200
    empty = toxicity.fit(table, table.where("false"))
    assert table.limit(1).select(toxicity.toxicity(F.lit(None).cast("string"), empty)).first()[0] == 0.5


def test_discriminant_matches_normal_densities():
    rng = np.random.default_rng(3)
    rows = {0: rng.normal(0, 1, (400, 3)), 1: rng.normal(1, 2, (800, 3))}
    model = quality_classifier.discriminant({k: (len(x), x.mean(0), x.T @ x / len(x)) for k, x in rows.items()}, 0.2)
    at, logs = np.array([0.3, -1.0, 2.0]), []
    for x in rows.values():
        cov = np.cov(x.T, bias=True)
        cov = 0.8 * cov + 0.2 * np.diag(np.diag(cov)) + quality_classifier.FLOOR * np.eye(3)
        d = at - x.mean(0)
        logs.append(np.log(len(x)) - 0.5 * (np.linalg.slogdet(cov)[1] + d @ np.linalg.solve(cov, d)))
    assert model.score(at[None])[0] == pytest.approx(1 / (1 + np.exp(logs[0] - logs[1])))
    assert quality_classifier.discriminant({1: (3, at, np.eye(3))}) is None


def test_quality_of_odd_texts(spark, documents, odd_rows):
    scored = documents(odd_rows).select(quality_classifier.quality(quality_classifier.statistics_column(F.col("text")), None).alias("s"))
    assert [r["s"] for r in scored.collect()] == [0.5] * len(odd_rows)
