import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import line_dedup, quality_rules


def counted(text):
    """The text statistics, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(k, k + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab \n\t#é😀", max_size=80), min_size=30, max_size=30))
def test_statistics_match_their_definitions(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in rows.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(row["s"]) == counted(row["text"])


def test_odd_documents_get_a_verdict(documents, odd_rows):
    docs = documents(odd_rows)
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == len(odd_rows)
    for row in judged:
        assert tuple(row["verdict"])[:5] == counted(row["text"])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 2, 6]
    assert quality_rules.keep_good(documents([])).count() == 0


def test_a_failing_host_takes_its_good_documents_along(documents):
    good = " ".join(f"w{k}" for k in range(20))
    rows = [(k, "short", "bad") for k in range(99)] + [(99, good, "bad")]
    rows += [(1000 + 100 * h + k, good, f"h{h}") for h in range(6) for k in range(50)] + [(5000, "short", "tiny"), (5001, good, "tiny")]
    kept = {r["doc_id"] for r in quality_rules.keep_good(documents(rows)).collect()}
    assert 99 not in kept and 5001 in kept and len(kept) == 301


def test_prior_is_strong_when_hosts_differ_by_chance_only():
    assert quality_rules.fit_prior(0, 0, 0, 0.0, 0.0) == (0.0, 1.0)
    alike = quality_rules.fit_prior(10, 1000, 100, 10 * 100.0 ** 2, 10 * 10.0 ** 2 / 100)
    assert alike == (0.1, quality_rules.MAX_PRIOR_STRENGTH)
    apart = quality_rules.fit_prior(10, 1000, 500, 10 * 100.0 ** 2, 5 * 100.0 ** 2 / 100)
    assert apart[0] == 0.5 and apart[1] < 5


def test_lines_go_only_from_the_site_that_repeats_them(spark):
    rows = [(k, f"http://big.example/{k}", f"<p>menu</p><p>story {k}</p><script>x</script>") for k in range(10)]
    rows += [(20, "https://other.example/", "<p>menu</p><p>a &lt; b</p>"), (21, None, "<p>menu</p>"), (22, "no url", None), (0, "http://BIG.example:80/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = line_dedup.drop_boilerplate(pages, "page_id", line_dedup.host_of(F.col("url")), line_dedup.html_lines(F.col("html")))
    found = sorted((r["page_id"], r["host"], r["text"], r["n_dropped"]) for r in out.where("page_id >= 20 or page_id < 2").fillna("-").collect())
    assert found == [(0, "big.example", "", 0), (0, "big.example", "story 0", 1), (1, "big.example", "story 1", 1),
                     (20, "other.example", "menu\na < b", 0), (21, "-", "menu", 0), (22, "-", "", 0)]
