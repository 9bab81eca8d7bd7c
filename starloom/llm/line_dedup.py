"""Removing a site's boilerplate lines.

A line is boilerplate where it stands on a large share of the pages of one site:
menus, legal notices, footers. The same line on another site, or a sentence that a
few pages quote, stays. Pages containing a line are counted per site and divided by
the site's number of pages; lines above a ratio are dropped from that site's pages.

Lines are counted by 64-bit hash, and a site's list of dropped lines stays short:
at ratio r it holds at most 1/r times the lines of an average page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import quoted
from starloom.operators.workspace import Workspace

MAX_RATIO = 0.3
MIN_PAGES = 3

_BLOCK_TAGS = ("address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header|hr|html|"
               "li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul")


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL; NULL where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def html_lines(html: Column) -> Column:
    """The visible lines of a page: text between block-level tags, white space collapsed."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, character in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text_lines(text)


def text_lines(text: Column) -> Column:
    """The lines of a plain text, trimmed, without blank ones; NULL has none."""
    return F.array_remove(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line)), "")


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, dropped): hashes of the lines to drop, for each host that has any.

    ``pages`` has columns host and lines. A line must stand on ``min_pages`` pages of
    a host at least, so small sites keep their lines."""
    hosted = pages.where(F.col("host").isNotNull())
    totals = hosted.groupBy(F.col("host").alias("site")).agg(F.count("*").alias("pages"))
    once = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    spread = hosted.select("host", F.explode(once).alias("line")).groupBy("host", "line").agg(
        F.count("*").alias("on")).where(F.col("on") >= min_pages)
    return spread.join(totals, F.col("host") == F.col("site")).where(F.col("on") > max_ratio * F.col("pages")).groupBy(
        "site").agg(F.collect_set("line").alias("dropped"))


def drop_boilerplate(pages: DataFrame, page_id: str, host: Column, lines: Column, max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """(page_id, host, text, n_lines, n_dropped) for every page.

    ``text`` holds the remaining lines, in order. Pages without text have none and an
    empty text; pages without a host keep all lines; repeated rows count as pages; an
    empty table gives an empty result."""
    work = Workspace.fresh(pages.sparkSession, "line-dedup")
    split = work.stash(pages.select(F.col(quoted(page_id)).alias("page_id"), host.alias("host"), lines.alias("lines")), "lines")
    marked = split.join(work.stash(boilerplate(split, max_ratio, min_pages), "boilerplate"), F.col("host") == F.col("site"), "left")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("dropped", F.xxhash64(line))))
    return marked.withColumn("kept", kept).select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
