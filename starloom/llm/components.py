"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node of its component.

    ``links`` has two columns of one orderable type, in any order and with repeats.
    Each round points every node's larger neighbours, then the node itself, at the
    smallest node next to it, until all components are stars around their smallest
    node; the number of rounds grows with the logarithm of a component's diameter.
    The smallest neighbours are written before they are joined, so that the join
    can split a node with very many links over several tasks."""
    a, b = links.columns
    links = work.stash(_falling(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = work.stash(_falling(_towards(both, both.where("v > u"), work)), "large-star")
        links = work.stash(_falling(_towards(links, links, work).unionByName(
            links.groupBy("u").agg(F.min("v").alias("v")))), "small-star")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _falling(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node; loops go."""
    return (links.where("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _towards(all_links: DataFrame, moved: DataFrame, work: Workspace) -> DataFrame:
    """For each moved link (u, v): v linked to the smallest of u and u's neighbours."""
    least = work.stash(all_links.groupBy(F.col("u").alias("at"))
                       .agg(F.least(F.min("v"), F.min("u")).alias("least")), "least")
    return moved.join(least, F.col("u") == F.col("at")).select(F.col("v").alias("u"), F.col("least").alias("v"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger, or only larger ones."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
