"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sources.tables import stored


def _hang(pairs: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, loops dropped."""
    return (pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node with the smallest node around it.

    ``larger_only``: the larger neighbours, each seen from both ends;
    otherwise the smaller ones and the node itself.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = around.join(smallest, around.a == smallest.node)
    if larger_only:
        return _hang(joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _hang(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is its smallest node.

    The links shrink to stars around each component's smallest node, in a
    number of steps that grows with the logarithm of the longest chain.
    Each step is written to the shared folder.
    """
    links = stored(_hang(links), "links")
    while True:
        shorter = stored(_towards_smallest(_towards_smallest(links, True), False), "links")
        changed = shorter.exceptAll(links).limit(1).count() or links.exceptAll(shorter).limit(1).count()
        links = shorter
        if not changed:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
