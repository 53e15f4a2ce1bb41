"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.workspace import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then
    its smaller ones, to the smallest node it knows. Components shrink to stars in a number of
    rounds that grows with the logarithm of their size, and no step gathers a node's
    neighbours in one place. Links from a node to itself and repeated ones change nothing.
    """
    edges = reliable_checkpoint(_downward(links.select("a", "b")))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = reliable_checkpoint(_downward(
            edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Links once each, from the larger node ``a`` to the smaller ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
