"""Counting what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ITEMS = 256  # items of a long basket that one task pairs with as many others


def pair_counts(items: DataFrame, basket: str, item: str) -> DataFrame:
    """``a``, ``b`` and ``together``: in how many baskets two items occur, once per pair with a < b.

    ``items`` holds each item of a basket once. A long basket is cut into parts by item, and every
    two parts meet under a key of their own, so its pairs are spread over many tasks. Counts are
    added up within a task before the shuffle.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(basket)) / PART_ITEMS)
    cut = (items.select(basket, item, parts.alias("parts"))
           .select(basket, item, "parts", F.pmod(F.xxhash64(item), F.col("parts")).alias("part")))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    first = cut.select(basket, F.col(item).alias("a"), F.col("part").alias("i"), every.alias("j"))
    second = cut.select(basket, F.col(item).alias("b"), F.col("part").alias("j"), every.alias("i"))
    return (first.join(second, [basket, "i", "j"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))


def companions(items: DataFrame, basket: str, item: str, k: int = 10) -> DataFrame:
    """For each item the ``k`` items that share most baskets with it, ties in order of the item.

    ``share`` is the part of the item's baskets that hold the companion too.
    """
    pairs = pair_counts(items, basket, item)
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias(item), F.col("b").alias("companion"), "together"),
                                         F.struct(F.col("b").alias(item), F.col("a").alias("companion"), "together"))))
    order = Window.partitionBy(item).orderBy(F.desc("together"), F.asc("companion"))
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    baskets = items.groupBy(item).agg(F.count(F.lit(1)).alias("_baskets"))
    return best.join(baskets, item).select(item, "rank", "companion", "together",
                                           (F.col("together") / F.col("_baskets")).alias("share"))
