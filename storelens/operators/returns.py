"""Settling returned units against earlier purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def settle(events: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``matched`` to each row: the units of ``returned`` that were bought before and not yet taken back.

    ``events`` has ``keys``, the time ``at``, ``price`` (of a return; null for purchases) and the units
    ``bought`` and ``returned``. Rows of a key go by time; at equal times purchases come first, then
    returns from the highest price down.

    Stock in hand is a running sum that never falls below zero. What it would have fallen below is the
    sum's lowest value so far, so window functions suffice. They run per key and day, and a summary of
    each day carries the sum and its lowest value on; so a key with very many rows is spread over tasks.
    """
    day = events.withColumns({"day": F.to_date("at"), "net": F.col("bought") - F.col("returned")})
    within = Window.partitionBy(*keys, "day").orderBy("at", F.desc_nulls_first("price"))
    walked = (day.withColumn("stock", F.sum("net").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("lowest", F.min("stock").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("lowest_before", F.lag("lowest").over(within)))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (walked.groupBy(*keys, "day").agg(F.sum("net").alias("net"), F.min("stock").alias("lowest"))
            .withColumn("start", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
            .withColumn("floor", F.least(F.lit(0), F.min(F.col("start") + F.col("lowest")).over(earlier)))
            .select(*keys, "day", "start", "floor"))
    lacking = (F.least("floor", F.col("start") + F.col("lowest_before"))
               - F.least("floor", F.col("start") + F.col("lowest")))
    return (walked.join(days, [*keys, "day"]).withColumn("matched", F.col("returned") - lacking)
            .select(*events.columns, "matched"))
