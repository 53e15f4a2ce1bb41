"""Order-dependent operators over the stored order (file, position in file).

An unpartitioned window would put every row in one task. Instead rows are cut
into buckets of at most ``BUCKET_ROWS`` consecutive rows of one file. Windows run
within a bucket; what crosses buckets (the last value seen, rows before a bucket)
comes from a per-bucket summary, one row per bucket, which is carried forward
and joined back. No task ever holds more than one bucket of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.sources.tables import ORDER_FILE, ORDER_ROW

BUCKET_ROWS = 1 << 20


def ordered_fill(df: DataFrame, fill_cols: list[str], position_col: str | None = None,
                 bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Forward then backward fill ``fill_cols`` in stored order; optionally number rows.

    Each null takes the nearest earlier non-null value of its column; nulls before
    the first value take the first value; a column without values stays null.
    ``position_col`` receives the 0-based row position in stored order.
    """
    bucket = F.floor(F.col(ORDER_ROW) / F.lit(bucket_rows)).alias("_bkt")
    b = df.select("*", bucket)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(fill_cols):
        key = F.when(F.col(f"`{c}`").isNotNull(), F.col(ORDER_ROW))
        aggs += [F.max_by(F.col(f"`{c}`"), key).alias(f"_last{i}"),
                 F.min_by(F.col(f"`{c}`"), key).alias(f"_first{i}")]
    summary = b.groupBy(ORDER_FILE, "_bkt").agg(*aggs)
    order = [F.col(ORDER_FILE), F.col("_bkt")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        ORDER_FILE, "_bkt",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        *[F.last(f"_last{i}", ignorenulls=True).over(before).alias(f"_carry{i}") for i in range(len(fill_cols))],
        *[F.first(f"_first{i}", ignorenulls=True).over(everything).alias(f"_lead{i}")
          for i in range(len(fill_cols))])
    joined = b.join(carry, [ORDER_FILE, "_bkt"], "left")
    within = Window.partitionBy(ORDER_FILE, "_bkt").orderBy(ORDER_ROW)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for name in df.columns:
        if name in fill_cols:
            i = fill_cols.index(name)
            out.append(F.coalesce(F.last(F.col(f"`{name}`"), ignorenulls=True).over(running),
                                  F.col(f"_carry{i}"), F.col(f"_lead{i}")).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    if position_col:
        out.append((F.col("_offset") + F.row_number().over(within) - 1).cast("bigint").alias(position_col))
    return joined.select(*out)


def sort_stored(df: DataFrame) -> DataFrame:
    """Rows in stored order (a distributed range sort)."""
    return df.orderBy(ORDER_FILE, ORDER_ROW)
