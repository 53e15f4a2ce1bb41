"""Totals per calendar month or quarter over a gap-free calendar.

Values are summed per period; a calendar spine from the first to the last period
is generated from the (small) aggregated result and left-joined, so periods
without rows appear with zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"month": ("MM", 1), "quarter": ("quarter", 3)}


def period_start(date: Column, unit: str) -> Column:
    return F.trunc(date, _UNITS[unit][0])


def period_end(start: Column, unit: str) -> Column:
    return F.last_day(F.add_months(start, _UNITS[unit][1] - 1))


def gap_free_totals(df: DataFrame, date: Column, aggs: dict[str, Column], unit: str = "month",
                    label: str = "period_end", label_kind: str = "end") -> DataFrame:
    """Aggregates per period of ``date`` with empty periods filled with zero.

    Rows without a date are dropped. ``label_kind`` is ``end`` (last day of the
    period) or ``start`` (first day).
    """
    step = _UNITS[unit][1]
    dated = df.select(period_start(date, unit).alias("_p"), "*").filter(F.col("_p").isNotNull())
    totals = dated.groupBy("_p").agg(*[e.alias(n) for n, e in aggs.items()])
    spine = (totals.agg(F.min("_p").alias("lo"), F.max("_p").alias("hi"))
             .filter(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step} MONTH"))).alias("_p")))
    filled = spine.join(totals, "_p", "left")
    lab = period_end(F.col("_p"), unit) if label_kind == "end" else F.col("_p")
    out = [lab.alias(label)] + [F.coalesce(F.col(n), F.lit(0).cast(filled.schema[n].dataType)).alias(n)
                                for n in aggs]
    return filled.select(*out).orderBy(label)
