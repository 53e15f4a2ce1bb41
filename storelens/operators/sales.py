"""Sales exploration operators: revenue rankings, month-by-category and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.profiling import rank_rows


def revenue_by(df: DataFrame, key: str, value: Column, name: str | None = None,
               revenue: str = "revenue") -> DataFrame:
    """Sum of ``value`` per non-null ``key``, highest first, ties by key."""
    name = name or key
    return (df.filter(F.col(f"`{key}`").isNotNull())
            .groupBy(F.col(f"`{key}`").alias(name)).agg(F.sum(value).alias(revenue))
            .orderBy(F.desc(revenue), F.asc(name)))


def top_by_revenue(df: DataFrame, key: str, value: Column, k: int = 10, name: str | None = None) -> DataFrame:
    """The ``k`` keys with the highest summed value, ranked 1..k (ties by key)."""
    name = name or key
    totals = (df.filter(F.col(f"`{key}`").isNotNull())
              .groupBy(F.col(f"`{key}`").alias(name)).agg(F.sum(value).alias("revenue")))
    order = [F.desc("revenue"), F.asc(name)]
    top = totals.orderBy(*order).limit(k)
    return rank_rows(top, order).select("rank", name, "revenue").orderBy("rank")


def month_by_key(df: DataFrame, month: Column, key: str, value: Column) -> DataFrame:
    """Long form of a month x key pivot: one row per occurring (month, key) pair.

    Rows without a month keep a null month; absent pairs have no row.
    """
    return (df.groupBy(month.alias("month"), F.col(f"`{key}`").alias(key))
            .agg(F.sum(value).alias("revenue")))


def column_names(values: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """A column name for each value: the value itself, made unique regardless of case.

    Of values that differ only in case, the first in the given order keeps its name;
    the others get ``_2``, ``_3`` and so on appended.
    """
    used = {t.lower() for t in taken}
    names = []
    for value in values:
        name, n = value, 1
        while name.lower() in used:
            n += 1
            name = f"{value}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def month_by_key_wide(df: DataFrame, month: Column, key: str, value: Column) -> DataFrame:
    """The wide month x key pivot: one column per key value, named by ``column_names``."""
    long = month_by_key(df, month, key, value).filter(F.col(key).isNotNull())
    keys = sorted(r[0] for r in long.select(key).distinct().collect())  # they become columns
    cells = [F.first(F.when(F.col(key) == k, F.col("revenue")), ignorenulls=True).alias(name)
             for k, name in zip(keys, column_names(keys, ("month",)))]
    return long.groupBy("month").agg(*cells).orderBy("month") if cells else long.select("month").distinct()


def approx_quartiles_by(df: DataFrame, key: str, value: Column, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of ``value`` per ``key``.

    Uses the Greenwald-Khanna sketch of ``percentile_approx``: the returned values
    are actual data values whose rank is within n/accuracy of the exact rank. The
    sketch is bounded in size, so one huge group does not exhaust a task.
    """
    present = df.select(F.col(f"`{key}`").alias(key), value.alias("_v")).filter(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy)
    return (present.groupBy(key).agg(F.count("_v").alias("n"), q.alias("_q"))
            .select(key, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))
