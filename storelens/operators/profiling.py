"""Table profiling: overview, descriptive statistics, distributions, correlation.

All per-column statistics of one report are computed in one aggregate and then
reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from storelens.functions.numbers import round_half_even
from storelens.operators.statistics import as_double, exact_quantiles, most_frequent, numeric_columns
from storelens.sources.tables import data_columns


def _is_null(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows_of(agg_row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row_df.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type, nulls (NaN counted) and table rows."""
    cols = data_columns(df)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_is_null(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    return _rows_of(agg, [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                   F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                   F.col(f"n{i}").alias("null_count"), F.col("_rows").alias("row_count"))
                          for i, c in enumerate(cols)])


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of numeric columns."""
    cols = cols if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = as_double(df, c)
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = [(c, row[f"c{i}"], row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], *q[c], row[f"hi{i}"])
            for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, "
              "p75 double, max double")


def mean_std(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Mean and sample standard deviation per numeric column."""
    cols = cols if cols is not None else numeric_columns(df)
    agg = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(as_double(df, c)).alias(f"m{i}"), F.stddev_samp(as_double(df, c)).alias(f"s{i}"))])
    return _rows_of(agg, [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                                   F.col(f"s{i}").alias("std")) for i, c in enumerate(cols)])


def medians(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact median per numeric column (mean of the two middle values if even)."""
    cols = cols if cols is not None else numeric_columns(df)
    q = exact_quantiles(df, cols, [0.5])
    return df.sparkSession.createDataFrame([(c, q[c][0]) for c in cols], "column_name string, median double")


def modes(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Most frequent value per numeric column, smallest on ties, with its frequency."""
    cols = cols if cols is not None else numeric_columns(df)
    doubles = df.select(*[as_double(df, c).alias(c) for c in cols])
    return most_frequent(doubles, cols, "double")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from min to max with empty bins kept.

    The last bin is closed, so the maximum counts in bin ``bins``; a constant
    column spans value - 0.5 to value + 0.5.
    """
    v = as_double(df, col)
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("a"), F.max("v").alias("b")).first()
    spark = df.sparkSession
    if stats["a"] is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    a, b = float(stats["a"]), float(stats["b"])
    if a == b:
        a, b = a - 0.5, b + 0.5
    w = (b - a) / bins
    counts = (values.select(F.least(F.floor((F.col("v") - F.lit(a)) / F.lit(w)) + 1, F.lit(bins))
                            .cast("int").alias("bin"))
              .groupBy("bin").count())
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(a) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
                    (F.lit(a) + F.col("bin") * F.lit(w)).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def density_curve(df: DataFrame, col: str, points: int = 200, bins: int = 10) -> DataFrame:
    """Gaussian kernel density on a grid from min to max, also on histogram scale.

    Bandwidth is Scott's rule, sample std * n^(-1/5). Each distinct value adds its
    kernel, times its count, to every grid point; the sum per point is a grouped
    aggregate, so the work is spread over the distinct values.
    """
    v = as_double(df, col)
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    stats = values.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("a"), F.max("v").alias("b")).first()
    n, s = stats["n"], stats["s"]
    if n < 2 or s is None or s == 0:
        return df.sparkSession.createDataFrame([], "point int, x double, density double, scaled double")
    a, b = float(stats["a"]), float(stats["b"])
    h = float(s) * n ** (-1.0 / 5.0)
    step = (b - a) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    per_value = values.groupBy("v").count().select("v", "count", grid)
    x = F.lit(a) + F.col("point") * F.lit(step)
    contrib = F.col("count") * F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2)
    dens = per_value.groupBy("point").agg((F.sum(contrib) / F.lit(norm)).alias("density"))
    return dens.select(F.col("point").cast("int"), (F.lit(a) + F.col("point") * F.lit(step)).alias("x"),
                       "density", (F.col("density") * F.lit(n * (b - a) / bins)).alias("scaled")
                       ).orderBy("point")


def value_counts(df: DataFrame, col: str, name: str | None = None, count_name: str = "n") -> DataFrame:
    """Rows per distinct non-null value, most frequent first, then by value."""
    name = name or col
    return (df.filter(F.col(f"`{col}`").isNotNull()).groupBy(F.col(f"`{col}`").alias(name))
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(name)))


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair of numeric columns.

    Each pair uses the rows where both values are present. r is null with fewer
    than two such rows or when either column is constant over them. Built from
    co-moment aggregates, so a constant column does not raise a division error.
    """
    cols = cols if cols is not None else numeric_columns(df)
    vals = {c: as_double(df, c) for c in cols}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(vals[c]).alias(f"n{i}"), F.var_pop(vals[c]).alias(f"v{i}")]
    for i, j in combinations(range(len(cols)), 2):
        y, x = vals[cols[i]], vals[cols[j]]
        aggs += [F.regr_count(y, x).alias(f"n{i}_{j}"), F.regr_sxy(y, x).alias(f"xy{i}_{j}"),
                 F.regr_sxx(y, x).alias(f"xx{i}_{j}"), F.regr_syy(y, x).alias(f"yy{i}_{j}")]
    agg = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"v{i}") > 0), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                k = f"{lo}_{hi}"
                r = F.when(F.col(f"n{k}") >= 2, F.try_divide(
                    F.col(f"xy{k}"), F.sqrt(F.col(f"xx{k}") * F.col(f"yy{k}"))))
                r = F.when(F.col(f"xx{k}") > 0, F.when(F.col(f"yy{k}") > 0, r))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    r.cast("double").alias("r")))
    return _rows_of(agg, structs)


def preview(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_col``."""
    return df.orderBy(F.col(order_col)).limit(n)


def quality_report(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: Spark type, nulls, null percent (2 places, half to even), distinct values.

    Distinct values are exact unless ``approximate``, which uses HyperLogLog++
    with relative standard deviation ``rsd`` for tables too large to count exactly.
    """
    cols = data_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        present = F.when(~_is_null(df, c), F.col(f"`{c}`"))
        distinct = (F.approx_count_distinct(present, rsd) if approximate else F.count_distinct(present))
        aggs += [F.count_if(_is_null(df, c)).alias(f"n{i}"), distinct.alias(f"d{i}")]
    agg = df.agg(*aggs)
    return _rows_of(agg, [F.struct(
        F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
        F.col(f"n{i}").alias("null_count"),
        round_half_even(F.try_divide(F.col(f"n{i}") * F.lit(100.0), F.col("_rows")), 2).alias("null_percent"),
        F.col(f"d{i}").cast("bigint").alias("unique_values")) for i, c in enumerate(cols)])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows; nulls compare equal to nulls."""
    cols = [F.col(f"`{c}`") for c in data_columns(df)]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))


def total_nulls(df: DataFrame) -> Column:
    """Aggregate expression: null cells over all data columns (NaN counted)."""
    cols = data_columns(df)
    if not cols:
        return F.lit(0).cast("bigint")
    return sum((F.count_if(_is_null(df, c)) for c in cols[1:]), F.count_if(_is_null(df, cols[0])))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number an already small, limited result 1..n in ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
