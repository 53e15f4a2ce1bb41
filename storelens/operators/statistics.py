"""Column statistics shared by profiling, cleaning and segmentation.

Each helper computes all requested columns in a single aggregate pass and
returns plain Python values: the results are a handful of numbers per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from storelens.functions.numbers import nan_to_null
from storelens.sources.tables import ORDER_COLS


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric (integral or floating) columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in ORDER_COLS]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric (``kind='number'``) or text (``kind='string'``) columns."""
    from pyspark.sql.types import StringType
    wanted = NumericType if kind == "number" else StringType
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields
                       if isinstance(f.dataType, wanted) and f.name not in ORDER_COLS])


def numeric_stats(df: DataFrame, name: str) -> list:
    """Aggregates giving the (count, min, max) ``exact_quantiles`` starts from."""
    v = as_double(df, name)
    return [F.count(v), F.min(v), F.max(v)]


def as_double(df: DataFrame, name: str):
    """A numeric column as double with NaN turned into null."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        c = nan_to_null(c)
    return c.cast("double")


QUANTILE_BINS = 1024  # histogram bins per pass of the quantile selection
_LARGEST = 1.7976931348623157e308


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    stats: dict[str, tuple] | None = None) -> dict[str, list]:
    """Exact quantiles with linear interpolation between neighbours, nulls skipped.

    Returns ``{column: [value per prob]}``; values are None for an empty column.
    A quantile needs the values at two ranks. Each rank is found by distributed
    selection: one aggregate counts the values per histogram bin (with each bin's
    actual min and max) and the range narrows to the bin holding the rank, until
    that bin holds a single value. Infinities have bins of their own. No task ever
    holds more than one bin count per target, unlike a single percentile buffer.

    ``stats`` may give ``{column: (non-null count, min, max)}`` from an aggregate
    the caller runs anyway, saving the first pass.
    """
    if not cols:
        return {}
    values = df.select(*[as_double(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    if stats is None:
        row = values.agg(*[e for i in range(len(cols)) for e in (
            F.count(f"v{i}").alias(f"n{i}"), F.min(f"v{i}").alias(f"lo{i}"), F.max(f"v{i}").alias(f"hi{i}"))]).first()
        stats = {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}
    stats = {f"{k}{i}": v for i, c in enumerate(cols) for k, v in zip(("n", "lo", "hi"), stats[c])}
    targets = {}  # (column index, rank) -> [lo, hi, values below lo, values in range]
    for i in range(len(cols)):
        n = stats[f"n{i}"]
        if not n:
            continue
        for p in probs:
            pos = (n - 1) * p
            for k in {int(pos), min(int(pos) + 1, n - 1)}:
                targets[(i, k)] = [stats[f"lo{i}"], stats[f"hi{i}"], 0, n]
    found = _values_at(values, targets)
    out = {}
    for i, c in enumerate(cols):
        n = stats[f"n{i}"]
        if not n:
            out[c] = [None] * len(probs)
            continue
        res = []
        for p in probs:
            pos = (n - 1) * p
            k0 = int(pos)
            k1 = min(k0 + 1, n - 1)
            frac = pos - k0
            a, b = found[(i, k0)], found[(i, k1)]
            res.append(a + frac * (b - a) if frac and a != b else a)
        out[c] = res
    return out


def values_at_ranks(df: DataFrame, ranks: dict[str, list[int]]) -> dict[str, list[float]]:
    """The values at the given ranks (0 is the smallest) of each numeric column, nulls skipped."""
    values = df.select(*[as_double(df, c).alias(f"v{i}") for i, c in enumerate(ranks)])
    row = values.agg(*[e for i in range(len(ranks)) for e in (F.count(f"v{i}"), F.min(f"v{i}"), F.max(f"v{i}"))]).first()
    found = _values_at(values, {(i, k): [row[3 * i + 1], row[3 * i + 2], 0, row[3 * i]]
                                for i, wanted in enumerate(ranks.values()) for k in wanted})
    return {c: [found[(i, k)] for k in wanted] for i, (c, wanted) in enumerate(ranks.items())}


def _values_at(values: DataFrame, targets: dict) -> dict[tuple, float]:
    """The value of each target (column index, rank), by passes that narrow down its range."""
    found: dict[tuple, float] = {}
    while targets:
        found.update({t: r[0] for t, r in targets.items() if r[0] == r[1]})
        targets = {t: r for t, r in targets.items() if r[0] < r[1]}
        if targets:
            targets = _narrow(values, targets)
    return found


def _in_range(col: str, lo: float, hi: float):
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def _ranges(targets: dict) -> list[tuple]:
    """Distinct (column index, lo, hi) ranges; targets sharing a range share one pass."""
    return sorted({(t[0], r[0], r[1]) for t, r in targets.items()})


def _bin(v, lo: float, hi: float):
    """The histogram bin of a value between ``lo`` and ``hi``; infinities come first and last."""
    low, high = max(lo, -_LARGEST), min(hi, _LARGEST)
    scale = 1.0 if high - low < float("inf") else 0.5  # the width itself may be too large for a double
    width = high * scale - low * scale
    inner = F.least(F.floor((v * scale - F.lit(low * scale)) / F.lit(width) * QUANTILE_BINS), F.lit(QUANTILE_BINS - 1)) \
        if width else F.lit(0)
    return F.when(v == float("-inf"), -1).when(v == float("inf"), QUANTILE_BINS).otherwise(inner)


def _narrow(values: DataFrame, targets: dict) -> dict:
    """One histogram pass: shrink every target's range to the bin holding its rank."""
    ranges = _ranges(targets)
    parts = []
    for j, (i, lo, hi) in enumerate(ranges):
        v = F.col(f"v{i}")
        b = _bin(v, lo, hi)
        parts.append(F.when(_in_range(f"v{i}", lo, hi),
                            F.struct(F.lit(j).alias("t"), b.cast("int").alias("b"), v.alias("v"))))
    stacked = values.select(F.explode(F.array(*parts)).alias("s")).filter(F.col("s").isNotNull())
    bins = (stacked.groupBy("s.t", "s.b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("s.v").alias("lo"), F.max("s.v").alias("hi")).collect())
    per: dict[int, list] = {}
    for r in bins:
        per.setdefault(r["t"], []).append((r["b"], r["n"], r["lo"], r["hi"]))
    out = {}
    for t, (lo, hi, below, _) in targets.items():
        want = t[1] - below
        for _, n, blo, bhi in sorted(per[ranges.index((t[0], lo, hi))]):
            if want < n:
                out[t] = [blo, bhi, below, n]
                break
            want -= n
            below += n
    return out


def most_frequent(df: DataFrame, cols: list[str], value_type: str = "string") -> DataFrame:
    """Most frequent non-null value per column, smallest value on ties.

    Returns ``column_name, mode, frequency``; both null for a column without
    values. Columns are stacked so one grouped count serves them all; partial
    aggregation keeps a heavily repeated value from loading a single task.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(value_type).alias("value"))
        for c in cols])).alias("s")).select("s.*")
    counts = stacked.groupBy("column_name", "value").count()
    best = counts.groupBy("column_name").agg(F.min(F.when(
        F.col("value").isNotNull(),
        F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value")))).alias("b"))
    return best.select("column_name", F.col("b.value").alias("mode"),
                       (-F.col("b.neg")).alias("frequency"))
