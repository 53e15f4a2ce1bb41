"""Audited cleaning of a messy table.

The steps run in this order, because each changes what the next one sees:
headers are normalised, identical rows drop to their first occurrence, blank
strings become null, date-like and number-like text columns are promoted by
parse rate, text is standardised, nulls are imputed by column type, and numeric
columns are clipped to the interquartile fences. Every step that needs
statistics computes them for all columns in one aggregate pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from storelens.functions.dates import parse_timestamp_text
from storelens.functions.numbers import parse_decimal_text
from storelens.functions.text import blank_to_null, normalize_gender, strip_ws
from storelens.operators.ordering import ordered_fill
from storelens.operators.statistics import exact_quantiles, most_frequent, numeric_stats
from storelens.sources.tables import ORDER_COLS, ORDER_FILE, ORDER_ROW, data_columns

DATE_PROMOTION_THRESHOLD = 0.5
NUMBER_PROMOTION_THRESHOLD = 0.7
IQR_FACTOR = 1.5
UNKNOWN = "Unknown"
CAPPED_DECISION = "Capped using IQR limits"
FILL_NOTE = "Filled with forward fill then backward fill"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in ORDER_COLS]


# ---------------------------------------------------------------- headers and duplicates

def normalize_header(name: str) -> str:
    """Strip, turn every space and hyphen into ``_``, lower-case."""
    return name.strip().replace(" ", "_").replace("-", "_").lower()


def header_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """``(position, original, normalised)`` per column; raises on a collision."""
    mapping = [(i + 1, c, normalize_header(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, original, new in mapping:
        if new in seen:
            raise ValueError(f"Columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return mapping


def normalize_headers(df: DataFrame) -> DataFrame:
    mapping = {orig: new for _, orig, new in header_mapping(data_columns(df))}
    return df.select(*[_c(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep the first row, in stored order, of each set of identical rows.

    Identical means every data column equal, nulls equal to nulls. An aggregate
    keeps the smallest order key per distinct row; its partial aggregation
    collapses copies before the shuffle, so a heavily repeated row stays cheap.
    """
    cols = data_columns(df)
    first = (df.groupBy(*[_c(c) for c in cols])
             .agg(F.min(F.struct(ORDER_FILE, ORDER_ROW)).alias("_first")))
    return first.select(*[_c(c) for c in cols], F.col(f"_first.{ORDER_FILE}").alias(ORDER_FILE),
                        F.col(f"_first.{ORDER_ROW}").alias(ORDER_ROW))


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    strings = set(_string_cols(df))
    return df.select(*[blank_to_null(_c(c)).alias(c) if c in strings else _c(c) for c in df.columns])


# ---------------------------------------------------------------- type promotion

@dataclass
class Promotion:
    column_name: str
    parse_rate: float | None
    promoted: bool


def _parse_rates(df: DataFrame, parsed: dict[str, Column]) -> dict[str, float | None]:
    if not parsed:
        return {}
    row = df.agg(*[F.avg(F.when(p.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))).alias(f"r{i}")
                   for i, p in enumerate(parsed.values())]).first()
    return {name: row[f"r{i}"] for i, name in enumerate(parsed)}


def _promote(df: DataFrame, parsed: dict[str, Column], threshold: float):
    rates = _parse_rates(df, parsed)
    decisions = [Promotion(n, rates[n], rates[n] is not None and rates[n] >= threshold) for n in parsed]
    promoted = {d.column_name for d in decisions if d.promoted}
    out = df.select(*[parsed[c].alias(c) if c in promoted else _c(c) for c in df.columns])
    return out, decisions


def date_candidates(df: DataFrame) -> list[str]:
    return [c for c in _string_cols(df) if "date" in c.lower() or "time" in c.lower()]


def promote_date_columns(df: DataFrame, threshold: float = DATE_PROMOTION_THRESHOLD):
    """Convert date/time-named text columns when enough of all rows parse.

    Returns the table and one ``Promotion`` per candidate column.
    """
    return _promote(df, {c: parse_timestamp_text(_c(c)) for c in date_candidates(df)}, threshold)


def promote_numeric_columns(df: DataFrame, threshold: float = NUMBER_PROMOTION_THRESHOLD):
    """Convert remaining text columns to double when enough rows parse as amounts."""
    return _promote(df, {c: parse_decimal_text(_c(c)) for c in _string_cols(df)}, threshold)


def promote_types(df: DataFrame, date_threshold: float = DATE_PROMOTION_THRESHOLD,
                  number_threshold: float = NUMBER_PROMOTION_THRESHOLD):
    """Date promotion followed by number promotion, with all parse rates from one pass.

    Number candidates are the text columns left after date promotion; their
    values are unchanged by it, so their rates can be computed alongside.
    Returns the retyped table, the date decisions and the number decisions.
    """
    dates = {c: parse_timestamp_text(_c(c)) for c in date_candidates(df)}
    numbers = {c: parse_decimal_text(_c(c)) for c in _string_cols(df)}
    both = {**{("d", c): e for c, e in dates.items()}, **{("n", c): e for c, e in numbers.items()}}
    rates = _parse_rates(df, both)
    date_decisions = [Promotion(c, rates[("d", c)], rates[("d", c)] is not None and rates[("d", c)] >= date_threshold)
                      for c in dates]
    as_dates = {d.column_name for d in date_decisions if d.promoted}
    number_decisions = [Promotion(c, rates[("n", c)],
                                  rates[("n", c)] is not None and rates[("n", c)] >= number_threshold)
                        for c in numbers if c not in as_dates]
    as_numbers = {d.column_name for d in number_decisions if d.promoted}
    out = df.select(*[dates[c].alias(c) if c in as_dates else numbers[c].alias(c) if c in as_numbers else _c(c)
                      for c in df.columns])
    return out, date_decisions, number_decisions


def promotions_frame(spark, decisions: list[Promotion]) -> DataFrame:
    return spark.createDataFrame([(d.column_name, d.parse_rate, d.promoted) for d in decisions],
                                 "column_name string, parse_rate double, promoted boolean")


# ---------------------------------------------------------------- text standardisation

def is_gender_column(name: str) -> bool:
    return "gender" in name or "sex" in name


def standardize_text(df: DataFrame) -> DataFrame:
    """Gender codes to labels; other text stripped with the literal ``nan`` as null."""
    strings = set(_string_cols(df))
    out = []
    for c in df.columns:
        if c not in strings:
            out.append(_c(c))
        elif is_gender_column(c):
            out.append(normalize_gender(_c(c)).alias(c))
        else:
            out.append(F.nullif(strip_ws(_c(c)), F.lit("nan")).alias(c))
    return df.select(*out)


# ---------------------------------------------------------------- imputation

@dataclass
class Imputation:
    column_name: str
    missing_before: int
    kind: str            # median, fill or mode
    value: object = None

    @property
    def strategy(self) -> str:
        if self.kind == "fill":
            return FILL_NOTE
        if self.kind == "median":
            return f"Filled with median: {_number_text(self.value)}"
        return f"Filled with mode: {self.value}"


def _number_text(v) -> str:
    return "nan" if v is None else repr(float(v))


def _kind(df: DataFrame, name: str) -> str:
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return "median"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "fill"
    return "mode"


def plan_imputation(df: DataFrame) -> list[Imputation]:
    """Which columns have nulls, how many, and the value each will be filled with."""
    cols = data_columns(df)
    numeric = [c for c in cols if _kind(df, c) == "median"]
    stats = [e.alias(f"s{i}_{j}") for i, c in enumerate(numeric) for j, e in enumerate(numeric_stats(df, c))]
    row = df.agg(*[F.count_if(_c(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)], *stats).first()
    plan = [Imputation(c, row[f"n{i}"], _kind(df, c)) for i, c in enumerate(cols) if row[f"n{i}"] > 0]
    medians = [p.column_name for p in plan if p.kind == "median"]
    if medians:
        known = {c: tuple(row[f"s{i}_{j}"] for j in range(3)) for i, c in enumerate(numeric)}
        q = exact_quantiles(df, medians, [0.5], stats={c: known[c] for c in medians})
        for p in plan:
            if p.kind == "median":
                p.value = q[p.column_name][0]
    mode_cols = [p.column_name for p in plan if p.kind == "mode"]
    if mode_cols:
        found = {r["column_name"]: r["mode"] for r in most_frequent(df, mode_cols, "string").collect()}
        for p in plan:
            if p.kind == "mode":
                p.value = found.get(p.column_name) if found.get(p.column_name) is not None else UNKNOWN
    return plan


def apply_imputation(df: DataFrame, plan: list[Imputation]) -> DataFrame:
    """Fill nulls per the plan; numeric columns become double."""
    by_name = {p.column_name: p for p in plan}
    out = []
    for c in df.columns:
        p = by_name.get(c)
        if c in ORDER_COLS:
            out.append(_c(c))
        elif _kind(df, c) == "median":
            v = _c(c).cast("double")
            out.append((F.coalesce(v, F.lit(float(p.value))) if p and p.value is not None else v).alias(c))
        elif p and p.kind == "mode":
            out.append(F.coalesce(_c(c), F.lit(p.value)).alias(c))
        else:
            out.append(_c(c))
    filled = df.select(*out)
    fill_cols = [p.column_name for p in plan if p.kind == "fill"]
    if fill_cols:
        filled = ordered_fill(filled, fill_cols)
    return filled


def imputation_notes(spark, plan: list[Imputation]) -> DataFrame:
    return spark.createDataFrame([(p.column_name, p.missing_before, p.strategy) for p in plan],
                                 "column_name string, missing_before bigint, strategy string")


# ---------------------------------------------------------------- outliers

@dataclass
class Fence:
    column_name: str
    lower: float | None
    upper: float | None


def iqr_fences(df: DataFrame, cols: list[str], k: float = IQR_FACTOR) -> list[Fence]:
    """Linear-interpolated quartiles and fences q1 - k*IQR, q3 + k*IQR per column."""
    q = exact_quantiles(df, cols, [0.25, 0.75])
    fences = []
    for c in cols:
        q1, q3 = q[c]
        if q1 is None:
            fences.append(Fence(c, None, None))
        else:
            iqr = q3 - q1
            fences.append(Fence(c, q1 - k * iqr, q3 + k * iqr))
    return fences


def numeric_data_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in ORDER_COLS]


def cap_outliers(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Clip values outside the fences to the fences; nulls and rows are kept."""
    by_name = {f.column_name: f for f in fences}
    out = []
    for c in df.columns:
        f = by_name.get(c)
        if f is None or f.lower is None:
            out.append(_c(c))
        else:
            lo, hi = F.lit(f.lower), F.lit(f.upper)
            out.append(F.when(_c(c) < lo, lo).when(_c(c) > hi, hi).otherwise(_c(c)).alias(c))
    return df.select(*out)


def outlier_notes(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Fences and number of values outside them, per column (before capping)."""
    spark = df.sparkSession
    if not fences:
        return spark.createDataFrame([], "column_name string, lower_limit double, upper_limit double, "
                                         "values_capped bigint, decision string")
    counts = df.agg(*[
        (F.count_if((_c(f.column_name) < F.lit(f.lower)) | (_c(f.column_name) > F.lit(f.upper)))
         if f.lower is not None else F.lit(0).cast("bigint")).alias(f"n{i}")
        for i, f in enumerate(fences)])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(f.column_name).alias("column_name"), F.lit(f.lower).cast("double").alias("lower_limit"),
        F.lit(f.upper).cast("double").alias("upper_limit"), F.col(f"n{i}").cast("bigint").alias("values_capped"),
        F.lit(CAPPED_DECISION).alias("decision")) for i, f in enumerate(fences)])))
