"""Cleaning job for a messy member export, with audit tables.

Stages, in order: missing tokens to null (as a text reader does), header
normalisation, removal of repeated rows (first occurrence in file order kept),
blank strings to null, promotion of date-like and number-like text columns,
text standardisation, imputation by column type and IQR capping. The quality
report before and after, the imputation and outlier notes and a before/after
summary document what changed.

Statistics depend on earlier stages (parse rates follow deduplication, medians
follow retyping, quartiles follow imputation), so the job materialises the
deduplicated and the imputed table once in the checkpoint folder and reads each
several times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import parse_timestamp_text
from storelens.functions.numbers import parse_decimal_text
from storelens.functions.text import blank_to_null, normalize_gender, strip_ws
from storelens.operators import cleaning, profiling
from storelens.operators.ordering import ordered_fill, sort_stored
from storelens.sources.tables import ORDER_COLS, data_columns, read_table_in_order
from storelens.sources.text_files import missing_tokens_to_null as tokens_to_null
from storelens.sources.workspace import new_work_dir, reliable_checkpoint, save_table

TABLE = "member_records"


def _visible(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in data_columns(df)])


def _in_order(df: DataFrame) -> DataFrame:
    return _visible(sort_stored(df))


class MemberCleaning:
    """The cleaning stages of one input table, each computed at most once."""

    def __init__(self, raw: DataFrame, checkpoint: bool = True):
        self.raw_input = raw
        self.checkpoint = checkpoint

    def _keep(self, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df) if self.checkpoint else df

    @cached_property
    def raw(self) -> DataFrame:
        return tokens_to_null(self.raw_input, exclude=ORDER_COLS)

    @cached_property
    def renamed(self) -> DataFrame:
        return cleaning.normalize_headers(self.raw)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return self._keep(cleaning.drop_duplicate_rows(self.renamed))

    @cached_property
    def blanked(self) -> DataFrame:
        return cleaning.blank_strings_to_null(self.deduplicated)

    @cached_property
    def _promotions(self):
        return cleaning.promote_types(self.blanked)

    @property
    def _dates(self):
        _, dates, _ = self._promotions
        promoted = {d.column_name for d in dates if d.promoted}
        dated = self.blanked.select(*[
            parse_timestamp_text(F.col(f"`{c}`")).alias(c) if c in promoted else F.col(f"`{c}`")
            for c in self.blanked.columns])
        return dated, dates

    @property
    def dated(self) -> DataFrame:
        return self._dates[0]

    @property
    def _numbers(self):
        retyped, _, numbers = self._promotions
        return retyped, numbers

    @property
    def numbered(self) -> DataFrame:
        return self._promotions[0]

    @cached_property
    def standardized(self) -> DataFrame:
        return cleaning.standardize_text(self.numbered)

    @cached_property
    def imputation_plan(self) -> list[cleaning.Imputation]:
        return cleaning.plan_imputation(self.standardized)

    @cached_property
    def imputed(self) -> DataFrame:
        return self._keep(cleaning.apply_imputation(self.standardized, self.imputation_plan))

    @cached_property
    def fences(self) -> list[cleaning.Fence]:
        return cleaning.iqr_fences(self.imputed, cleaning.numeric_data_columns(self.imputed))

    @cached_property
    def capped(self) -> DataFrame:
        return cleaning.cap_outliers(self.imputed, self.fences)

    @cached_property
    def cleaned(self) -> DataFrame:
        return _in_order(self.capped)

    # audit tables
    def quality_before(self) -> DataFrame:
        return profiling.quality_report(self.raw)

    def quality_after(self) -> DataFrame:
        return profiling.quality_report(self.capped)

    def notes_imputation(self) -> DataFrame:
        return cleaning.imputation_notes(self.raw_input.sparkSession, self.imputation_plan)

    def notes_outliers(self) -> DataFrame:
        return cleaning.outlier_notes(self.imputed, self.fences)

    def summary(self) -> DataFrame:
        return cleaning_summary_of(self.raw, self.capped)


def cleaning_summary_of(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, repeated rows, null cells and columns before and after cleaning."""
    def side(df: DataFrame, name: str) -> DataFrame:
        cols = data_columns(df)
        groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
            F.count(F.lit(1)).alias("_n"), profiling.total_nulls(df).alias("_nulls"))
        totals = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                            F.count(F.lit(1)).alias("distinct"),
                            F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"))
        return totals.select(F.lit(name).alias("side"), F.inline(F.array(
            F.struct(F.lit(0).alias("i"), F.lit("row_count").alias("metric"), F.col("rows").alias("v")),
            F.struct(F.lit(1).alias("i"), F.lit("duplicate_count").alias("metric"),
                     (F.col("rows") - F.col("distinct")).alias("v")),
            F.struct(F.lit(2).alias("i"), F.lit("total_null_count").alias("metric"), F.col("nulls").alias("v")),
            F.struct(F.lit(3).alias("i"), F.lit("columns").alias("metric"),
                     F.lit(len(cols)).cast("bigint").alias("v")))))
    both = side(before, "before").unionByName(side(after, "after"))
    return (both.groupBy("i", "metric")
            .agg(F.max(F.when(F.col("side") == "before", F.col("v"))).cast("bigint").alias("before"),
                 F.max(F.when(F.col("side") == "after", F.col("v"))).cast("bigint").alias("after"))
            .orderBy("i").select("metric", "before", "after"))


def _stages(spark: SparkSession, folder: str, checkpoint: bool = True) -> MemberCleaning:
    return MemberCleaning(read_table_in_order(spark, folder, TABLE), checkpoint=checkpoint)


# ---------------------------------------------------------------- report queries

def missing_tokens_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The member export with the standard missing-value tokens turned into nulls."""
    return _in_order(_stages(spark, folder, checkpoint=False).raw)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Type, nulls, null percentage and exact distinct values per column."""
    report = profiling.quality_report(_stages(spark, folder, checkpoint=False).raw)
    return save_table(report.coalesce(1), "quality-report")


def approx_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report with HyperLogLog distinct counts, for very large tables."""
    return profiling.quality_report(_stages(spark, folder, checkpoint=False).raw, approximate=True)


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and fully repeated rows of the export."""
    return profiling.duplicate_rows(_stages(spark, folder, checkpoint=False).raw)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Original and normalised name of every column, by position."""
    columns = data_columns(_stages(spark, folder).raw_input)
    return spark.createDataFrame(cleaning.header_mapping(columns),
                                 "position int, original_name string, normalized_name string")


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows removed, first occurrences kept in stored order."""
    return _in_order(_stages(spark, folder, checkpoint=False).deduplicated)


def blank_strings_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated table with blank strings as null, in stored order."""
    return _in_order(_stages(spark, folder, checkpoint=False).blanked)


def promote_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse rate and promotion decision of each date- or time-named text column."""
    s = _stages(spark, folder)
    return cleaning.promotions_frame(spark, s._dates[1])


def promote_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse rate and promotion decision of each remaining text column."""
    s = _stages(spark, folder)
    return cleaning.promotions_frame(spark, s._numbers[1])


def parse_currency_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Salary text and the amount it denotes (null when not a number)."""
    raw = _stages(spark, folder, checkpoint=False).raw
    return sort_stored(raw).select("member_id", F.col("salary").alias("salary_text"),
                      parse_decimal_text(F.col("salary")).alias("salary"))


def standardize_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw gender code, its standard label and how many rows carry it."""
    raw = _stages(spark, folder, checkpoint=False).raw
    return (raw.groupBy(F.col("gender").alias("gender_raw")).agg(F.count(F.lit(1)).alias("n"))
            .select("gender_raw", normalize_gender(F.col("gender_raw")).alias("gender"), "n"))


def strip_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary text columns stripped, with the literal nan as null, in stored order."""
    s = _stages(spark, folder)
    text_cols = [f.name for f in s.numbered.schema.fields
                 if f.dataType.simpleString() == "string" and f.name not in ORDER_COLS
                 and not cleaning.is_gender_column(f.name)]
    return sort_stored(s.standardized).select(*text_cols)


def fill_dates_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted timestamps filled forward, then backward, by row position."""
    s = _stages(spark, folder)
    ts = [f.name for f in s.dated.schema.fields if f.dataType.simpleString() == "timestamp_ntz"]
    filled = ordered_fill(s.dated.select(*ts, *ORDER_COLS), ts, position_col="position")
    return filled.select("position", *ts)


def impute_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every null filled by column type (median, forward/backward fill, mode)."""
    return _in_order(_stages(spark, folder).imputed)


def imputation_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that had nulls, how many, and how they were filled."""
    return save_table(_stages(spark, folder).notes_imputation().coalesce(1), "imputation-notes")


def cap_outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns clipped to the IQR fences, all rows kept, in stored order."""
    return _stages(spark, folder).cleaned


def outlier_notes(spark: SparkSession, folder: str) -> DataFrame:
    """IQR fences and number of capped values per numeric column."""
    return save_table(_stages(spark, folder).notes_outliers().coalesce(1), "outlier-notes")


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeated rows, null cells and columns before and after cleaning."""
    return save_table(_stages(spark, folder).summary().coalesce(1), "cleaning-summary")


def clean_member_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole cleaning job; return the cleaned member table, in stored order."""
    stages = _stages(spark, folder)
    write_tables(stages, new_work_dir(spark, "member-cleaning"))
    return stages.cleaned


def clean_member_records_job(spark: SparkSession, folder: str, output_dir: str) -> dict[str, DataFrame]:
    """Run the whole cleaning job and write every table below ``output_dir``.

    Each output folder is replaced, so a rerun never leaves stale or doubled rows.
    """
    return write_tables(_stages(spark, folder), output_dir)


def write_tables(s: MemberCleaning, output_dir: str) -> dict[str, DataFrame]:
    spark = s.raw_input.sparkSession
    tables = {
        "quality_before": s.quality_before(),
        "imputation_notes": s.notes_imputation(),
        "outlier_notes": s.notes_outliers(),
        "quality_after": s.quality_after(),
        "summary": s.summary(),
        "cleaned": s.cleaned,
    }
    base = output_dir.rstrip("/")
    for name, df in tables.items():
        target = df.coalesce(1) if name != "cleaned" else df
        target.write.mode("overwrite").parquet(f"{base}/{name}")
    return {name: spark.read.parquet(f"{base}/{name}") for name in tables}


def consolidate_records(records: DataFrame, key: str) -> DataFrame:
    """One row per key: every other column takes its first value in stored order, from whichever row has one.

    Text is stripped first; missing tokens and blanks are no values. ``source_rows`` counts the
    rows that went into a record. The first values are found within each task before the
    shuffle, so a key with very many rows does not load one task.
    """
    texts = {f.name for f in records.schema.fields if f.dataType.simpleString() == "string"} - {key, *ORDER_COLS}
    values = tokens_to_null(records, exclude=(key, *ORDER_COLS)).select(
        *[blank_to_null(strip_ws(F.col(f"`{c}`"))).alias(c) if c in texts else F.col(f"`{c}`") for c in records.columns])
    place = F.struct(*ORDER_COLS)
    first = [F.min_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), place)).alias(c)
             for c in data_columns(records) if c != key]
    return values.groupBy(key).agg(*first, F.count(F.lit(1)).alias("source_rows"))


def consolidate_member_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per member, merged from its repeated, re-padded and partly filled rows."""
    return consolidate_records(read_table_in_order(spark, folder, TABLE), "member_id")


# ---------------------------------------------------------------- SQL restatements
#
# The statements below restate each report for the member export's schema. File
# order is the scan order (``row_number() OVER ()``).

_STRING_COLS = ["member_id", "full_name", "gender", "join_date", "last_login_time", "salary",
                "email", "city", "lifetime_value", "notes"]
_ALL_COLS = ["member_id", "full_name", "gender", "join_date", "last_login_time", "salary", "age",
             "email", "city", "lifetime_value", "notes"]
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"
_NUM = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def _ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_cast({c} AS TIMESTAMP) "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS TIMESTAMP) "
            f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_cast(substr({c}, 7, 4) || '-' || "
            f"substr({c}, 1, 2) || '-' || substr({c}, 4, 2) AS TIMESTAMP) END")


def _num_sql(c: str) -> str:
    t = f"replace(replace({c}, ',', ''), '$', '')"
    return (f"CASE WHEN regexp_full_match({t}, '{_WS}*{_NUM}{_WS}*') "
            f"THEN CAST(regexp_extract({t}, '{_NUM}', 1) AS DOUBLE) END")


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _gender_sql(c: str) -> str:
    s = _strip_sql(c)
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN lower({s}) IN ('m', 'male') THEN 'Male' "
            f"WHEN lower({s}) IN ('f', 'female') THEN 'Female' ELSE array_to_string(list_transform("
            f"regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)'), lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') "
            f"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END")


_RAW_CTE = ("raw AS (SELECT row_number() OVER () - 1 AS pos, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" if c in _STRING_COLS else c
    for c in _ALL_COLS) + " FROM member_records)")
_DEDUP_CTE = ("dedup AS (SELECT min(pos) AS pos, " + ", ".join(_ALL_COLS) + " FROM raw GROUP BY "
              + ", ".join(_ALL_COLS) + ")")
_BLANK_CTE = ("blank AS (SELECT row_number() OVER (ORDER BY pos) - 1 AS pos, " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '{_WS}*') THEN NULL ELSE {c} END AS {c}" if c in _STRING_COLS else c
    for c in _ALL_COLS) + " FROM dedup)")
_TYPED_CTE = ("typed AS (SELECT pos, member_id, full_name, gender, "
              f"{_ts_sql('join_date')} AS join_date, {_ts_sql('last_login_time')} AS last_login_time, "
              f"{_num_sql('salary')} AS salary, CAST(age AS DOUBLE) AS age, email, city, "
              f"{_num_sql('lifetime_value')} AS lifetime_value, notes FROM blank)")
_STD_CTE = ("std AS (SELECT pos, " + ", ".join(
    f"nullif({_strip_sql(c)}, 'nan') AS {c}" for c in ["member_id", "full_name"]) + ", "
    + f"{_gender_sql('gender')} AS gender, join_date, last_login_time, salary, age, "
    + ", ".join(f"nullif({_strip_sql(c)}, 'nan') AS {c}" for c in ["email", "city"])
    + ", lifetime_value, " + f"nullif({_strip_sql('notes')}, 'nan') AS notes FROM typed)")


def _mode_sql(c: str) -> str:
    return (f"coalesce((SELECT {c} FROM std WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1), 'Unknown')")


def _fill_sql(c: str) -> str:
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND "
            f"CURRENT ROW), first_value({c} IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND UNBOUNDED FOLLOWING))")


_IMPUTED_CTE = ("imputed AS (SELECT pos, " + ", ".join([
    f"coalesce(member_id, {_mode_sql('member_id')}) AS member_id",
    f"coalesce(full_name, {_mode_sql('full_name')}) AS full_name",
    f"coalesce(gender, {_mode_sql('gender')}) AS gender",
    f"{_fill_sql('join_date')} AS join_date", f"{_fill_sql('last_login_time')} AS last_login_time",
    "coalesce(salary, (SELECT quantile_cont(salary, 0.5) FROM std)) AS salary",
    "coalesce(age, (SELECT quantile_cont(age, 0.5) FROM std)) AS age",
    f"coalesce(email, {_mode_sql('email')}) AS email", f"coalesce(city, {_mode_sql('city')}) AS city",
    "coalesce(lifetime_value, (SELECT quantile_cont(lifetime_value, 0.5) FROM std)) AS lifetime_value",
    f"coalesce(notes, {_mode_sql('notes')}) AS notes"]) + " FROM std)")
_FENCES_CTE = ("fences AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS {c}_lo, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS {c}_hi"
    for c in ["salary", "age", "lifetime_value"]) + " FROM imputed)")


def _cap_sql(c: str) -> str:
    return f"CASE WHEN {c} < {c}_lo THEN {c}_lo WHEN {c} > {c}_hi THEN {c}_hi ELSE {c} END"


_CAPPED_CTE = ("capped AS (SELECT pos, member_id, full_name, gender, join_date, last_login_time, "
               f"{_cap_sql('salary')} AS salary, {_cap_sql('age')} AS age, email, city, "
               f"{_cap_sql('lifetime_value')} AS lifetime_value, notes FROM imputed, fences)")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_ALL = ", ".join(_ALL_COLS)

MISSING_TOKENS_TO_NULL_SQL = _with(_RAW_CTE) + f"SELECT {_ALL} FROM raw"

QUALITY_REPORT_SQL = _with(_RAW_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'bigint' if c == 'age' else 'string'}' AS data_type, "
    f"count(*) - count({c}) AS null_count, "
    f"round_even(100.0 * (count(*) - count({c})) / count(*) * 100, 0) / 100 AS null_percent, "
    f"count(DISTINCT {c}) AS unique_values FROM raw" for c in _ALL_COLS)

DUPLICATE_ROW_COUNT_SQL = _with(_RAW_CTE) + (
    f"SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM raw)) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM raw)) AS duplicate_rows FROM raw")

NORMALIZE_HEADERS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS original_name,
       lower(replace(replace(trim(column_name), ' ', '_'), '-', '_')) AS normalized_name
FROM (DESCRIBE member_records)
"""

DROP_DUPLICATE_ROWS_SQL = _with(_RAW_CTE, _DEDUP_CTE) + f"SELECT {_ALL} FROM dedup ORDER BY pos"

BLANK_STRINGS_TO_NULL_SQL = _with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE) + f"SELECT {_ALL} FROM blank ORDER BY pos"

PROMOTE_DATE_COLUMNS_SQL = _with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_ts_sql(c)} IS NOT NULL THEN 1.0 ELSE 0.0 END) AS parse_rate, "
    f"avg(CASE WHEN {_ts_sql(c)} IS NOT NULL THEN 1.0 ELSE 0.0 END) >= 0.5 AS promoted FROM blank"
    for c in ["join_date", "last_login_time", "lifetime_value"])

PROMOTE_NUMERIC_COLUMNS_SQL = _with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_num_sql(c)} IS NOT NULL THEN 1.0 ELSE 0.0 END) AS parse_rate, "
    f"avg(CASE WHEN {_num_sql(c)} IS NOT NULL THEN 1.0 ELSE 0.0 END) >= 0.7 AS promoted FROM blank"
    for c in ["member_id", "full_name", "gender", "salary", "email", "city", "lifetime_value", "notes"])

PARSE_CURRENCY_AMOUNTS_SQL = _with(_RAW_CTE) + f"SELECT member_id, salary AS salary_text, {_num_sql('salary')} AS salary FROM raw"

STANDARDIZE_GENDER_SQL = _with(_RAW_CTE) + (
    f"SELECT gender AS gender_raw, {_gender_sql('gender')} AS gender, count(*) AS n FROM raw GROUP BY gender")

STRIP_TEXT_VALUES_SQL = (_with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE, _STD_CTE)
                         + "SELECT member_id, full_name, email, city, notes FROM std ORDER BY pos")

FILL_DATES_FORWARD_BACKWARD_SQL = (_with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE)
                                   + f"SELECT pos AS position, {_fill_sql('join_date')} AS join_date, "
                                   f"{_fill_sql('last_login_time')} AS last_login_time FROM typed ORDER BY pos")

IMPUTE_MISSING_VALUES_SQL = (_with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE, _STD_CTE, _IMPUTED_CTE)
                             + f"SELECT {_ALL} FROM imputed ORDER BY pos")

IMPUTATION_NOTES_SQL = _with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE, _STD_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing_before, " + (
        f"'Filled with median: ' || CAST((SELECT quantile_cont({c}, 0.5) FROM std) AS VARCHAR)"
        if c in ("salary", "age", "lifetime_value") else
        "'Filled with forward fill then backward fill'" if c in ("join_date", "last_login_time") else
        f"'Filled with mode: ' || {_mode_sql(c)}") + f" AS strategy FROM std HAVING count(*) > count({c})"
    for c in _ALL_COLS)

CAP_OUTLIERS_IQR_SQL = (_with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE, _STD_CTE, _IMPUTED_CTE, _FENCES_CTE,
                              _CAPPED_CTE) + f"SELECT {_ALL} FROM capped ORDER BY pos")
CLEAN_MEMBER_RECORDS_SQL = CAP_OUTLIERS_IQR_SQL

OUTLIER_NOTES_SQL = (_with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE, _STD_CTE, _IMPUTED_CTE, _FENCES_CTE)
                     + " UNION ALL ".join(
                         f"SELECT '{c}' AS column_name, {c}_lo AS lower_limit, {c}_hi AS upper_limit, "
                         f"count(*) FILTER (WHERE {c} < {c}_lo OR {c} > {c}_hi) AS values_capped, "
                         f"'Capped using IQR limits' AS decision FROM imputed, fences GROUP BY {c}_lo, {c}_hi"
                         for c in ["salary", "age", "lifetime_value"]))

CLEANING_SUMMARY_SQL = (_with(_RAW_CTE, _DEDUP_CTE, _BLANK_CTE, _TYPED_CTE, _STD_CTE, _IMPUTED_CTE, _FENCES_CTE,
                              _CAPPED_CTE) + f"""
SELECT 'row_count' AS metric, (SELECT count(*) FROM raw) AS before, (SELECT count(*) FROM capped) AS after
UNION ALL SELECT 'duplicate_count',
  (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM raw)),
  (SELECT count(*) FROM capped) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM capped))
UNION ALL SELECT 'total_null_count',
  (SELECT {' + '.join(f'count(*) - count({c})' for c in _ALL_COLS)} FROM raw),
  (SELECT {' + '.join(f'count(*) - count({c})' for c in _ALL_COLS)} FROM capped)
UNION ALL SELECT 'columns', {len(_ALL_COLS)}, {len(_ALL_COLS)}
""")

CONSOLIDATE_MEMBER_RECORDS_SQL = (
    f"WITH {_RAW_CTE} SELECT r.member_id, " + ", ".join(
        "arg_min(age, pos) AS age" if c == "age" else f"arg_min(nullif({_strip_sql(c)}, ''), pos) AS {c}"
        for c in _ALL_COLS if c != "member_id")
    + ", count(*) AS source_rows FROM (SELECT t.member_id, raw.* EXCLUDE (member_id) FROM raw JOIN "
      "(SELECT row_number() OVER () - 1 AS pos, member_id FROM member_records) t USING (pos)) r GROUP BY r.member_id")
