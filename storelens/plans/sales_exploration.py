"""Sales exploration of a store sales export.

Profiles the table, then reports trends, rankings, distributions and correlation.
Columns are found by role (see ``operators.roles``): for the store export the
date is ``order_date``, sales ``sales``, product ``product_id``, category
``category``, gender ``gender`` and age ``age``. Dates are text and parse only
from ``yyyy-MM-dd`` or ``MM/dd/yyyy``; sales that are null or NaN count as zero
in totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import parse_date_text
from storelens.functions.numbers import nan_to_null, number_value
from storelens.operators import calendar, profiling, sales
from storelens.operators.roles import SALES_ROLES, SEGMENTATION_ROLES, bind_roles
from storelens.sources.tables import ORDER_COLS, data_columns, read_table, read_table_in_order
from storelens.sources.workspace import save_table

TABLE = "retail_orders"


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def roles_of(df: DataFrame, overrides: dict | None = None) -> dict:
    return bind_roles(df.columns, SALES_ROLES, overrides)


def _sales_value(df: DataFrame, roles: dict):
    return F.coalesce(nan_to_null(number_value(df, roles["sales"])), F.lit(0.0))


def _order_date(roles: dict):
    return parse_date_text(F.col(f"`{roles['date']}`"))


# ---------------------------------------------------------------- profiling

def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the export: position, type, missing values; plus total rows."""
    return profiling.table_overview(load(spark, folder))



def describe_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric column."""
    return profiling.describe_numeric(load(spark, folder))


def column_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of every numeric column."""
    return profiling.mean_std(load(spark, folder))


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of every numeric column."""
    return profiling.medians(load(spark, folder))


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of every numeric column, smallest on ties."""
    return profiling.modes(load(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histogram of customer ages with empty bins kept."""
    df = load(spark, folder)
    return profiling.histogram(df, roles_of(df)["age"], bins=10)


def age_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of ages on a 200-point grid, and on histogram scale."""
    df = load(spark, folder)
    return profiling.density_curve(df, roles_of(df)["age"], points=200, bins=10)


def gender_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact gender value, most frequent first."""
    df = load(spark, folder)
    return profiling.value_counts(df, roles_of(df)["gender"], name="gender", count_name="n")


def numeric_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return profiling.correlation_matrix(load(spark, folder))


def preview_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the smallest row_id."""
    return profiling.preview(load(spark, folder), "row_id", 5)


# ---------------------------------------------------------------- trends and rankings

def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order date text and its parsed calendar date (null when unparseable)."""
    df = load(spark, folder)
    roles = roles_of(df)
    return df.select("row_id", F.col(roles["date"]).alias("order_date_text"),
                     _order_date(roles).alias("order_date"))


def monthly_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month over a gap-free calendar, labelled by month end."""
    df = load(spark, folder)
    roles = roles_of(df)
    return calendar.gap_free_totals(df, _order_date(roles), {"total_sales": F.sum(_sales_value(df, roles))},
                                    unit="month", label="month_end")


def quarterly_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar quarter over a gap-free calendar, labelled by quarter end."""
    df = load(spark, folder)
    roles = roles_of(df)
    return calendar.gap_free_totals(df, _order_date(roles), {"total_sales": F.sum(_sales_value(df, roles))},
                                    unit="quarter", label="quarter_end")


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per exact category value, highest first; all rows count."""
    df = load(spark, folder)
    roles = roles_of(df)
    return sales.revenue_by(df, roles["category"], _sales_value(df, roles), name="category")


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (yyyy-MM month, category); undated rows keep a null month."""
    df = load(spark, folder)
    roles = roles_of(df)
    month = F.date_format(_order_date(roles), "yyyy-MM")
    return sales.month_by_key(df, month, roles["category"], _sales_value(df, roles)).select(
        "month", F.col(roles["category"]).alias("category"), "revenue")


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue, ranked."""
    df = load(spark, folder)
    roles = roles_of(df)
    return sales.top_by_revenue(df, roles["product"], _sales_value(df, roles), k=10, name="product_id")


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of line sales per category, with exact counts."""
    df = load(spark, folder)
    roles = roles_of(df)
    return sales.approx_quartiles_by(df, roles["category"], nan_to_null(F.col(roles["sales"])))


def bind_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Which column plays each analysis role in the sales and transaction tables."""
    rows = []
    for table, roles in ((TABLE, SALES_ROLES), ("invoice_lines", SEGMENTATION_ROLES)):
        columns = read_table(spark, folder, table).columns
        for role, column in bind_roles(columns, roles).items():
            rows.append((table, role, column))
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


# ---------------------------------------------------------------- ingestion

def typed_orders(df: DataFrame) -> DataFrame:
    """The export with parsed order and ship dates, NaN sales as null and ``date_ok``."""
    out = []
    for name in df.columns:
        if name in ("order_date", "ship_date"):
            out.append(parse_date_text(F.col(name)).alias(name))
        elif name == "sales":
            out.append(nan_to_null(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out, parse_date_text(F.col("order_date")).isNotNull().alias("date_ok"))


def ingest_retail_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed export; return every row, with a flag for parseable order dates."""
    return save_table(typed_orders(load(spark, folder)), "retail-orders")


def ingest_retail_orders_job(spark: SparkSession, folder: str, output_dir: str) -> int:
    """Write the typed export to ``output_dir`` (replacing it); return bad-date rows."""
    typed = typed_orders(load(spark, folder))
    typed.write.mode("overwrite").parquet(output_dir)
    written = spark.read.parquet(output_dir)
    return written.filter(~F.col("date_ok")).count()


# ---------------------------------------------------------------- the whole job

def explore_sales(df: DataFrame, overrides: dict | None = None, text: DataFrame | None = None) -> dict[str, DataFrame]:
    """All exploration reports for a sales table; reports whose roles are unbound are skipped.

    ``text`` may give the same table with labels as they were written; rankings and trends then
    read it, so that a category ``007`` is not shown as a number.
    """
    roles = roles_of(df, overrides)
    out = {"overview": profiling.table_overview(df), "preview": _first_rows(df)}
    if profiling.numeric_columns(df):
        described = profiling.describe_numeric(df)
        out |= {"describe": described, "column_mean": described.select("column_name", "mean", "std"),
                "column_median": described.select("column_name", F.col("p50").alias("median")),
                "modes": profiling.modes(df)}
    if len(profiling.numeric_columns(df)) >= 2:
        out["correlation"] = profiling.correlation_matrix(df)
    if roles["age"]:
        ages = df.select(number_value(df, roles["age"]).alias("age"))
        out["age_histogram"] = profiling.histogram(ages, "age")
        out["age_density"] = profiling.density_curve(ages, "age")
    df = df if text is None else text
    value = _sales_value(df, roles) if roles["sales"] else None
    if roles["date"] and value is not None:
        date = _order_date(roles)
        out["monthly_sales"] = calendar.gap_free_totals(df, date, {"total_sales": F.sum(value)},
                                                        "month", "month_end")
        out["quarterly_sales"] = calendar.gap_free_totals(df, date, {"total_sales": F.sum(value)},
                                                          "quarter", "quarter_end")
    if roles["gender"]:
        out["gender_breakdown"] = profiling.value_counts(df, roles["gender"], "gender", "n")
    if roles["product"] and value is not None:
        out["top_products"] = sales.top_by_revenue(df, roles["product"], value, 10)
    if roles["category"] and value is not None:
        out["category_revenue"] = sales.revenue_by(df, roles["category"], value)
    if roles["category"] and value is not None and roles["date"]:
        month = F.date_format(_order_date(roles), "yyyy-MM")
        out["monthly_category_revenue"] = sales.month_by_key(df, month, roles["category"], value)
    return out


# ---------------------------------------------------------------- SQL restatements

_DATE_SQL = """CASE
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(order_date AS DATE)
  WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    THEN try_cast(substr(order_date, 7, 4) || '-' || substr(order_date, 1, 2) || '-' || substr(order_date, 4, 2) AS DATE)
END"""

_SALES_SQL = "coalesce(CASE WHEN isnan(sales) THEN NULL ELSE sales END, 0.0)"

PARSE_ORDER_DATES_SQL = f"""
SELECT row_id, order_date AS order_date_text, {_DATE_SQL} AS order_date FROM retail_orders
"""

MONTHLY_SALES_TOTALS_SQL = f"""
WITH d AS (SELECT {_DATE_SQL} AS d, {_SALES_SQL} AS v FROM retail_orders),
m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS p, sum(v) AS t FROM d WHERE d IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) AS p FROM m)
SELECT last_day(s.p) AS month_end, coalesce(m.t, 0.0) AS total_sales
FROM s LEFT JOIN m USING (p) ORDER BY 1
"""

QUARTERLY_SALES_TOTALS_SQL = f"""
WITH d AS (SELECT {_DATE_SQL} AS d, {_SALES_SQL} AS v FROM retail_orders),
m AS (SELECT CAST(date_trunc('quarter', d) AS DATE) AS p, sum(v) AS t FROM d WHERE d IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 3 MONTH)) AS DATE) AS p FROM m)
SELECT last_day(s.p + INTERVAL 2 MONTH) AS quarter_end, coalesce(m.t, 0.0) AS total_sales
FROM s LEFT JOIN m USING (p) ORDER BY 1
"""

CATEGORY_REVENUE_SQL = f"""
SELECT category, sum({_SALES_SQL}) AS revenue FROM retail_orders
WHERE category IS NOT NULL GROUP BY category ORDER BY revenue DESC, category
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT strftime({_DATE_SQL}, '%Y-%m') AS month, category, sum({_SALES_SQL}) AS revenue
FROM retail_orders GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM (SELECT product_id, sum({_SALES_SQL}) AS revenue FROM retail_orders
      WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 10
"""

GENDER_BREAKDOWN_SQL = """
SELECT gender, count(*) AS n FROM retail_orders WHERE gender IS NOT NULL
GROUP BY gender ORDER BY n DESC, gender
"""

PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM retail_orders ORDER BY row_id LIMIT 5"

_NUMERIC = ["row_id", "age", "quantity", "discount", "sales"]


def _num_sql(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


COLUMN_MEAN_STD_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({_num_sql(c)}) AS mean, stddev_samp({_num_sql(c)}) AS std "
    f"FROM retail_orders" for c in _NUMERIC)

COLUMN_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({_num_sql(c)}, 0.5) AS median FROM retail_orders"
    for c in _NUMERIC)

DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_num_sql(c)}) AS count, avg({_num_sql(c)}) AS mean, "
    f"stddev_samp({_num_sql(c)}) AS std, min({_num_sql(c)}) AS min, "
    f"quantile_cont({_num_sql(c)}, 0.25) AS p25, quantile_cont({_num_sql(c)}, 0.5) AS p50, "
    f"quantile_cont({_num_sql(c)}, 0.75) AS p75, max({_num_sql(c)}) AS max FROM retail_orders"
    for c in _NUMERIC)

COLUMN_MODES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT v FROM (SELECT {_num_sql(c)} AS v, count(*) AS n FROM retail_orders GROUP BY 1)
        WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1) AS mode,
       (SELECT n FROM (SELECT {_num_sql(c)} AS v, count(*) AS n FROM retail_orders GROUP BY 1)
        WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1) AS frequency""" for c in _NUMERIC)

NUMERIC_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count({_num_sql(a)}, {_num_sql(b)}) >= 2
             AND regr_sxx({_num_sql(a)}, {_num_sql(b)}) > 0 AND regr_syy({_num_sql(a)}, {_num_sql(b)}) > 0
            THEN {'1.0' if a == b else f'regr_sxy({_num_sql(a)}, {_num_sql(b)}) / sqrt(regr_sxx({_num_sql(a)}, {_num_sql(b)}) * regr_syy({_num_sql(a)}, {_num_sql(b)}))'}
       END AS r FROM retail_orders""" for a in _NUMERIC for b in _NUMERIC)

AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS v FROM retail_orders WHERE age IS NOT NULL),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS b FROM v),
c AS (SELECT least(CAST(floor((v - a) / ((b - a) / 10)) AS INTEGER) + 1, 10) AS bin, count(*) AS n
      FROM v, s GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, a + (g.bin - 1) * ((b - a) / 10) AS lo, a + g.bin * ((b - a) / 10) AS hi,
       coalesce(c.n, 0) AS n
FROM (SELECT unnest(range(1, 11)) AS bin) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin ORDER BY 1
"""

AGE_DENSITY_CURVE_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS v FROM retail_orders WHERE age IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS a, max(v) AS b FROM v),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS point),
x AS (SELECT point, a + point * (b - a) / 199 AS x, p.* FROM g, p)
SELECT point, x.x AS x,
       sum(exp(-pow((x.x - v.v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((x.x - v.v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) * n * (b - a) / 10 AS scaled
FROM x, v GROUP BY point, x.x, n, h, a, b ORDER BY point
"""

INGEST_RETAIL_ORDERS_SQL = f"""
SELECT row_id, order_id, {_DATE_SQL} AS order_date,
  CASE WHEN regexp_full_match(ship_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(ship_date AS DATE)
       WHEN regexp_full_match(ship_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN try_cast(substr(ship_date, 7, 4) || '-' || substr(ship_date, 1, 2) || '-' || substr(ship_date, 4, 2) AS DATE)
  END AS ship_date,
  ship_mode, customer_id, customer_name, segment, gender, age, country, city, state, postal_code,
  region_name, product_id, category, sub_category, product_name, quantity, discount,
  CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
  ({_DATE_SQL}) IS NOT NULL AS date_ok
FROM retail_orders
"""

_SCHEMA = [("row_id", "bigint"), ("order_id", "string"), ("order_date", "string"), ("ship_date", "string"),
           ("ship_mode", "string"), ("customer_id", "string"), ("customer_name", "string"), ("segment", "string"),
           ("gender", "string"), ("age", "bigint"), ("country", "string"), ("city", "string"),
           ("state", "string"), ("postal_code", "string"), ("region_name", "string"), ("product_id", "string"),
           ("category", "string"), ("sub_category", "string"), ("product_name", "string"),
           ("quantity", "bigint"), ("discount", "double"), ("sales", "double")]

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if t == 'double' else ''}) AS null_count, "
    f"count(*) AS row_count FROM retail_orders" for i, (c, t) in enumerate(_SCHEMA))


def monthly_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Month x category revenue in wide form: one column per category, null where absent.

    Rows without a parseable date form the null month; months without rows are
    not filled. Categories become columns, so they are collected first (there
    are few); the pivot itself is one grouped aggregation.
    """
    df = load(spark, folder)
    roles = roles_of(df)
    month = F.date_format(_order_date(roles), "yyyy-MM")
    return sales.month_by_key_wide(df, month, roles["category"], _sales_value(df, roles))


def _first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first rows in stored order, where the table carries it."""
    ordered = df.orderBy(*ORDER_COLS) if set(ORDER_COLS) <= set(df.columns) else df
    return ordered.limit(n).select(*[F.col(f"`{c}`") for c in data_columns(df)])


def explore_sales_job(spark: SparkSession, folder: str, output_dir: str,
                      overrides: dict | None = None) -> dict[str, DataFrame]:
    """Run every exploration report on the store export and write each below ``output_dir``.

    Report folders are replaced on each run.
    """
    return write_reports(explore_sales(read_table_in_order(spark, folder, TABLE), overrides), output_dir)


def write_reports(tables: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write each small report to a folder of its name, replacing an earlier one, and read it back."""
    base = output_dir.rstrip("/")
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}")
    return {name: df.sparkSession.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in tables.items()}
