"""Sales exploration reports against SQL over the same tables, plus worked cases."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import profiling
from storelens.plans import sales_exploration as sales
from tests.oracle import assert_same

CASES = [
    (sales.parse_order_dates, sales.PARSE_ORDER_DATES_SQL),
    (sales.monthly_sales_totals, sales.MONTHLY_SALES_TOTALS_SQL),
    (sales.quarterly_sales_totals, sales.QUARTERLY_SALES_TOTALS_SQL),
    (sales.category_revenue, sales.CATEGORY_REVENUE_SQL),
    (sales.monthly_category_revenue, sales.MONTHLY_CATEGORY_REVENUE_SQL),
    (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.gender_breakdown, sales.GENDER_BREAKDOWN_SQL),
    (sales.preview_first_rows, sales.PREVIEW_FIRST_ROWS_SQL),
    (sales.column_mean_std, sales.COLUMN_MEAN_STD_SQL),
    (sales.column_medians, sales.COLUMN_MEDIANS_SQL),
    (sales.describe_numeric_columns, sales.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (sales.column_modes, sales.COLUMN_MODES_SQL),
    (sales.numeric_correlation_matrix, sales.NUMERIC_CORRELATION_MATRIX_SQL),
    (sales.age_histogram, sales.AGE_HISTOGRAM_SQL),
    (sales.age_density_curve, sales.AGE_DENSITY_CURVE_SQL),
    (sales.ingest_retail_orders, sales.INGEST_RETAIL_ORDERS_SQL),
    (sales.table_overview, sales.TABLE_OVERVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql):
    assert_same(query(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(query(spark, odd), odd, sql)


def _fixture(spark):
    rows = [("2024-01-05", "Pen", "Office", "F", 20, 10.0),
            ("2024-01-31", "Desk", "Furniture", "M", 30, 200.0),
            ("2024-03-10", "Pen", "Office", "F", 30, 30.0),
            ("2024-07-01", "Lamp", "Furniture", "F", 40, 60.0),
            ("bad", "Pen", "Office", "M", None, 5.0),
            ("2024-07-15", None, None, None, 70, None)]
    return spark.createDataFrame(rows, "`Order Date` string, Product string, Category string, "
                                       "Gender string, Age long, Sales double")


def test_worked_example(spark):
    df = _fixture(spark)
    out = sales.explore_sales(df)
    monthly = [(str(r[0]), r[1]) for r in out["monthly_sales"].collect()]
    assert monthly == [("2024-01-31", 210.0), ("2024-02-29", 0.0), ("2024-03-31", 30.0),
                       ("2024-04-30", 0.0), ("2024-05-31", 0.0), ("2024-06-30", 0.0),
                       ("2024-07-31", 60.0)]
    quarterly = [(str(r[0]), r[1]) for r in out["quarterly_sales"].collect()]
    assert quarterly == [("2024-03-31", 240.0), ("2024-06-30", 0.0), ("2024-09-30", 60.0)]
    hist = [r["n"] for r in out["age_histogram"].collect()]
    assert hist == [1, 0, 2, 0, 1, 0, 0, 0, 0, 1]
    assert [tuple(r) for r in out["gender_breakdown"].collect()] == [("F", 3), ("M", 2)]
    assert [tuple(r) for r in out["category_revenue"].collect()] == [("Furniture", 260.0), ("Office", 45.0)]
    assert [(r[1], r[2]) for r in out["top_products"].collect()] == [("Desk", 200.0), ("Lamp", 60.0), ("Pen", 45.0)]
    corr = {(r[0], r[1]): r[2] for r in out["correlation"].collect()}
    assert corr[("Age", "Sales")] == pytest.approx(0.237826, abs=1e-6)
    assert corr[("Sales", "Age")] == pytest.approx(0.237826, abs=1e-6)
    stats = {r["column_name"]: r for r in profiling.mean_std(df).collect()}
    assert stats["Age"]["mean"] == pytest.approx(38)
    assert stats["Age"]["std"] == pytest.approx(19.235384, abs=1e-6)
    med = {r[0]: r[1] for r in profiling.medians(df).collect()}
    assert med["Age"] == 30
    modes = {r[0]: (r[1], r[2]) for r in profiling.modes(df).collect()}
    assert modes["Age"] == (30.0, 2) and modes["Sales"] == (5.0, 1)
    pivot = {(r[0], r[1]): r[2] for r in out["monthly_category_revenue"].collect()}
    assert pivot[(None, "Office")] == 5.0 and pivot[("2024-01", "Furniture")] == 200.0
    assert ("2024-03", "Furniture") not in pivot


def test_constant_column_histogram_and_no_density(spark):
    df = spark.createDataFrame([(5,), (5,), (None,)], "age long")
    hist = profiling.histogram(df, "age").collect()
    assert len(hist) == 10 and hist[0]["lo"] == 4.5 and hist[-1]["hi"] == 5.5
    assert sum(r["n"] for r in hist) == 2
    full = [r for r in hist if r["n"]]
    assert len(full) == 1 and full[0]["lo"] <= 5 <= full[0]["hi"]
    assert profiling.density_curve(df, "age").count() == 0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (float("nan"), 4.0)], "a double, b double")
    r = {(x[0], x[1]): x[2] for x in profiling.correlation_matrix(df).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] is None and r[("b", "b")] == 1.0


def test_bind_column_roles(spark, medium_dir):
    rows = {(r[0], r[1]): r[2] for r in sales.bind_column_roles(spark, medium_dir).collect()}
    assert len(rows) == 11
    assert rows[("retail_orders", "product")] == "product_id"
    assert rows[("retail_orders", "date")] == "order_date"
    assert rows[("invoice_lines", "customer")] == "customer_id"
    assert rows[("invoice_lines", "total")] is None
    assert rows[("invoice_lines", "price")] == "price"


def test_table_overview(spark, medium_dir):
    rows = {r["column_name"]: r for r in sales.table_overview(spark, medium_dir).collect()}
    df = sales.load(spark, medium_dir)
    n = df.count()
    assert rows["sales"]["null_count"] == df.filter(F.col("sales").isNull() | F.isnan("sales")).count()
    assert all(r["row_count"] == n for r in rows.values())
    assert rows["row_id"]["position"] == 1 and rows["row_id"]["data_type"] == "bigint"


def test_approx_quantiles_within_band(spark, medium_dir):
    df = sales.load(spark, medium_dir)
    got = {r["category"]: r for r in sales.approx_sales_quantiles(spark, medium_dir).collect()}
    vals = {}
    for r in df.select("category", "sales").collect():
        if r[1] is not None and r[1] == r[1]:
            vals.setdefault(r[0], []).append(r[1])
    assert set(got) == set(vals)
    for cat, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[cat][name]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_wide_pivot_keeps_categories_that_differ_in_case(spark, tmp_out):
    from storelens.operators.sales import month_by_key_wide
    df = spark.createDataFrame([("2024-01", "Toys", 1.0), ("2024-01", "toys", 2.0), ("2024-02", "Toys", 4.0)],
                               "m string, c string, v double")
    month_by_key_wide(df, F.col("m"), "c", F.col("v")).write.parquet(os.path.join(tmp_out, "wide"))
    found = spark.read.parquet(os.path.join(tmp_out, "wide")).orderBy("month")
    assert found.columns == ["month", "Toys", "toys_2"]
    assert [tuple(r) for r in found.collect()] == [("2024-01", 1.0, 2.0), ("2024-02", 4.0, None)]
