"""Cleaning job: each stage against SQL over the same tables, plus worked cases."""

from __future__ import annotations

import os

import pytest

from storelens.functions.numbers import parse_decimal_text
from storelens.functions.text import blank_to_null, normalize_gender, strip_ws
from storelens.plans import member_cleaning as mc
from storelens.plans.member_cleaning import MemberCleaning
from storelens.sources.tables import with_stored_order
from tests.oracle import assert_same

CASES = [
    (mc.missing_tokens_to_null, mc.MISSING_TOKENS_TO_NULL_SQL, False),
    (mc.quality_report, mc.QUALITY_REPORT_SQL, False),
    (mc.duplicate_row_count, mc.DUPLICATE_ROW_COUNT_SQL, False),
    (mc.normalize_headers, mc.NORMALIZE_HEADERS_SQL, False),
    (mc.drop_duplicate_rows, mc.DROP_DUPLICATE_ROWS_SQL, True),
    (mc.blank_strings_to_null, mc.BLANK_STRINGS_TO_NULL_SQL, True),
    (mc.promote_date_columns, mc.PROMOTE_DATE_COLUMNS_SQL, False),
    (mc.promote_numeric_columns, mc.PROMOTE_NUMERIC_COLUMNS_SQL, False),
    (mc.parse_currency_amounts, mc.PARSE_CURRENCY_AMOUNTS_SQL, False),
    (mc.standardize_gender, mc.STANDARDIZE_GENDER_SQL, False),
    (mc.strip_text_values, mc.STRIP_TEXT_VALUES_SQL, True),
    (mc.fill_dates_forward_backward, mc.FILL_DATES_FORWARD_BACKWARD_SQL, False),
    (mc.impute_missing_values, mc.IMPUTE_MISSING_VALUES_SQL, True),
    (mc.imputation_notes, mc.IMPUTATION_NOTES_SQL, False),
    (mc.cap_outliers_iqr, mc.CAP_OUTLIERS_IQR_SQL, True),
    (mc.outlier_notes, mc.OUTLIER_NOTES_SQL, False),
    (mc.cleaning_summary, mc.CLEANING_SUMMARY_SQL, True),
    (mc.clean_member_records, mc.CLEAN_MEMBER_RECORDS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql, ordered):
    assert_same(query(spark, medium_dir), medium_dir, sql, ordered=ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql, ordered):
    odd = os.path.join(data_root, "odd")
    assert_same(query(spark, odd), odd, sql, ordered=ordered)


def test_approx_quality_report_close_to_exact(spark, medium_dir):
    exact = {r[0]: r for r in mc.quality_report(spark, medium_dir).collect()}
    approx = {r[0]: r for r in mc.approx_quality_report(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert a["null_count"] == e["null_count"] and a["null_percent"] == e["null_percent"]
        assert abs(a["unique_values"] - e["unique_values"]) <= 0.05 * e["unique_values"]


def _dirty(spark, tmp_out):
    # Made-up member rows exercising padding, placeholders and currency text.
    rows = [(" Ann", "f", None, "$1,000", 20), ("Ann", "f", None, "$1,000", 20),
            (" Ann", "f", None, "$1,000", 20), (" Bob ", "M", "2024-01-02", "$2,000", 30),
            ("Cy", "non-binary", "bad", "oops", None), ("  ", "FEMALE", "2024-01-05", "$3,000", 40),
            ("Di", None, "2024-01-09", "$100,000", 50)]
    df = spark.createDataFrame(rows, "` Full Name ` string, Gender string, `Join-Date` string, "
                                     "Salary string, Age long")
    path = os.path.join(tmp_out, "dirty.parquet")
    df.coalesce(1).write.parquet(path)
    return with_stored_order(spark.read.parquet(path))


def test_worked_example(spark, tmp_out):
    s = MemberCleaning(_dirty(spark, tmp_out), checkpoint=True)
    out = [tuple(r) for r in s.cleaned.collect()]
    assert [r[0] for r in out] == ["Ann", "Ann", "Bob", "Cy", "Ann", "Di"]
    assert [r[1] for r in out] == ["Female", "Female", "Male", "Non-Binary", "Female", "Female"]
    assert [str(r[2].date()) for r in out] == ["2024-01-02", "2024-01-02", "2024-01-02", "2024-01-02",
                                                "2024-01-05", "2024-01-09"]
    dates = {d.column_name: d for d in s._dates[1]}
    assert dates["join_date"].parse_rate == pytest.approx(3 / 6)
    assert dates["join_date"].promoted
    notes = {r[0]: r for r in s.notes_imputation().collect()}
    assert notes["join_date"]["missing_before"] == 3
    assert notes["age"]["strategy"] == "Filled with median: 30.0"
    summary = {r[0]: (r[1], r[2]) for r in s.summary().collect()}
    assert summary["row_count"] == (7, 6)
    assert summary["duplicate_count"] == (1, 1)
    assert summary["columns"] == (5, 5)
    capped = {r[0]: r for r in s.notes_outliers().collect()}
    assert set(capped) == {"salary", "age"}
    for r in s.cleaned.collect():
        assert capped["salary"]["lower_limit"] <= r["salary"] <= capped["salary"]["upper_limit"]


def test_expressions(spark):
    # Made-up values covering the edge cases of each expression.
    df = spark.createDataFrame([(" $1,000 ",), ("2500.00",), ("1d",), ("0x1p3",), (".5e1",), ("oops",),
                                (None,), ("\t　",), ("-3.",)], "v string")
    got = [r[0] for r in df.select(parse_decimal_text("v")).collect()]
    assert got == [1000.0, 2500.0, None, None, 5.0, None, None, None, -3.0]
    blanks = [r[0] for r in df.select(blank_to_null("v")).collect()]
    assert blanks[7] is None and blanks[0] == " $1,000 "
    g = spark.createDataFrame([(" f ",), ("MALE",), ("non-binary",), ("unknown",), (None,), ("o'neil x",)], "g string")
    assert [r[0] for r in g.select(normalize_gender("g")).collect()] == \
        ["Female", "Male", "Non-Binary", "Unknown", None, "O'Neil X"]
    s = spark.createDataFrame([("  a b \x1f",)], "s string")
    assert s.select(strip_ws("s")).first()[0] == "a b"


def test_header_collision_raises(spark):
    from storelens.operators.cleaning import header_mapping
    with pytest.raises(ValueError):
        header_mapping(["A b", "a-b"])


def test_fill_across_buckets(spark, tmp_out):
    from storelens.operators.ordering import ordered_fill
    rows = [(None,), (None,), (1,), (None,), (None,), (2,), (None,), (None,), (None,), (3,), (None,)]
    path = os.path.join(tmp_out, "fill.parquet")
    spark.createDataFrame(rows, "x long").coalesce(1).write.parquet(path)
    df = with_stored_order(spark.read.parquet(path))
    for bucket_rows in (1, 2, 3, 4, 100):
        out = ordered_fill(df, ["x"], position_col="pos", bucket_rows=bucket_rows).orderBy("pos").collect()
        assert [r["pos"] for r in out] == list(range(11))
        assert [r["x"] for r in out] == [1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 3]


def test_exact_quantiles_against_numpy(spark):
    import random

    import numpy as np

    from storelens.operators import statistics
    random.seed(7)
    rows = [(random.gauss(0, 1) if i % 7 else None, float(random.randint(0, 5)), float(i)) for i in range(2000)]
    rows += [(5.0, 5.0, None)] * 300
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = [0.25, 0.5, 0.75, 0.1, 0.999]
    got = statistics.exact_quantiles(df, ["a", "b", "c"], probs)
    for idx, col in enumerate(["a", "b", "c"]):
        vals = np.array([r[idx] for r in rows if r[idx] is not None])
        assert np.allclose(got[col], np.quantile(vals, probs), rtol=0, atol=1e-12)


@pytest.mark.parametrize("n", [100, 5000])
def test_quantiles_of_columns_with_infinities_and_extremes(spark, n):
    from storelens.operators import statistics
    inf = float("inf")
    df = spark.range(n).selectExpr("double(id) as a").union(
        spark.createDataFrame([(inf,), (-inf,), (1.7e308,), (-1.7e308,)], "a double"))
    assert statistics.exact_quantiles(df, ["a"], [0.0, 0.5, 1.0])["a"] == [-inf, (n - 1) / 2, inf]


def test_dates_with_a_trailing_newline_are_no_dates(spark):
    from storelens.functions.dates import parse_date_text
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",), ("01/02/2024\n",)], "d string")
    assert [str(r[0]) for r in df.select(parse_date_text("d")).collect()] == ["2024-01-02", "None", "None"]


def test_whole_job_writes_every_table_and_replaces_it(spark, small_dir, tmp_out):
    first = mc.clean_member_records_job(spark, small_dir, tmp_out)
    rows = {name: df.count() for name, df in first.items()}
    again = mc.clean_member_records_job(spark, small_dir, tmp_out)
    assert rows == {name: df.count() for name, df in again.items()} and rows["cleaned"] > 0 and rows["summary"] == 4
