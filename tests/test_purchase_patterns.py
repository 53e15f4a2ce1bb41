"""What is bought together, scores and retention, against SQL and worked cases made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from itertools import permutations

import pytest

from storelens.operators import baskets
from storelens.plans import member_cleaning
from storelens.plans import purchase_patterns as patterns
from tests.oracle import assert_same

CASES = [
    (patterns.products_bought_together, patterns.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (patterns.recommend_products, patterns.RECOMMEND_PRODUCTS_SQL),
    (patterns.customer_rfm_quintile_scores, patterns.CUSTOMER_RFM_QUINTILE_SCORES_SQL),
    (patterns.customer_cohort_retention, patterns.CUSTOMER_COHORT_RETENTION_SQL),
    (member_cleaning.consolidate_member_records, member_cleaning.CONSOLIDATE_MEMBER_RECORDS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, query, sql, table_set):
    folder = os.path.join(data_root, table_set)
    assert_same(query(spark, folder), folder, sql)


def test_long_baskets_count_in_full(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART_ITEMS", 3)
    content = {1: "abcdefghijk", 2: "ab", 3: "bck", 4: "z"}
    items = spark.createDataFrame([(b, i) for b, all_items in content.items() for i in all_items], "basket long, item string")
    expected = Counter(pair for all_items in content.values() for pair in permutations(all_items, 2))
    found = baskets.companions(items, "basket", "item", k=20).collect()
    assert {(r["item"], r["companion"]): r["together"] for r in found} == expected
    best = {r["item"]: r["companion"] for r in found if r["rank"] == 1}
    assert best["a"] == "b" and best["c"] == "b" and "z" not in best


@pytest.fixture()
def few_customers(spark, tmp_out):
    rows = [("i1", "p", 1, "2024-01-05", 2.0, 1), ("i2", "p", 1, "2024-03-05", 2.0, 1), ("i3", "q", 1, "2024-01-20", 9.0, 2),
            ("i4", "q", 1, "2024-02-01", 9.0, 3), ("i5", "q", -1, "2024-06-01", 9.0, 3), ("i6", "q", 1, "2024-06-01", 9.0, None)]
    lines = spark.createDataFrame(rows, "invoice string, stock_code string, quantity long, day string, price double, customer_id long")
    lines.selectExpr("*", "cast(day as timestamp_ntz) invoice_date").write.parquet(f"{tmp_out}/t/invoice_lines.parquet")
    lines.selectExpr("*", "cast(day as timestamp_ntz) invoice_date").limit(0).write.parquet(f"{tmp_out}/none/invoice_lines.parquet")
    return tmp_out


def test_retention_fills_months_without_buyers(spark, few_customers):
    rows = patterns.customer_cohort_retention(spark, f"{few_customers}/t").orderBy("cohort_month", "months_since").collect()
    assert [(str(r[0]), *r[1:]) for r in rows] == [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 0, 0.0), ("2024-01-01", 2, 2, 1, 0.5),
        ("2024-02-01", 0, 1, 1, 1.0), ("2024-02-01", 1, 1, 0, 0.0)]


def test_scores_of_few_customers(spark, few_customers):
    found = {r["customer_id"]: tuple(r)[-3:] for r in patterns.customer_rfm_quintile_scores(spark, f"{few_customers}/t").collect()}
    assert found == {1: (4, 4, 1), 2: (1, 1, 2), 3: (2, 1, 2)}


def test_no_lines_give_no_rows(spark, few_customers):
    for query, _ in CASES[:4]:
        assert query(spark, f"{few_customers}/none").count() == 0
