"""Seasons, preferences and settled returns, against SQL and rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from storelens.operators.returns import settle
from storelens.plans import customer_returns, sales_planning
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (sales_planning.customer_group_preferences, sales_planning.CUSTOMER_GROUP_PREFERENCES_SQL),
    (customer_returns.settle_returns, customer_returns.SETTLE_RETURNS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, query, sql, table_set):
    folder = os.path.join(data_root, table_set)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_seasons_match_sql(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    columns, rows = duckdb_rows(folder, sales_planning.CATEGORY_SEASONALITY_SQL)
    found = sales_planning.category_seasonality(spark, folder)
    assert found.columns == columns
    # averages often end in a 5 that rounding would send either way, so values are compared unrounded
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {r[:2]: pytest.approx(r[2:], rel=1e-12) for r in rows}


def test_returns_take_back_only_what_is_in_hand(spark):
    rng = random.Random(5)
    rows, expected = {}, {}
    for _ in range(600):
        cancelled = rng.random() < 0.5
        at = f"2024-01-{rng.randint(1, 6):02} {rng.randint(0, 3):02}:00:00"
        rows[rng.choice("aab"), at, float(rng.randint(0, 3)) if cancelled else None] = rng.randint(1, 9)
    in_hand = defaultdict(int)
    for (key, at, price), units in sorted(rows.items(), key=lambda r: (r[0][1], r[0][2] is not None, -(r[0][2] or 0))):
        taken = 0 if price is None else min(units, in_hand[key])
        in_hand[key] += units if price is None else -taken
        expected[key, at, price] = taken
    events = spark.createDataFrame([(k, at, p, 0 if p is not None else n, n if p is not None else 0) for (k, at, p), n in rows.items()],
                                   "key string, at string, price double, bought long, returned long").selectExpr(
        "key", "cast(at as timestamp_ntz) at", "price", "bought", "returned")
    found = settle(events, ["key"]).collect()
    assert {(r["key"], str(r["at"]), r["price"]): r["matched"] for r in found} == expected


@pytest.fixture()
def few_orders(spark, tmp_out):
    rows = [(1, "2023-01-05", " Chairs", "Office", 30, "m", 10.0), (2, "01/20/2024", "chairs", "Office", 39, "MALE", 30.0),
            (3, "2023-02-01", "lamps", "Desk", 41, "f", 0.0), (4, "TBD", "lamps", "Desk", 35, "Male ", 40.0),
            (5, None, "lamps", "Desk", None, "f", 99.0), (6, None, "lamps", "Desk", 20, " ", float("nan"))]
    orders = spark.createDataFrame(rows, "row_id long, order_date string, category string, sub_category string, age long, gender string, sales double")
    orders.write.parquet(f"{tmp_out}/t/retail_orders.parquet")
    orders.limit(0).write.parquet(f"{tmp_out}/none/retail_orders.parquet")
    return tmp_out


def test_season_counts_empty_months(spark, few_orders):
    found = {(r[0], r[1]): (r[2], r[3]) for r in sales_planning.category_seasonality(spark, f"{few_orders}/t").collect()}
    assert len(found) == 24 and found["chairs", 1] == (20.0, pytest.approx(20 / (40 / 13)))
    assert found["chairs", 7] == (0.0, 0.0) and found["lamps", 2] == (0.0, None)


def test_preferences_of_groups(spark, few_orders):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales_planning.customer_group_preferences(spark, f"{few_orders}/t").collect()}
    assert found == {("Male", 30, "Office"): (40.0, 0.5, 1.0), ("Male", 30, "Desk"): (40.0, 0.5, 1.0),
                     ("Female", 40, "Desk"): (0.0, None, None)}


def test_no_orders_give_no_rows(spark, few_orders):
    for query in (sales_planning.category_seasonality, sales_planning.customer_group_preferences):
        assert query(spark, f"{few_orders}/none").count() == 0
