"""Physical plans: no Python evaluation, pruned scans, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from storelens.plans import customer_segmentation as seg
from storelens.plans import member_cleaning as mc
from storelens.plans import sales_exploration as sales
from storelens.plans import sentiment as st

REPORTS = [sales.monthly_sales_totals, sales.category_revenue, sales.top_products_by_revenue,
           sales.gender_breakdown, seg.customer_rfm, seg.country_revenue, seg.monthly_invoice_revenue,
           seg.distinct_invoice_lines, mc.drop_duplicate_rows, mc.quality_report, st.tfidf_weights,
           st.predict_naive_bayes, st.top_terms_by_sentiment]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(seg.customer_rfm(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "description" not in schema and "received_at" not in schema and "country" not in schema
    monthly = _plan(seg.monthly_invoice_revenue(spark, small_dir))
    assert "IsNotNull(customer_id)" in monthly


def test_text_cleaning_needs_no_shuffle(spark, small_dir):
    plan = _plan(st.clean_review_text(spark, small_dir))
    # The only exchange spreads a one-file scan over the task slots.
    assert plan.count("Exchange") <= 1 and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
