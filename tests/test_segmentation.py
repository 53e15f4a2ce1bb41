"""Invoice-line reports, RFM and k-means segments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import clustering
from storelens.plans import customer_segmentation as seg
from storelens.sources.batch_table import BatchTable
from tests.oracle import assert_same

CASES = [
    (seg.invoice_line_amounts, seg.INVOICE_LINE_AMOUNTS_SQL),
    (seg.valid_purchase_lines, seg.VALID_PURCHASE_LINES_SQL),
    (seg.distinct_invoice_lines, seg.DISTINCT_INVOICE_LINES_SQL),
    (seg.country_revenue, seg.COUNTRY_REVENUE_SQL),
    (seg.monthly_invoice_revenue, seg.MONTHLY_INVOICE_REVENUE_SQL),
    (seg.customer_rfm, seg.CUSTOMER_RFM_SQL),
    (seg.customer_rfm_undated, seg.CUSTOMER_RFM_UNDATED_SQL),
    (seg.rfm_zscores, seg.RFM_ZSCORES_SQL),
    (seg.ingest_invoice_lines, seg.INGEST_INVOICE_LINES_SQL),
    (seg.merge_customer_rfm, seg.MERGE_CUSTOMER_RFM_SQL),
    (seg.rfm_summary, seg.RFM_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, query, sql):
    assert_same(query(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(query(spark, odd), odd, sql)


def _transactions(spark):
    rows = [(1, "2024-01-01 18:00:00", 2, 5.0), (1, "2024-01-01 18:00:00", 1, 20.0),
            (2, "2024-01-10 09:00:00", 3, 10.0), (3, "2024-02-01 00:00:00", -1, 10.0),
            (None, "2024-03-01 00:00:00", 1, 10.0)]
    df = spark.createDataFrame(rows, "`Customer ID` long, InvoiceDate string, Quantity long, Price double")
    return df.withColumn("InvoiceDate", F.col("InvoiceDate").cast("timestamp_ntz"))


def test_rfm_worked_example(spark):
    df = _transactions(spark)
    rfm = {r[0]: tuple(r)[1:] for r in seg.rfm_table(df).collect()}
    assert rfm == {1: (9, 2, 30.0, 15.0), 2: (1, 1, 30.0, 30.0)}
    z = {r[0]: (r["recency_z"], r["frequency_z"], r["monetary_z"])
         for r in seg.rfm_zscores_of(seg.rfm_table(df)).collect()}
    assert z[1] == (1.0, 1.0, 0.0) and z[2] == (-1.0, -1.0, 0.0)


def _planted(spark, per_group=10):
    centers = [(0, 0, 0), (10, 0, 0), (0, 10, 0), (0, 0, 10)]
    rows = []
    for g, (x, y, z) in enumerate(centers):
        for i in range(per_group):
            d = (i % 5) * 0.1
            rows.append((g * 100 + i, x + d, y - d, z + d / 2))
    return spark.createDataFrame(rows, "id long, a double, b double, c double")


def test_kmeans_recovers_planted_groups(spark):
    pts = _planted(spark)
    cols = ["a", "b", "c"]
    centers = clustering.fit_clusters(pts, cols, 4, restarts=3)
    out = clustering.assign(pts, cols, centers).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["id"] // 100, set()).add(r["cluster"])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4


def test_segment_laws(spark, medium_dir):
    s = seg.Segmentation(seg.load(spark, medium_dir), restarts=10)
    elbow = dict((r[0], r[1]) for r in s.elbow().collect())
    n = s.points.count()
    assert elbow[1] == pytest.approx(n * 3, rel=1e-9)
    assert all(elbow[k] <= elbow[1] + 1e-6 for k in elbow)
    segments = s.segments()
    z = segments.join(s.points.select("customer_id", *seg.Z_FEATURES), "customer_id")
    rows = z.collect()
    assert len(rows) == n and {r["cluster"] for r in rows} == {0, 1, 2, 3}
    means = {}
    for r in rows:
        means.setdefault(r["cluster"], []).append([r[c] for c in seg.Z_FEATURES])
    centers = {c: [sum(p[i] for p in pts) / len(pts) for i in range(3)] for c, pts in means.items()}
    inertia = 0.0
    for r in rows:
        p = [r[c] for c in seg.Z_FEATURES]
        d = {c: sum((p[i] - m[i]) ** 2 for i in range(3)) for c, m in centers.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
        inertia += d[r["cluster"]]
    assert inertia <= elbow[4] * 1.01 + 1e-9
    sizes = {r[0]: r[1] for r in seg.sizes_of(segments).collect()}
    assert sum(sizes.values()) == n
    profile = {r["cluster"]: r for r in seg.profile_of(segments).collect()}
    assert set(profile) == set(sizes)


def test_merge_is_replay_safe_and_matches_full(spark, medium_dir, tmp_out):
    lines = seg.load(spark, medium_dir)
    state = BatchTable(spark, os.path.join(tmp_out, "state"), seg.STATE_KEYS)
    halves = [lines.filter(F.col("received_at") < "2023-01-01"), lines.filter(F.col("received_at") >= "2023-01-01")]
    assert seg.merge_customer_batch(state, halves[0], 0)
    # A stop after the second batch was written but before anything else: rerun both.
    assert seg.merge_customer_batch(state, halves[1], 1)
    assert not seg.merge_customer_batch(state, halves[1], 1)
    assert not seg.merge_customer_batch(state, halves[0], 0)
    assert_same(state.read(), medium_dir, seg.MERGE_CUSTOMER_RFM_SQL)


def test_ingest_job_rerun_replaces(spark, medium_dir, tmp_out):
    lines = seg.load(spark, medium_dir)
    for _ in range(2):
        out = seg.ingest_invoice_lines_job(spark, lines, tmp_out)
    n = lines.count()
    acc, quar = out[seg.ACCEPTED].count(), out[seg.QUARANTINE].count()
    assert acc + quar == n
    reasons = {r[0] for r in out[seg.QUARANTINE].select("reason").distinct().collect()}
    assert reasons <= {"missing_customer", "non_positive_amount"}
    assert acc == seg.ingest_invoice_lines(spark, medium_dir).count()


def test_customer_without_dates_gets_no_cluster(spark):
    # Made-up lines: customer 9 has only undated purchases.
    rows = [(c, f"2024-01-{d:02d} 10:00:00", 1, float(10 * c + d)) for c in range(1, 7) for d in range(1, 1 + c)]
    rows += [(9, None, 2, 5.0)]
    df = spark.createDataFrame(rows, "customer_id long, invoice_date string, quantity long, price double") \
        .withColumn("invoice_date", F.col("invoice_date").cast("timestamp_ntz"))
    s = seg.Segmentation(df, k=2, restarts=2)
    out = {r["customer_id"]: r for r in s.segments().collect()}
    assert out[9]["recency"] is None and out[9]["frequency"] == 0 and out[9]["cluster"] is None
    assert out[9]["average_purchase_value"] is None
    assert {out[c]["cluster"] for c in range(1, 7)} == {0, 1}
