"""What online-shop customers buy together, and how long they stay.

All reports read purchase lines: a known customer and a positive amount. Repeated lines change
nothing here, as baskets, months and customers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.baskets import companions
from storelens.operators.statistics import values_at_ranks
from storelens.plans.customer_segmentation import CUSTOMER_RFM_SQL, customer_rfm, load, purchases
from storelens.sources.workspace import reliable_checkpoint, save_table

OFFERS = 10
SCORES = 5


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the ten products most often on the same invoice, for bundles and upsell offers."""
    items = purchases(load(spark, folder)).select("invoice", "stock_code").dropna().distinct()
    return companions(items, "invoice", "stock_code", OFFERS).withColumnRenamed("together", "invoices_together")


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer the ten products to offer next.

    Candidates are the companions of what a customer has bought, without what it has bought
    already; they are ranked by how often they went together with its products.
    """
    bought = purchases(load(spark, folder)).select("customer_id", "stock_code").dropna().distinct()
    together = save_table(products_bought_together(spark, folder), "bought-together")
    scored = (bought.join(together, "stock_code").groupBy("customer_id", F.col("companion").alias("product"))
              .agg(F.sum("invoices_together").alias("score")))
    fresh = scored.join(bought.withColumnRenamed("stock_code", "product"), ["customer_id", "product"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("product"))
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= OFFERS)
            .select("customer_id", "rank", "product", "score"))


def customer_rfm_quintile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value of each customer scored from 1 (worst fifth) to 5 (best).

    A score counts how many fifths of the customers are strictly worse. It follows from four exact
    values per measure, those at the borders of the fifths, so no ranking of all customers is needed.
    """
    rfm = reliable_checkpoint(customer_rfm(spark, folder).select("customer_id", "recency", "frequency", "monetary"))
    measures = {"recency": -F.col("recency"), "frequency": F.col("frequency"), "monetary": F.round("monetary", 2)}
    n = rfm.count()
    # a customer reaches the next score if the last one of the fifths below is strictly worse
    borders = [-(-i * n // SCORES) - 1 for i in range(1, SCORES)] if n else []
    values = values_at_ranks(rfm.select(*[m.alias(c) for c, m in measures.items()]), dict.fromkeys(measures, borders))
    scores = [sum(((m > F.lit(v)).cast("int") for v in values[c]), F.lit(1)).alias(f"{c}_score") for c, m in measures.items()]
    return rfm.select("*", *scores)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who buy again in every later month.

    Months in which nobody of a cohort bought appear with 0.
    """
    month = F.trunc("invoice_date", "MM")
    active = (purchases(load(spark, folder)).where(F.col("invoice_date").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(month).alias("months"))  # as many as the calendar has, at most
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    counts = reliable_checkpoint(active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n")))
    cohorts = counts.where("month = cohort_month").select("cohort_month", F.col("n").alias("cohort_customers"))
    last = counts.select(F.max("month")).scalar()
    grid = cohorts.select("*", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"))
    bought = F.coalesce("n", F.lit(0).cast("bigint"))
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_customers",
        bought.alias("active_customers"), (bought / F.col("cohort_customers")).alias("retention"))


# ---------------------------------------------------------------- SQL restatements

_BOUGHT = "customer_id IS NOT NULL AND CAST(quantity AS DOUBLE) * price > 0"

_TOGETHER = f"""items AS (SELECT DISTINCT invoice, stock_code FROM invoice_lines WHERE {_BOUGHT}),
pairs AS (SELECT a.stock_code, b.stock_code AS companion, count(*) AS invoices_together
          FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL),
together AS (
  SELECT stock_code, CAST(rank AS INTEGER) AS rank, companion, invoices_together, invoices_together / baskets AS share
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoices_together DESC, companion) AS rank FROM pairs)
  JOIN (SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code) USING (stock_code) WHERE rank <= 10)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"WITH {_TOGETHER} SELECT * FROM together"

RECOMMEND_PRODUCTS_SQL = f"""
WITH {_TOGETHER},
bought AS (SELECT DISTINCT customer_id, stock_code FROM invoice_lines WHERE {_BOUGHT}),
scored AS (SELECT customer_id, companion AS product, CAST(sum(invoices_together) AS BIGINT) AS score
           FROM bought JOIN together USING (stock_code) GROUP BY ALL)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS rank FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.stock_code = s.product))
WHERE rank <= 10
"""

CUSTOMER_RFM_QUINTILE_SCORES_SQL = f"""
WITH rfm AS (SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMER_RFM_SQL}))
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // (SELECT count(*) FROM rfm) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // (SELECT count(*) FROM rfm) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(monetary, 2)) - 1) // (SELECT count(*) FROM rfm) AS INTEGER) AS monetary_score
FROM rfm
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m
                FROM invoice_lines WHERE {_BOUGHT}),
born AS (SELECT customer_id, min(m) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM born GROUP BY cohort_month),
grid AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM active), INTERVAL 1 MONTH)) AS DATE) AS m
         FROM sizes)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_customers,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_customers AS retention
FROM grid LEFT JOIN (SELECT cohort_month, m, count(*) AS n FROM born JOIN active USING (customer_id) GROUP BY ALL)
  USING (cohort_month, m)
"""
