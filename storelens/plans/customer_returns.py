"""Units and revenue of the online shop net of returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.returns import settle
from storelens.operators.transactions import MONEY
from storelens.plans.customer_segmentation import load

_KEYS = ["customer_id", "stock_code"]


def settle_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and product: units bought, taken back and unmatched, and revenue net of refunds.

    A cancelled line takes back units that the customer had bought by then; what exceeds them stays
    unmatched and is not refunded. Repeated lines each count; lines without a customer are left out.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    purchase = (F.col("quantity") > 0) & (price > 0)
    cancelled = F.startswith("invoice", F.lit("C")) & (F.col("quantity") < 0) & (price >= 0)
    units = F.abs("quantity")
    # lines of one moment and price are one event
    events = (load(spark, folder).where(F.col("customer_id").isNotNull() & (purchase | cancelled))
              .groupBy(*_KEYS, F.col("invoice_date").alias("at"), F.when(cancelled, price).alias("price"))
              .agg(F.sum(F.when(purchase, units).otherwise(0)).alias("bought"),
                   F.sum(F.when(cancelled, units).otherwise(0)).alias("returned"),
                   F.sum(F.when(purchase, units * price).otherwise(0).cast(MONEY)).alias("revenue")))
    refund = (F.col("matched") * F.coalesce("price", F.lit(0.0))).cast(MONEY)
    totals = settle(events, _KEYS).groupBy(*_KEYS).agg(
        F.sum("bought").alias("bought_units"), F.sum("matched").alias("returned_units"),
        F.sum(F.col("returned") - F.col("matched")).alias("unmatched_units"), F.sum("revenue").alias("revenue"), F.sum(refund).alias("refunds"))
    return totals.select(*_KEYS, "bought_units", "returned_units", "unmatched_units", *[
        F.round(amount, 2).cast("double").alias(name) for name, amount in {
            "revenue": F.col("revenue"), "refunds": F.col("refunds"), "net_revenue": F.col("revenue") - F.col("refunds")}.items()])


SETTLE_RETURNS_SQL = """
WITH events AS (
  SELECT customer_id, stock_code, invoice_date, price, quantity, quantity < 0 AS cancelled FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT isnan(price)
    AND (quantity > 0 AND price > 0 OR invoice LIKE 'C%' AND quantity < 0 AND price >= 0)),
stock AS (SELECT *, sum(quantity) OVER w AS stock, row_number() OVER w AS i FROM events
          WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date, cancelled, price DESC, quantity ROWS UNBOUNDED PRECEDING)),
lowest AS (SELECT *, least(0, min(stock) OVER (PARTITION BY customer_id, stock_code ORDER BY i)) AS low FROM stock),
settled AS (SELECT *, coalesce(lag(low) OVER (PARTITION BY customer_id, stock_code ORDER BY i), 0) - low AS lacking FROM lowest),
totals AS (
  SELECT customer_id, stock_code, CAST(sum(greatest(quantity, 0)) AS BIGINT) AS bought_units,
         CAST(sum(CASE WHEN cancelled THEN -quantity - lacking ELSE 0 END) AS BIGINT) AS returned_units,
         CAST(sum(lacking) AS BIGINT) AS unmatched_units,
         sum(CAST(CASE WHEN cancelled THEN 0 ELSE quantity * price END AS DECIMAL(38, 4))) AS revenue,
         sum(CAST(CASE WHEN cancelled THEN (-quantity - lacking) * price ELSE 0 END AS DECIMAL(38, 4))) AS refunds
  FROM settled GROUP BY ALL)
SELECT customer_id, stock_code, bought_units, returned_units, unmatched_units, CAST(round(revenue, 2) AS DOUBLE) AS revenue,
       CAST(round(refunds, 2) AS DOUBLE) AS refunds, CAST(round(revenue - refunds, 2) AS DOUBLE) AS net_revenue
FROM totals
"""
