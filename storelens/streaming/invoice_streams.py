"""Streaming monthly revenue and customer RFM over arriving invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.functions.dates import whole_days_between
from storelens.operators.transactions import MONEY
from storelens.sources.batch_table import BatchTable


FILES_PER_BATCH = 12  # read side by side


def read_landed(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(landing_dir))


def purchase_lines(lines: DataFrame) -> DataFrame:
    """Lines with their amount, kept when they count as purchases."""
    amount = F.col("quantity").cast("double") * F.col("price")
    return lines.select("*", amount.alias("amount")).filter(F.col("customer_id").isNotNull() & (F.col("amount") > 0))


def monthly_revenue_updates(lines: DataFrame) -> DataFrame:
    """Revenue and purchase lines per invoice month (a streaming aggregate)."""
    return (purchase_lines(lines).groupBy(F.trunc(F.col("invoice_date"), "MM").alias("month"))
            .agg(F.sum(F.col("amount").cast(MONEY)).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def customer_updates(lines: DataFrame) -> DataFrame:
    """Latest purchase, purchase lines and amount per customer (a streaming aggregate)."""
    return (purchase_lines(lines).groupBy("customer_id")
            .agg(F.max("invoice_date").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
                 F.sum(F.col("amount").cast(MONEY)).alias("monetary")))


def run_into_table(updates: DataFrame, table: BatchTable, checkpoint_dir: str, available_now: bool = True):
    """Run an update-mode aggregate into ``table``; with ``available_now``, until caught up."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_monthly_revenue_stream(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str,
                               checkpoint_dir: str) -> DataFrame:
    """Process every landed file; return the current revenue per month."""
    table = BatchTable(spark, table_dir, ["month"])
    run_into_table(monthly_revenue_updates(read_landed(spark, landing_dir, schema)), table, checkpoint_dir)
    current = table.read()
    return current.select("month", F.col("revenue").cast("double"), F.col("lines").cast("bigint"))


def rfm_from_state(state: DataFrame) -> DataFrame:
    """RFM features from per-customer totals; snapshot = latest purchase + 1 day."""
    snapshot = state.select(F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).scalar()
    monetary = F.col("monetary").cast("double")
    return state.select("customer_id", whole_days_between(F.col("last_purchase"), snapshot).alias("recency"),
                        F.col("frequency").cast("bigint"), monetary.alias("monetary"),
                        F.try_divide(monetary, F.col("frequency")).alias("average_purchase_value"))


def run_customer_rfm_stream(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str,
                            checkpoint_dir: str) -> DataFrame:
    """Process every landed file; return RFM features from the current customer totals."""
    table = BatchTable(spark, table_dir, ["customer_id"])
    run_into_table(customer_updates(read_landed(spark, landing_dir, schema)), table, checkpoint_dir)
    return rfm_from_state(table.read())
