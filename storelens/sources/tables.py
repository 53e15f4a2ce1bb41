"""Reading the input tables.

Tables are Parquet files named ``<folder>/<name>.parquet``. Jobs whose semantics
depend on file order capture it at the scan as two hidden columns, the source file
and the row's position in that file, so that order survives shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"
ORDER_COLS = (ORDER_FILE, ORDER_ROW)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(folder, name))


def read_table_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and attach its stored order (file, then position in the file)."""
    return with_stored_order(read_table(spark, folder, name))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Attach the stored order of a Parquet scan as ``_src_file``, ``_src_row``."""
    return df.select("*", F.col("_metadata.file_path").alias(ORDER_FILE),
                     F.col("_metadata.row_index").alias(ORDER_ROW))


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` without the hidden order columns."""
    return [c for c in df.columns if c not in ORDER_COLS]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy row-wise work.

    A small table stored as one file scans as one partition, which would run
    row-wise work on a single core. When the scan has fewer partitions than the
    cluster has slots, rows are hash-partitioned by ``keys`` (or round-robin);
    large inputs keep the scan's own partitioning.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan's partitioning
        return df
    if partitions >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
