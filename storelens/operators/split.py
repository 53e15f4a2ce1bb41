"""Exact, repeatable stratified train/test split.

Rows are ordered within their class by a seeded 64-bit hash of their id (ties
by id). The test share of each class is its largest-remainder quota of
ceil(test_size * n). Counting rows per (class, hash bucket) - a small table -
locates, per class, the single bucket where the quota runs out; only that
bucket's rows are ranked with a window. A class is never gathered into one task,
and the result does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BUCKET_BITS = 20
MAX_CLASSES = 100_000


def split_hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def largest_remainder(counts: dict, total: int) -> dict:
    """Integer quotas proportional to ``counts`` summing to ``total``.

    Floors first; the remaining units go to the largest fractional parts, ties
    to the larger class, then to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * c / n for k, c in counts.items()}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), -counts[k], str(k)))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def stratified_split(df: DataFrame, id_col: str, label_col: str, test_size: float = 0.2,
                     seed: int = 42, name: str = "is_test") -> DataFrame:
    """Add ``is_test``: ceil(test_size * n) test rows, stratified when every class has 2+ rows."""
    class_rows = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_rows) > MAX_CLASSES:
        raise ValueError("Too many classes to stratify.")
    counts = {r[0]: r[1] for r in class_rows}
    n = sum(counts.values())
    t = math.ceil(test_size * n)
    stratify = bool(counts) and min(counts.values()) >= 2
    h = split_hash(id_col, seed)
    bucket = F.shiftrightunsigned(h, 64 - BUCKET_BITS)
    group = F.col(label_col) if stratify else F.lit("all")
    quotas = largest_remainder(counts, t) if stratify else {"all": t}
    label_type = df.schema[label_col].dataType if stratify else StringType()
    quota = df.sparkSession.createDataFrame(list(quotas.items()), StructType(
        [StructField("_class", label_type), StructField("_q", LongType())]))

    keyed = df.select("*", h.alias("_h"), bucket.alias("_b"), group.alias("_g"))
    per_bucket = keyed.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    cum = F.sum("_n").over(Window.partitionBy("_g").orderBy("_b"))
    # one row per class: the bucket in which its quota runs out, and the rows still wanted there
    cut = (per_bucket.select("_g", "_b", "_n", cum.alias("_cum"))
           .join(F.broadcast(quota), F.col("_g").eqNullSafe(F.col("_class")))
           .filter((F.col("_cum") >= F.col("_q")) & (F.col("_cum") - F.col("_n") < F.col("_q")))
           .select("_class", F.col("_b").alias("_cut"), (F.col("_q") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    marked = keyed.join(F.broadcast(cut), F.col("_g").eqNullSafe(F.col("_class")), "left")
    settled = marked.filter(~F.col("_b").eqNullSafe(F.col("_cut"))).select(
        *df.columns, F.coalesce(F.col("_b") < F.col("_cut"), F.lit(False)).alias(name))
    ranked = marked.filter(F.col("_b") == F.col("_cut")).select(
        *df.columns, (F.row_number().over(Window.partitionBy("_g").orderBy("_h", id_col)) <= F.col("_need")).alias(name))
    return settled.unionByName(ranked)
