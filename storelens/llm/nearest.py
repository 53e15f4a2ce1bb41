"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates unit vectors by a random pseudo-rotation (sign flips and fast Hadamard
transforms) and files them under the signed axis they come closest to. A query looks into the
cells of its best axes in every table; whatever lies there is ranked by its exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import store, with_computed_columns
from storelens.llm.vectors import matrix, usable_vectors
from storelens.sources.tables import read_table

TABLES = 8
PROBES = 14  # cells a query looks into per table; a cell holds 1 / (2 x dimensions) of random vectors
NEIGHBOURS = 10
CELL_ROWS = 4_096  # fuller cells are split, and each part is searched
_SEED = 20_011
_EVERY_CELL = 1 << 30


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of rows whose length is a power of two, scaled to keep lengths."""
    x, width, half = x.copy(), x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each rotated vector, nearest first; 2i is axis i, 2i + 1 its opposite."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng(_SEED + table)
    for _ in range(3):
        x = hadamard(x * random.choice([-1.0, 1.0], size=width))
    near = np.stack([x, -x], axis=2).reshape(len(x), -1)
    return np.argsort(-near, axis=1, kind="stable")[:, :count]


def _filed(vectors: DataFrame, count: int, tables: int = TABLES) -> DataFrame:
    """Each vector with its ``count`` best cells, or all if there are fewer, table by table, in a column ``cells``."""
    def make():
        def compute(found):
            if not len(found):
                return [[]]
            x = matrix(found.to_numpy(zero_copy_only=False))
            return [np.stack([axes(x, t, count) + (t << 32) for t in range(tables)], axis=1).reshape(len(x), -1).tolist()]
        return compute
    return with_computed_columns(vectors, ["v"], [T.StructField("cells", T.ArrayType(T.LongType()))], make)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest found ``vectors`` of each query, by Euclidean distance.

    Both have ``vec_id`` and ``v``, all of one length. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the distance. A query does not find itself; ties go to the smaller
    id. A vector that shares several cells with a query is ranked once. Queries whose cells hold too
    few vectors look into all cells of one table, so that they find all there are.
    """
    rows = _filed(vectors, 1).select("vec_id", "v", F.explode("cells").alias("cell"))
    parts = rows.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))  # one row per axis and table
    rows = rows.join(parts, "cell").select("cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"), "vec_id", "v")

    def asked(filed: DataFrame) -> DataFrame:
        return (filed.select("vec_id", "v", F.explode("cells").alias("cell")).join(parts, "cell")
                .select(F.col("cell").alias("probe"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                        .alias("probe_part"), F.col("vec_id").alias("query"), F.col("v").alias("q")))

    def search(near: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(near) and len(rows):
            x, ids = matrix(rows["v"]), rows["vec_id"].to_numpy()
            for query, v in zip(near["query"], near["q"]):
                distance = np.sqrt(((x - np.asarray(v, dtype=np.float64)) ** 2).sum(axis=1))
                other = np.flatnonzero(ids != query)
                if len(other) > 4 * count:  # keep all that tie with the last one
                    limit = np.partition(distance[other], count - 1)[count - 1]
                    other = other[distance[other] <= limit]
                best = other[np.lexsort((ids[other], distance[other]))[:count]]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def found_in(filed: DataFrame) -> DataFrame:
        hits = asked(filed).groupBy("probe", "probe_part").cogroup(rows.groupBy("cell", "part")).applyInPandas(
            search, "query_id long, vec_id long, score double")
        return store(hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), "neighbours")

    hits = found_in(_filed(queries, PROBES))
    served = hits.groupBy("query_id").count().where(F.col("count") >= count).select(F.col("query_id").alias("vec_id"))
    short = store(queries.select("vec_id", "v").join(served, "vec_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        hits = hits.union(found_in(_filed(short, _EVERY_CELL, tables=1)))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", place)
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """Neighbours of each embedding whose id is divisible by ``every``, among all others."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest_neighbours(vectors.where(F.col("vec_id") % every == 0), vectors)
