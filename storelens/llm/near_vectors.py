"""All pairs of vectors with a cosine of 0.9 or more, found with cover trees.

Vectors are scaled to length 1, where the cosine fixes the distance. The upper level assigns every
vector to the nearest of a bounded number of centres; below it, cells with halving radii nest in
each other. Two cells are traversed together: they are dropped when even their nearest points
would be too far apart by their centres' distance and their radii, accepted whole when even the
farthest ones are near enough, and otherwise opened, down to the exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import store, with_computed_columns
from storelens.llm.components import connected_components
from storelens.llm.vectors import matrix, usable_vectors
from storelens.sources.tables import read_table

COSINE = 0.9
MAX_CENTRES = 1_024  # nodes of the upper level; larger nodes are divided into parts
PART_ROWS = 4_096
RADII = (0.5, 0.25)  # of the cells in a part, outer and inner
_BLOCK = 1 << 16  # point pairs that are compared without opening their cells further
_SLACK = 1e-9


def _nest(u: np.ndarray, rows: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Divide rows into cells within ``radius`` of their first row."""
    while len(rows):
        near = ((u[rows] - u[rows[0]]) ** 2).sum(axis=1) <= radius * radius
        near[0] = True
        yield rows[near]
        rows = rows[~near]


# Arrays of a part: type and columns (0: as many as a vector is long).
_PART_FIELDS = {"ids": (np.int64, 1), "copies": (np.int64, 1), "u": (np.float64, 0), "outer": (np.float64, 5), "inner": (np.float64, 3)}


class Part:
    """Unit vectors in the order of their nested cells. The first vector of a cell is its centre."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, u: np.ndarray) -> None:
        order, outer, inner = [], [], []
        at = 0
        for cell in _nest(u, np.arange(len(u)), RADII[0]):
            first, begin = len(inner), at
            for small in _nest(u, cell, RADII[1]) if len(cell) > 1 else [cell]:
                order.append(small)
                inner.append((at, at + len(small), self._radius(u, small)))
                at += len(small)
            outer.append((begin, at, self._radius(u, cell), first, len(inner)))
        order = np.concatenate(order)
        self.ids, self.copies, self.u = ids[order], copies[order], u[order]
        self.outer, self.inner = np.array(outer, dtype=np.float64), np.array(inner, dtype=np.float64)

    def packed(self) -> dict[str, list[bytes]]:
        """One row that ``unpacked`` turns into the same part again."""
        return {name: [np.ascontiguousarray(getattr(self, name)).tobytes()] for name in _PART_FIELDS}

    @classmethod
    def unpacked(cls, row: dict, side: str) -> Part:
        part = cls.__new__(cls)
        for name, (kind, width) in _PART_FIELDS.items():
            values = np.frombuffer(row[name + side], kind)
            setattr(part, name, values if width == 1 else values.reshape(-1, width or len(values) // len(part.ids)))
        return part

    @staticmethod
    def _radius(u: np.ndarray, cell: np.ndarray) -> float:
        return float(np.sqrt(((u[cell] - u[cell[0]]) ** 2).sum(axis=1).max()))


class PairSearch:
    """Links between two parts, or within one: counts per vector, and edges that keep them connected."""

    def __init__(self, a: Part, b: Part, cosine: float) -> None:
        self.a, self.b, self.cosine, self.same = a, b, cosine, a is b
        self.reach = float(np.sqrt(2 - 2 * cosine))
        self.links = [np.zeros(len(a.u), np.int64), np.zeros(len(b.u), np.int64)]
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []
        starts_a, starts_b = a.outer[:, 0].astype(int), b.outer[:, 0].astype(int)
        dots = a.u[starts_a] @ b.u[starts_b].T
        most = self.reach + a.outer[:, 2][:, None] + b.outer[:, 2][None] + _SLACK
        near = 2 - 2 * dots <= most * most
        if self.same:
            near = np.triu(near)
        i, j = np.nonzero(near)
        single = (a.outer[i, 1] - a.outer[i, 0] == 1) & (b.outer[j, 1] - b.outer[j, 0] == 1)
        alone = single & (dots[i, j] >= cosine)
        if self.same:
            alone &= i != j
        self._add(starts_a[i[alone]], starts_b[j[alone]])
        for x, y in zip(i[~single], j[~single]):
            self._open(a.outer[x], b.outer[y], self.same and x == y)

    def _add(self, i: np.ndarray, j: np.ndarray) -> None:
        np.add.at(self.links[0], i, self.b.copies[j])
        np.add.at(self.links[1], j, self.a.copies[i])
        self.edges.append((self.a.ids[i], self.b.ids[j]))

    def _open(self, x: np.ndarray, y: np.ndarray, one: bool) -> None:
        if (x[1] - x[0]) * (y[1] - y[0]) <= _BLOCK:
            return self._compare(int(x[0]), int(x[1]), int(y[0]), int(y[1]), one)
        cells_a, cells_b = self.a.inner[int(x[3]):int(x[4])], self.b.inner[int(y[3]):int(y[4])]
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.a.u[cells_a[:, 0].astype(int)] @ self.b.u[cells_b[:, 0].astype(int)].T))
        radii = cells_a[:, 2][:, None] + cells_b[:, 2][None]
        near = apart - radii <= self.reach + _SLACK
        if one:
            near = np.triu(near)
        for k, m in zip(*np.nonzero(near)):
            bounds = *cells_a[k, :2].astype(int), *cells_b[m, :2].astype(int)
            self._compare(*bounds, one and k == m, bool(apart[k, m] + radii[k, m] <= self.reach - _SLACK))

    def _compare(self, a0: int, a1: int, b0: int, b1: int, one: bool, all_near: bool = False) -> None:
        a, b = self.a, self.b
        if all_near and not one:
            self.links[0][a0:a1] += b.copies[b0:b1].sum()
            self.links[1][b0:b1] += a.copies[a0:a1].sum()
            self.edges.append((a.ids[a0:a1], np.full(a1 - a0, b.ids[b0])))
            self.edges.append((np.full(b1 - b0, a.ids[a0]), b.ids[b0:b1]))
            return
        near = a.u[a0:a1] @ b.u[b0:b1].T >= self.cosine
        if one:
            near = np.triu(near, 1)
        self.links[0][a0:a1] += near @ b.copies[b0:b1]
        self.links[1][b0:b1] += a.copies[a0:a1] @ near
        i, j = np.nonzero(near)
        if len(i) > 2 * (a1 - a0 + b1 - b0):
            i, j = _forest(i, j, a1 - a0, 0 if one else a1 - a0, b1 - b0)
        self.edges.append((a.ids[a0 + i], b.ids[b0 + j]))

    def found(self) -> pd.DataFrame:
        """Rows ``a``, ``b`` for edges and ``a``, ``n`` for numbers of links."""
        rows = [pd.DataFrame({"a": np.concatenate([e[0] for e in self.edges]),
                              "b": np.concatenate([e[1] for e in self.edges]), "n": 0}).drop_duplicates()]
        for part, links in zip((self.a, self.b), self.links):
            some = links > 0
            rows.append(pd.DataFrame({"a": part.ids[some], "b": part.ids[some], "n": links[some]}))
        return pd.concat(rows)


def _forest(i: np.ndarray, j: np.ndarray, n: int, shift: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """A subset of the links i-j that keeps the same components. ``shift`` sets the second side's nodes apart."""
    root = np.arange(max(n, shift + m))
    kept = np.zeros(len(i), dtype=bool)
    while True:
        a, b = root[i], root[j + shift]
        open_ = np.flatnonzero(a != b)
        if not len(open_):
            return i[kept], j[kept]
        high, low = np.maximum(a[open_], b[open_]), np.minimum(a[open_], b[open_])
        hooks, first = np.unique(high, return_index=True)  # one link per root: no cycles
        kept[open_[first]] = True
        root[hooks] = low[first]
        while (root[root] != root).any():
            root = root[root]


def near_vectors(table: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``; ``component_id``
    is the smallest id reachable over such links, itself included; ``kept`` marks those that are
    their own component's smallest. Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing. Vectors must otherwise be equally long. Equal
    vectors are compared once. Other columns are ignored.
    """
    usable = store(usable_vectors(table, vector_id, vector), "vectors")
    classes = store(usable.groupBy("v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    total = classes.count()
    centres = [r["v"] for r in classes.orderBy(F.xxhash64("first_id"), "first_id")
               .limit(min(MAX_CENTRES, -(-total // PART_ROWS))).collect()]
    everything = table.select(F.col(vector_id).alias("vec_id"))
    if not centres:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                 F.lit(True).alias("kept"))
    shared = table.sparkSession.sparkContext.broadcast(_unit(np.array(centres, dtype=np.float64)))

    def make():
        def compute(found):
            if not len(found):
                return [[], []]
            dots = _unit(matrix(found.to_numpy(zero_copy_only=False))) @ shared.value.T
            node = dots.argmax(axis=1)
            return [node, np.sqrt(np.maximum(0, 2 - 2 * dots[np.arange(len(node)), node]))]
        return compute

    nodes = store(with_computed_columns(classes, ["v"], [T.StructField("node", T.LongType()),
                                                         T.StructField("away", T.DoubleType())], make), "nodes")
    extent = {r["node"]: r for r in nodes.groupBy("node").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()}
    apart = np.sqrt(np.maximum(0, 2 - 2 * shared.value @ shared.value.T))
    reach = np.sqrt(2 - 2 * cosine) + _SLACK
    parts = {k: -(-r["n"] // PART_ROWS) for k, r in extent.items()}
    pairs = [(i, j) for i in extent for j in extent
             if i <= j and apart[i, j] - extent[i]["radius"] - extent[j]["radius"] <= reach]
    spark = table.sparkSession
    sizes = spark.createDataFrame(sorted(parts.items()), "node long, parts long")

    packed = store(nodes.join(sizes, "node").withColumn("part", F.pmod(F.xxhash64("first_id"), F.col("parts")))
                   .groupBy("node", "part").applyInPandas(
                       _pack, "node long, part long, " + ", ".join(f"{name} binary" for name in _PART_FIELDS)),
                   "packed-vectors")
    left, right = packed.toDF(*(f"{c}_a" for c in packed.columns)), packed.toDF(*(f"{c}_b" for c in packed.columns))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in group.to_dict("records"):
            a = Part.unpacked(row, "_a")
            b = a if (row["node_a"], row["part_a"]) == (row["node_b"], row["part_b"]) else Part.unpacked(row, "_b")
            found.append(PairSearch(a, b, cosine).found())
        return pd.concat(found)

    met = (spark.createDataFrame(pairs, "node_a long, node_b long").join(left, "node_a").join(right, "node_b")
           .where("node_a < node_b or part_a <= part_b"))
    found = store(met.groupBy("node_a", "part_a", "node_b", "part_b").applyInPandas(search, "a long, b long, n long"), "vector-links")
    groups = connected_components(found.where("n = 0").select("a", "b"))
    links = found.where("n > 0").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    known = (classes.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
             .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    by_id = usable.join(known, "v").select("vec_id", "n_links", "component_id")
    return everything.join(by_id, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    """One row per part; at most about PART_ROWS vectors, as parts are drawn by a hash."""
    part = Part(group["first_id"].to_numpy(np.int64), group["copies"].to_numpy(np.int64), _unit(matrix(group["v"])))
    return pd.DataFrame({"node": [group["node"].iloc[0]], "part": [group["part"].iloc[0]], **part.packed()})


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
