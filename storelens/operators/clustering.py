"""K-means segmentation with restarts.

Starting centres come from a bounded sample of the distinct points. All runs, for every number
of clusters, then improve together: one aggregate over the whole table gives the next centres of
each run, as only the centres differ. The best run by within-cluster sum of squares is iterated to
a fixed point of Lloyd's step with the cluster means as centres, so that every point is nearest to
the mean of its own cluster. Only centres and the starting sample ever reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RESTARTS = 10
DEFAULT_SEED = 42
START_POINTS = 4_000  # distinct points, at most, from which the runs take their starting centres
_SETTLED = 1e-4  # runs improve together until none gains more than this share in a step


def _sq_dist(cols: list[str], center) -> Column:
    return sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, center)), F.lit(0.0))


def nearest(cols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties) as an int column."""
    dists = [F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]
    return (F.least(*dists) if len(dists) > 1 else dists[0])["i"].cast("int")


def complete(points: DataFrame, cols: list[str]) -> DataFrame:
    """Points with every coordinate present; others take no part in fitting."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return points.filter(cond)


def _squares(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return ((points[:, None, :] - centers[None]) ** 2).sum(axis=2)


def _starting_centers(points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator,
                      steps: int = 30) -> np.ndarray:
    """``k`` centres: points drawn far from those drawn before, then moved to the means of the sample."""
    centers = points[random.choice(len(points), 1, p=weights / weights.sum())]
    while len(centers) < k:
        away = _squares(points, centers).min(axis=1) * weights
        chance = away / away.sum() if away.sum() > 0 else weights / weights.sum()
        centers = np.vstack([centers, points[random.choice(len(points), 1, p=chance)]])
    for _ in range(steps):
        near = _squares(points, centers).argmin(axis=1)
        sizes = np.bincount(near, weights, k)
        sums = np.column_stack([np.bincount(near, weights * x, k) for x in points.T])
        moved = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1e-300)[:, None], centers)
        if np.array_equal(moved, centers):
            break
        centers = moved
    return centers


def _step(points: DataFrame, cols: list[str], runs: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The next centres of every run and the within-cluster sum of squares of its present ones."""
    width = len(cols)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), width + 2)) for c in runs]
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for total, centers in zip(totals, runs):
                away = _squares(x, centers)
                near = away.argmin(axis=1)
                for j, values in enumerate([*x.T, None, away.min(axis=1)]):
                    total[:, j] += np.bincount(near, values, len(centers))
        run = np.repeat(np.arange(len(runs)), [len(c) for c in runs])
        cluster = np.concatenate([np.arange(len(c)) for c in runs])
        yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(cluster), *map(pa.array, np.concatenate(totals).T.copy())],
                                         names=["run", "cluster", *names])

    names = [f"s{j}" for j in range(width + 2)]
    schema = "run long, cluster long, " + ", ".join(f"{n} double" for n in names)
    rows = (points.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(sums, schema)
            .groupBy("run", "cluster").agg(*[F.sum(n).alias(n) for n in names]).collect())
    moved, cost = [c.copy() for c in runs], np.zeros(len(runs))
    for row in rows:
        run, cluster, *total, size, away = row
        cost[run] += away
        if size:
            moved[run][cluster] = np.array(total) / size
    return moved, cost


def best_of_restarts(points: DataFrame, cols: list[str], ks: list[int], restarts: int = DEFAULT_RESTARTS,
                     seed: int = DEFAULT_SEED, max_iter: int = 30) -> dict[int, list]:
    """Centres of the best of ``restarts`` runs for each k (k >= 2)."""
    points = complete(points, cols)
    sample = (points.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.xxhash64(F.lit(seed), *cols))
              .limit(START_POINTS).select(*[F.col(c).cast("double") for c in cols], F.col("_n").cast("double")).collect())
    sample = np.array([tuple(r) for r in sample])
    numbers = [k for k in ks for _ in range(restarts)]
    runs = [_starting_centers(sample[:, :-1], sample[:, -1], k, np.random.default_rng([seed, i]))
            for i, k in enumerate(numbers)]
    before = None
    for _ in range(max_iter):
        moved, cost = _step(points, cols, runs)
        if before is not None and np.all(before - cost <= _SETTLED * before):
            break
        runs, before = moved, cost
    best = {k: min((i for i, other in enumerate(numbers) if other == k), key=lambda i: cost[i]) for k in ks}
    return {k: runs[i].tolist() for k, i in best.items()}


def polish(points: DataFrame, cols: list[str], centers: list[list[float]]) -> tuple[list[list[float]], float]:
    """Lloyd steps until the assignment no longer changes; returns centres and inertia.

    Each step is one aggregate: the means of the points assigned to the current
    centres, plus how many points changed cluster since the previous centres.
    At the fixed point the centres are the cluster means and every point is
    nearest to its own cluster's mean. A cluster that has lost all its points
    starts anew at the point farthest from its centre.
    """
    points = complete(points, cols)
    previous = None
    while True:
        assigned = points.select(*cols, nearest(cols, centers).alias("_c"),
                                 (nearest(cols, previous) if previous else F.lit(-1)).alias("_p"))
        stats = (assigned.groupBy("_c")
                 .agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.col("_c") != F.col("_p")).alias("_moved"))
                 .collect())
        moved = sum(r["_moved"] for r in stats)
        new_centers = [list(c) for c in centers]
        for r in stats:
            new_centers[r["_c"]] = [float(r[c]) for c in cols]
        empty = sorted(set(range(len(centers))) - {r["_c"] for r in stats})
        if empty and stats:
            away = F.least(*[_sq_dist(cols, c) for c in centers]) if len(centers) > 1 else _sq_dist(cols, centers[0])
            far = points.select(*cols, away.alias("_away")).distinct().orderBy(F.desc("_away"), *cols).limit(len(empty))
            for i, r in zip(empty, far.collect()):
                new_centers[i] = [float(r[c]) for c in cols]
        elif previous is not None and moved == 0:
            break
        previous, centers = centers, new_centers
    dist = F.least(*[_sq_dist(cols, c) for c in centers]) if len(centers) > 1 else _sq_dist(cols, centers[0])
    inertia = points.agg(F.sum(dist)).first()[0] or 0.0
    return centers, float(inertia)


def total_sum_of_squares(points: DataFrame, cols: list[str]) -> float:
    """Inertia of a single cluster: squared distances to the overall mean."""
    stats = complete(points, cols).agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)],
                       F.count(F.lit(1)).alias("n")).first()
    return float(sum((stats[f"v{i}"] or 0.0) for i in range(len(cols))) * stats["n"])


def distinct_points(points: DataFrame, cols: list[str]) -> int:
    return complete(points, cols).select(*cols).distinct().count()


def elbow_curve(points: DataFrame, cols: list[str], ks=range(1, 11), restarts: int = DEFAULT_RESTARTS,
                seed: int = DEFAULT_SEED) -> tuple[list[tuple[int, float]], dict[int, list]]:
    """Best inertia per k, plus the centres found for every k > 1."""
    limit = distinct_points(points, cols)
    ks = [k for k in ks if k <= limit]
    curve = []
    centers_by_k = {}
    multi = [k for k in ks if k > 1]
    found = best_of_restarts(points, cols, multi, restarts, seed) if multi else {}
    with ThreadPoolExecutor(max_workers=8) as pool:  # Spark runs the jobs of several k side by side
        polished = dict(zip(multi, pool.map(lambda k: polish(points, cols, found[k]), multi)))
    for k in ks:
        if k == 1:
            curve.append((1, total_sum_of_squares(points, cols)))
        else:
            centers_by_k[k], inertia = polished[k]
            curve.append((k, inertia))
    return curve, centers_by_k


def assign(points: DataFrame, cols: list[str], centers: list[list[float]], name: str = "cluster") -> DataFrame:
    """Label every point with its nearest centre; a point with a missing coordinate gets null."""
    if not centers:
        return points.withColumn(name, F.lit(None).cast("int"))
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return points.withColumn(name, F.when(present, nearest(cols, centers)))


def fit_clusters(points: DataFrame, cols: list[str], k: int, restarts: int = DEFAULT_RESTARTS,
                 seed: int = DEFAULT_SEED) -> list[list[float]]:
    """Centres of the best of ``restarts`` k-means runs, polished to a fixed point."""
    k = min(k, distinct_points(points, cols))
    if k == 0:
        return []
    if k == 1:
        means = complete(points, cols).agg(*[F.avg(c).alias(c) for c in cols]).first()
        return [[float(means[c]) for c in cols]]
    found = best_of_restarts(points, cols, [k], restarts, seed)[k]
    return polish(points, cols, found)[0]
