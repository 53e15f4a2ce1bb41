"""Vector operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.llm import near_vectors, nearest
from storelens.llm.components import connected_components
from storelens.llm.vectors import usable_vectors


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(8)
    base = random.normal(size=(300, 16))
    near = base[:20].repeat(15, axis=0) + random.normal(scale=0.25, size=(300, 16))
    tight = base[:1] + random.normal(scale=0.02, size=(700, 16))
    return np.vstack([base, near, tight, base[:5], 3 * base[5:8]])


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)


def test_near_vectors_equal_brute_force(table, vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART_ROWS", 400)  # several centres and divided nodes
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        new = np.minimum(group, np.where(links, group[None], len(unit)).min(axis=1))
        if (new == group).all():
            break
        group = new
    found = near_vectors.near_vectors(table).orderBy("vec_id").collect()
    want = [*zip(links.sum(axis=1).tolist(), group.tolist()), *[(0, len(unit) + i) for i in range(5)]]
    assert [(r["n_links"], r["component_id"]) for r in found] == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_nearest_neighbours_have_high_recall_and_exact_distances(table, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 100)
    usable = usable_vectors(table)
    found = nearest.nearest_neighbours(usable.where("vec_id % 20 = 0"), usable).orderBy("query_id", "rank").collect()
    hits = total = 0
    for query in range(0, len(vectors), 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(vectors)), distance)) if i != query][:10]
        own = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(distance[r["vec_id"]], abs=1e-12) for r in own)
        hits, total = hits + len({r["vec_id"] for r in own} & set(best)), total + 10
    assert hits >= 0.9 * total
    few = usable.where("vec_id < 3")
    assert nearest.nearest_neighbours(few, few).count() == 6


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(1).normal(size=(5, 32))
    y = nearest.hadamard(x)
    assert np.allclose(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)) and np.allclose(nearest.hadamard(y), x)


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(101, 100), (7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_few_vectors_are_all_found(spark):
    random = np.random.default_rng(9)
    rows = [(i, random.normal(size=64).tolist()) for i in range(9)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = nearest.nearest_neighbours(vectors, vectors).collect()
    assert len(found) == 9 * 8 and {r["rank"] for r in found} == set(range(1, 9))
    for query, v in rows:
        away = sorted((float(np.sqrt(((np.array(v) - np.array(u)) ** 2).sum())), i) for i, u in rows if i != query)
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])] == [i for _, i in away]
