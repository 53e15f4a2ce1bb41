"""Stages of the corpus pipeline on repeated rows. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import mixing


def test_repeated_rows_count_once_each(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20)), "ab"[i % 2]) for i in range(20)]
    docs = spark.createDataFrame(rows + [rows[3]] * 30, "doc_id long, text string, source string").repartition(3)

    single = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, single.collect())) == rows

    mixed = Counter(map(tuple, corpus_pipeline.mix_to_weights(spark, docs, "").collect()))
    taken = mixing.mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0").collect()
    assert mixed == {rows[r["doc_id"]]: r["n"] for r in taken}
    assert docs.count() < mixed.total() <= 2 * docs.count()
