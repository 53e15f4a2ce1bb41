"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source should be taken ``target / source size`` times. The whole part is
certain; the fraction is an inclusion probability. Within a source, these probabilities move
together, three documents at a time, in the direction that keeps both the expected number of
documents and the expected number of words, until they are 0 or 1. This runs in parallel over
small buckets. The two documents that a bucket may leave open meet those of other buckets, and
only the last two of a source are rounded. Up to three other documents then change sides to bring
the source back to its words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.batches import store
from storelens.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # by the sources' code point order, repeating; null comes last
TOTAL_SHARE = 1.5  # size of the mix relative to all documents
MAX_REPEATS = 2.0  # a source is taken so many times at most
BUCKET_DOCS = 1_000
WORD = r"[^\x20\x09-\x0D]+"
_CLOSE = 1e-9
_LANDING_SWAPS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``docs``, ``source_size`` and ``target`` of each source of ``source``, ``size``.

    Sources get words by weight, but at most ``max_repeats`` times their own; what they cannot
    take goes to the others by weight. So each target is the smaller of that cap and a common
    level times the weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = (sources.withColumn("place", place).withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * max_repeats).withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    # the common level if exactly the sources before this one stay at their caps
    level = ((F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    levels = capped.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place"))
    common = F.min_by("level", fits).over(everything)
    return levels.select("source", "docs", "source_size",
                         F.least("cap", F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def balance(sizes: list[float], chances: list[float], draws: list[float], last: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and that of chance x size.

    At most two stay open, unless ``last``: then these are rounded, and a few others may change
    sides to make up for the words that this adds or removes. ``draws`` are uniform random
    numbers, one per document.
    """
    chances = list(chances)
    open_: list[int] = []
    for new in range(len(chances)):
        if not _CLOSE < chances[new] < 1 - _CLOSE:
            chances[new] = float(round(chances[new]))
            continue
        open_.append(new)
        if len(open_) < 3:
            continue
        i, j, k = open_
        step = (sizes[j] - sizes[k], sizes[k] - sizes[i], sizes[i] - sizes[j])
        if step == (0, 0, 0):
            step = (1.0, -1.0, 0.0)
        forth = min((1 - chances[x]) / s if s > 0 else chances[x] / -s for x, s in zip(open_, step) if s)
        back = min(chances[x] / s if s > 0 else (1 - chances[x]) / -s for x, s in zip(open_, step) if s)
        move = forth if draws[new] * (forth + back) < back else -back
        for x, s in zip((i, j, k), step):
            chances[x] = min(max(chances[x] + move * s, 0.0), 1.0)
            if not _CLOSE < chances[x] < 1 - _CLOSE:
                chances[x] = float(round(chances[x]))
        open_ = [x for x in open_ if 0 < chances[x] < 1]
    if last and open_:
        surplus = 0.0
        for x in open_:
            surplus += (round(chances[x]) - chances[x]) * sizes[x]
            chances[x] = float(round(chances[x]))
        for _ in range(_LANDING_SWAPS):  # the open ones tend to be large: settle what their rounding leaves
            fitting = [(abs(abs(surplus) - s), x) for x, (s, c) in enumerate(zip(sizes, chances)) if s and c == (surplus > 0)]
            rest, x = min(fitting, default=(abs(surplus), -1))
            if rest >= abs(surplus):
                break
            surplus += (1 - 2 * chances[x]) * sizes[x]
            chances[x] = 1 - chances[x]
    return chances


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document of ``doc_id``, ``text``, ``source``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of its
    source in the mix) and ``copies``. Null texts have no words and are not taken, nor are
    other texts without words. Reruns give the same result; other columns are ignored.
    """
    sizes = store(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "document-sizes")
    targets = source_targets(sizes)
    times = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(times + _CLOSE)
    level = sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", whole.alias("whole"),
        F.greatest(times - whole, F.lit(0.0)).alias("chance"),
        F.ceil(F.col("docs") / BUCKET_DOCS).alias("buckets"))
    settled = level.where(F.col("chance") <= _CLOSE)
    level = level.where(F.col("chance") > _CLOSE)
    schema = level.schema

    def flight(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("draw_key")
        draws = ((group["draw_key"].to_numpy() >> 11) % (1 << 52)) / float(1 << 52)
        group["chance"] = balance(group["size"].astype(float).tolist(), group["chance"].tolist(), draws.tolist(),
                                  bool((group["buckets"] == 1).all()))
        return group.drop(columns=["draw_key", "bucket"])

    done = []
    step = 0
    while True:
        step += 1
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(-step)), F.col("buckets"))
        moved = store(level.withColumns({"draw_key": F.xxhash64("doc_id", F.lit(step)), "bucket": bucket})
                      .groupBy("source", "bucket").applyInPandas(flight, schema), "balanced")
        done.append(moved.where("chance in (0, 1)"))
        level = moved.where("chance not in (0, 1)").withColumn("buckets", F.ceil(F.col("buckets") * 2 / BUCKET_DOCS))
        if level.isEmpty():
            break
    for part in done:
        settled = settled.unionByName(part)
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("whole") + F.round("chance")).cast("long").alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
