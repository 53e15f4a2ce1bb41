"""Groups of documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

An exact join with adaptive multi-match prefixes. In any common order of shingles, two similar
documents share at least m of the first ``n - ceil(0.75 n) + m`` shingles of each. A longer
prefix therefore demands more matches, and each document gets the length at which its estimated
cost is least. The steps:

1. Copies (equal shingle sets) count as one document.
2. Prefixes in order of estimated frequency drop documents that share too few shingles with any other.
   The estimates come from a table of counters of fixed size; two shingles that share one only make
   the order less apt.
3. For the rest, prefixes run from rare to frequent shingles by exact counts, so that common passages
   come last.
4. Documents are compared with one random holder per shared shingle, which joins most groups of
   near copies. Then documents are compared with the commonest group of each of their shingles, and
   last with every other group that has enough of their prefix shingles, one of the rarest included. How
   far the prefixes of two documents reach depends on both sizes. No pair that could still join two groups is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import slices, store, with_computed_columns
from storelens.llm.components import connected_components
from storelens.llm.shingles import ShingleHasher
from storelens.sources.tables import read_table

PERCENT = 75  # least intersection size as a percentage of the union
_FILTER_SHARE = 8  # the first filter asks for one match more per so many shingles
_COUNTERS = 1 << 18  # shared by all shingles when their frequency is estimated
_SMALL_GROUP = 8  # members of a group that are compared pair by pair; larger groups are compared in one go
_PART_SHINGLES = 500_000  # of a large group, and of the documents compared with it, that one task holds at once
_CHUNK_SHINGLES = 500_000  # prefix shingles that a task gathers before it sends them on
_NO_DOCUMENT = -(1 << 63)
_HUB_TOKENS = 8  # shingles of a document whose holders it is compared with first
_COMPARE_COST = 0.05  # cost of comparing one shingle of a candidate, relative to finding one match


def _required(n: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of n shares at least with any similar one."""
    return -(-PERCENT * n // 100)


def _filter_matches(n: int) -> int:
    return 1 + n // _FILTER_SHARE


def _encoded(texts: pa.Array) -> list[bytes | None]:
    return [t.encode() if t else None for t in texts.to_pylist()]


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, and a fingerprint of the set (null for one without words)."""
    def make():
        hasher = ShingleHasher()

        def compute(texts):
            sets = hasher.distinct(_encoded(texts))
            return [[len(s) for s in sets],
                    [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]]
        return compute

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("fingerprint", T.BinaryType())]
    return with_computed_columns(docs.select("doc_id", "text"), ["text"], fields, make, without=("text",))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def make():
        hasher = ShingleHasher()

        def compute(texts):
            sets = hasher.distinct(_encoded(texts))
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            return [[len(s) for s in sets],
                    pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64) if sets else [])]
        return compute

    fields = [T.StructField("n", T.LongType()), T.StructField("tokens", T.ArrayType(T.LongType()))]
    return with_computed_columns(docs, ["text"], fields, make, without=("text",)).select("doc_id", "n", "tokens")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``counter``, ``n`` from texts."""
    hasher = ShingleHasher()
    total = np.zeros(_COUNTERS, dtype=np.int64)
    for batch in slices(batches):
        for found in hasher.distinct(_encoded(batch.column(0))):
            np.add.at(total, _counter(found), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _frequency_levels(docs: DataFrame) -> np.ndarray:
    """Estimated frequency of the shingles of each counter, on a logarithmic scale."""
    counts = (docs.select("text").mapInArrow(_count_shingles, "counter long, n long")
              .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    levels = np.zeros(_COUNTERS, dtype=np.uint16)
    levels[counts["counter"].to_numpy()] = 1_000 * np.log2(counts["n"].to_numpy() + 1.0)
    return levels


def _prefix_shingles(levels: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``token``, ``doc_id``, ``n`` from documents.

    A shingle that only one document of a chunk has in its prefix gives a row with n = 0. One that
    several have gives a single row without document, so that frequent shingles stay few rows; how
    many of these a document has is told by a row of its own, with a negative token.
    """
    hasher = ShingleHasher()
    tokens: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def chunk() -> pa.RecordBatch:
        token, doc = np.concatenate(tokens), np.concatenate(owners)
        tokens.clear()
        owners.clear()
        order = np.argsort(token, kind="stable")
        token, doc = token[order], doc[order]
        first = np.ones(len(token), dtype=bool)
        np.not_equal(token[1:], token[:-1], out=first[1:])
        alone = first & np.append(first[1:], True)
        several = first & ~alone
        known, n = np.unique(doc[~alone], return_counts=True)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([token[alone], token[several], -1 - np.arange(len(known))])),
            pa.array(np.concatenate([doc[alone], np.zeros(several.sum(), np.int64), known]),
                     mask=np.repeat([False, True, False], [alone.sum(), several.sum(), len(known)])),
            pa.array(np.concatenate([np.zeros(alone.sum() + several.sum(), np.int64), n]))], names=["token", "doc_id", "n"])

    for batch in slices(batches):
        for doc, found in zip(batch.column(0).to_pylist(), hasher.distinct(_encoded(batch.column(1)))):
            n = len(found)
            if n:
                order = np.argsort(levels[_counter(found)], kind="stable")  # ties stay in order of the hashes
                # 48 bits are enough for a first filter and shuffle better
                tokens.append((found[order[:n - _required(n) + _filter_matches(n)]] >> np.uint64(16)).astype(np.int64))
                owners.append(np.full(len(tokens[-1]), doc, dtype=np.int64))
        if sum(map(len, tokens)) > _CHUNK_SHINGLES:
            yield chunk()
    if tokens:
        yield chunk()


def _count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token: ``doc_id`` and ``n``, its shingles that stand in more than one row."""
    token, doc = np.empty(0, np.int64), np.empty(0, np.int64)
    before = None  # the token ahead of the rows at hand

    def count(last: bool) -> pa.RecordBatch:
        same = token[1:] == token[:-1]
        matched = np.concatenate([[token[0] == before], same]) | np.append(same, False)
        ready = slice(None) if last else slice(0, -1)  # the last row may match the next batch
        found, n = np.unique(doc[ready][matched[ready] & (doc[ready] != _NO_DOCUMENT)], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["doc_id", "n"])

    for batch in batches:
        new, owner, n = (batch.column(i).fill_null(_NO_DOCUMENT).to_numpy() for i in range(3))
        told = n > 0
        yield pa.RecordBatch.from_arrays([pa.array(owner[told]), pa.array(n[told])], names=["doc_id", "n"])
        token, doc = np.concatenate([token, new[~told]]), np.concatenate([doc, owner[~told]])
        if len(token) > 1:
            yield count(last=False)
            before, token, doc = token[-2], token[-1:], doc[-1:]
    if len(token):
        yield count(last=True)


def _possible_partners(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids of documents whose prefix holds enough shingles that occur in another prefix."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs))
    rows = docs.mapInArrow(lambda batches: _prefix_shingles(levels.value, batches), "token long, doc_id long, n long")
    matches = (rows.repartition("token").sortWithinPartitions("token").mapInArrow(_count_matches, "doc_id long, n long")
               .groupBy("doc_id").agg(F.sum("n").alias("matches")))
    # a partner has at least 75 % as many shingles, and both must reach the smaller demand
    needed = 1 + F.floor(F.ceil(F.col("n_shingles") * PERCENT / 100) / _FILTER_SHARE)
    return profiles.join(matches, "doc_id").where(F.col("matches") >= needed).select("doc_id")


def _adaptive_prefixes(sets: DataFrame) -> DataFrame:
    """``token``, ``doc_id``, ``n``, ``matches`` (demanded of a partner) and ``place`` of each prefix shingle.

    Shingles that no other document has take up places in the prefix but can match nothing; ``own`` is
    their number, and ``place`` counts from the first shared one.
    """
    postings = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    counts = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    shared = postings.join(counts, "token").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))

    def make():
        def compute(shared, sizes):
            kept, matches, alone = [], [], []
            for row, n in zip(shared, sizes.to_pylist()):
                df, tokens = row.values.field("df").to_numpy(), row.values.field("token").to_numpy()
                own, spare = n - len(df), n - int(_required(n))
                options = [m for m in (1, 2, 4, 8, 16, 32, 64, 128) if m == 1 or m <= n // 8]
                cost = np.concatenate([[0], np.cumsum(df)])
                best = min(options, key=lambda m: cost[_within(spare + m - own, df)] * (1 + _COMPARE_COST * n / m))
                kept.append(tokens[:_within(spare + best - own, df)])
                matches.append(best)
                alone.append(own)
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            return [matches, alone, pa.ListArray.from_arrays(ends, np.concatenate(kept) if kept else [])]
        return compute

    fields = [T.StructField("matches", T.LongType()), T.StructField("own", T.LongType()), T.StructField("kept", T.ArrayType(T.LongType()))]
    chosen = with_computed_columns(shared, ["shared", "n"], fields, make, without=("shared",))
    return chosen.select("doc_id", "n", "matches", "own", F.posexplode("kept").alias("place", "token"))


def _reach(matches: str | int):
    """Size of the largest document for which a prefix shingle can be among the first ``matches`` shared ones.

    The larger a similar document is, the more shingles it shares, and the earlier the first ones stand in both.
    """
    left = F.col("n") - F.col("own") - F.col("place") - 1 + (F.col(matches) if isinstance(matches, str) else matches)
    return F.floor(left * (100 + PERCENT) / PERCENT) - F.col("n")


def _merge_equal_lists(postings: DataFrame) -> DataFrame:
    """Shingles that the same documents hold in their prefixes as one, with their number as ``weight``.

    A passage that many documents share thus counts as one shingle. Those that stand in one prefix
    alone match nothing and go.
    """
    holders = postings.groupBy("token").agg(F.count("*").alias("holders"), *[
        F.sum(F.xxhash64("doc_id", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)])
    merged = holders.where("holders > 1").select("token", F.xxhash64("holders", "sum_1", "sum_2").alias("merged"))
    return (postings.join(merged, "token").groupBy(F.col("merged").alias("token"), "doc_id")
            .agg(F.first("n").alias("n"), F.first("matches").alias("matches"), F.count("*").alias("weight"),
                 F.max(_reach("matches")).alias("reach"), F.max(_reach(1)).alias("lead_reach")))


def _within(length: int, values: np.ndarray) -> int:
    return min(max(length, 0), len(values))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("tokens_b"))

    def make():
        def compute(first, second):
            found = []
            for x, y in zip(first, second):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            return [found]
        return compute

    return with_computed_columns(pairs.join(left, "a").join(right, "b"), ["tokens_a", "tokens_b"],
                                 [T.StructField("similar", T.BooleanType())], make,
                                 without=("tokens_a", "tokens_b")).where("similar").select("a", "b")


def _sizes_fit(x: str, y: str):
    return F.least(x, y) * 100 >= F.greatest(x, y) * PERCENT


def _hub_pairs(postings: DataFrame, seed: int) -> DataFrame:
    """Each document with one random holder of each of its first shared shingles."""
    few = postings.where(F.col("place") < _HUB_TOKENS)
    hubs = few.groupBy("token").agg(F.min_by(F.struct("doc_id", "n"), F.xxhash64("doc_id", "token", F.lit(seed)))
                                    .alias("hub"))
    return (few.join(hubs, "token").where(_sizes_fit("n", "hub.n") & (F.col("doc_id") != F.col("hub.doc_id")))
            .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b")).distinct())


def _shared_with_groups(postings: DataFrame, members: DataFrame, commonest_only: bool) -> DataFrame:
    """Every prefix shingle that a document ``x`` shares with another group ``g`` that may hold a similar one.

    Near copies that differ a little too much share most of their shingles, but only late in their
    prefixes. For documents of their sizes these shingles no longer count, so that they give no rows.
    """
    grouped = postings.join(members, "doc_id")
    held = store(grouped.groupBy("token", "g").agg(F.first("weight").alias("weight"), F.max("reach").alias("reach"),
                                                   F.max("lead_reach").alias("lead_reach"),
                                                   F.count("*").alias("holders"), F.max("size").alias("size"),
                                                   F.min("n").alias("least"), F.max("n").alias("most"),
                                                   F.min("matches").alias("laxest")), "group-shingles")
    rank = F.struct("holders" if commonest_only else "size", "g")
    main = held.groupBy("token").agg(F.max_by("g", rank).alias("main"), F.count("*").alias("groups")) \
        .where("groups > 1").select("token", "main")
    seeking = grouped.join(main, "token").where("g <> main").select(
        "token", "main", F.col("doc_id").alias("x"), F.col("n").alias("nx"), F.col("matches").alias("mx"), F.col("g").alias("gx"),
        F.col("size").alias("size_x"), F.col("reach").alias("reach_x"), F.col("lead_reach").alias("lead_reach_x"))
    sought = "g = main" if commonest_only else "(size > size_x or size = size_x and g > gx)"
    fits = f"{sought} and most * 100 >= nx * {PERCENT} and nx * 100 >= least * {PERCENT}"
    near = "reach >= nx and reach_x >= least"  # the shingle stands early enough in both for documents of these sizes
    if commonest_only:
        return held.join(seeking, "token").where(f"{fits} and {near}")
    # only the first shingle that two similar documents can share brings a document and a group together, which
    # leaves out common passages; then all their shared prefix shingles count
    pairs = held.join(seeking, "token").where(f"{fits} and lead_reach >= nx and lead_reach_x >= least").select("x", "g").distinct()
    return (pairs.join(seeking.select("x", "nx", "token", "mx", "reach_x"), "x")
            .join(held.select("token", "g", "weight", "laxest", "reach", "least"), ["token", "g"]).where(near))


def _group_links(postings: DataFrame, groups: DataFrame, sets: DataFrame, commonest_only: bool) -> DataFrame:
    """Links between documents of different groups, enough to join all groups that belong together.

    With ``commonest_only``, a shingle leads only to its commonest group. That takes work in
    proportion to the documents, and leaves fewer groups to compare with each other afterwards.

    Otherwise, of each two groups the documents of the smaller look for the larger, whatever shingle
    they share, so that all their shared prefix shingles count towards one demand.

    A document is compared with a group as a whole. It needs one similar member there, and enough
    prefix shingles that any member has.
    """
    members = (sets.select("doc_id", "n").join(groups, F.col("doc_id") == F.col("node"), "left")
               .select("doc_id", F.coalesce("component", "doc_id").alias("g"), F.col("n").alias("own_n")))
    sizes = members.groupBy("g").agg(F.count("*").alias("size"), F.sum("own_n").alias("shingles"))
    members = members.drop("own_n").join(sizes.drop("shingles"), "g")
    met = _shared_with_groups(postings, members, commonest_only)
    # hits count every shingle that a merged one stands for
    wanted = store(met.groupBy("x", "g").agg(F.sum("weight").alias("hits"), F.min(F.least("laxest", "mx")).alias("needed"))
                   .where("hits >= needed").select("x", "g"), "group-candidates")

    few = wanted.join(members.where(F.col("size") <= _SMALL_GROUP), "g")
    links = _similar(few.select(F.col("x").alias("a"), F.col("doc_id").alias("b")), sets)
    # both sides are cut by their shingles, and every part of one meets every part of the other
    asking = wanted.join(sets.select(F.col("doc_id").alias("x"), "n"), "x").groupBy("g").agg(
        F.ceil(F.sum("n") / _PART_SHINGLES).alias("slices"))
    large = sizes.where(F.col("size") > _SMALL_GROUP).join(asking, "g").select(
        "g", F.ceil(F.col("shingles") / _PART_SHINGLES).alias("parts"), "slices")
    held_sets = members.join(large, "g").join(sets, "doc_id").select(
        F.col("g").alias("of"), F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("of_part"), _each("slices").alias("of_slice"),
        "doc_id", "tokens")
    asked = wanted.join(large, "g").join(sets, F.col("x") == F.col("doc_id")).select(
        "g", _each("parts").alias("part"), F.pmod(F.xxhash64("x"), F.col("slices")).alias("slice"), "x", F.col("tokens").alias("tokens_x"))
    return links.union(asked.groupBy("g", "part", "slice").cogroup(held_sets.groupBy("of", "of_part", "of_slice")).applyInPandas(
        _link_to_group, "a long, b long"))


def _each(count: str):
    """A row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _link_to_group(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """One similar member, if any, for each document ``x``."""
    found = []
    if len(asked) and len(held):
        sizes = held["tokens"].map(len).to_numpy()
        tokens, owners = np.concatenate(held["tokens"].to_list()), np.repeat(np.arange(len(held)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        for x, own in zip(asked["x"], asked["tokens_x"]):
            low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            shared = np.zeros(len(held), dtype=np.int64)
            for i, j in zip(low[high > low], high[high > low]):
                shared[owners[i:j]] += 1  # a document holds a shingle once
            similar = np.flatnonzero(100 * shared >= PERCENT * (sizes + len(own) - shared))
            if len(similar):
                found.append((x, held["doc_id"].iloc[similar[0]]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``doc_id``, ``text``.

    ``component_id`` is the smallest id reachable over links between similar documents, itself
    included. Documents with null text or without words have no shingles and no links. Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    profiles = store(shingle_profiles(docs), "shingle-profiles")
    first = profiles.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    partners = _possible_partners(docs, profiles).join(first, F.col("doc_id") == F.col("first_id"), "left_semi")
    sets = store(_shingle_sets(docs.join(store(partners, "partners"), "doc_id", "left_semi")), "shingle-sets")
    postings = store(_adaptive_prefixes(sets), "prefixes")

    links = store(_similar(_hub_pairs(postings, 1).union(_hub_pairs(postings, 2)).distinct(), sets), "hub-links")
    groups = connected_components(links)
    postings = store(_merge_equal_lists(postings), "merged-prefixes")
    for commonest_only in (True, False):
        links = store(_group_links(postings, groups, sets, commonest_only), "group-links")
        if not links.isEmpty():  # each joins two groups, which stand for all links found before
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    classes = first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return profiles.join(classes, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the whole documents table."""
    return similar_groups(read_table(spark, folder, "documents"))
