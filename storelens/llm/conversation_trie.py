"""A prefix trie over conversations: which openings they share, and what sharing them would save.

The trie is a burst trie. Its lower parts are containers that hold the remaining turns of a few
conversations as they are; a container with too many turns bursts into one container for each next
turn, and the place where it hung becomes a node of the head. As a container's size is known from
the conversations that begin with its prefix, one aggregate finds all that burst, at every depth.

Heads are few and are computed by aggregates over all executors. The containers are dealt to
shards, where their conversations are sorted by turn ids and swept once into nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.batches import store
from storelens.sources.tables import read_table

CONTAINER_TURNS = 50_000  # turns of a container, at most, before it bursts
GROUP = 100  # conversations that may share the opening of the first of them
OPENINGS = 6  # a conversation takes fewer turns than this from there
_PIECE = 100_000  # turns of a long conversation that one task adds up
_BLOCK = 50_000  # ids joined into one text before hashing
_KEY = "decimal(38,0)"

_STATS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ", ".join(f"{c} long" for c in ["parent_conv_id", *_STATS]) + ", ends_sha256 string, head decimal(38,0)"


def _running_sums(df: DataFrame, key: str, piece: str, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with sums over the rows of the same key up to each row.

    ``piece`` cuts a key's rows, in order, into parts that a task can hold; what earlier parts add
    up to is carried over, so no key is gathered in one place.
    """
    within = Window.partitionBy(key, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(key, piece).agg(*[F.sum(v).alias(f"_{name}") for name, v in sums.items()])
    carried = totals.select(key, piece, *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums]) \
        .where(F.col(f"_{next(iter(sums))}").isNotNull())
    return (df.select("*", *[F.sum(v).over(within).alias(name) for name, v in sums.items()]).join(carried, [key, piece], "left")
            .select(*df.columns, *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums]))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``turn_id`` and ``chars`` of every turn.

    Turns stand in order of ``turn``, null first, then by content. A null role or text is empty.
    ``turn_id`` is a hash of both. Rows without ``conv_id`` are dropped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("turn_id"), F.length(text).cast("long").alias("chars"))
    order = [F.col("turn").asc_nulls_first(), F.col("turn_id")]
    pieces = store(turns.repartitionByRange("conv_id", *order).select("*", F.spark_partition_id().alias("piece")), "turn-pieces")
    return _running_sums(pieces, "conv_id", "piece", order, {"place": F.lit(1).cast("long")}).drop("turn", "piece")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Numbered turns where each conversation begins like the first one of its group of ids.

    Conversation c takes the first h turns of conversation c - c % 100, as far as there are any, and
    keeps its own after its first h, where h is the checksum of its id modulo 6.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS).alias("h")
    first = (F.col("conv_id") - F.col("conv_id") % GROUP).alias("first")
    openings = turns.where((F.col("conv_id") % GROUP == 0) & (F.col("place") < OPENINGS)).select(
        F.col("conv_id").alias("first"), "place", "turn_id", "chars")
    lengths = openings.groupBy("first").agg(F.count("*").alias("length"))
    members = turns.where("place = 1").select("conv_id", taken, first)
    begun = members.join(openings, "first").where("place <= h").select("conv_id", "place", "turn_id", "chars")
    own = turns.select("*", taken, first).where("place > h").join(lengths, "first", "left").select(
        "conv_id", (F.col("place") - F.col("h") + F.least("h", F.coalesce("length", F.lit(0)))).alias("place"), "turn_id", "chars")
    return begun.unionByName(own)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers, from their conversations in order of container, turn ids and id.

    The nodes of the present conversation lie on a stack. A node is done when the next conversation
    leaves it; its figures then go into its parent, and its children learn their parent's id.
    """
    stack: list[dict] = []
    ready: list[tuple] = []
    before, container = [], None

    def close(head) -> None:
        node = stack.pop()
        node["saved"] += (node["n"] - 1) * node["chars"]
        ready.extend((node["conv"], *child, None) for child in node["children"])
        row = (node["conv"], node["depth"], node["n"], len(node["children"]), node["leaves"] or 1, node["saved"], node["ends"].hexdigest())
        if stack:
            parent = stack[-1]
            parent["conv"] = min(parent["conv"], node["conv"])
            parent["n"] += node["n"]
            parent["leaves"] += node["leaves"] or 1
            parent["saved"] += node["saved"]
            parent["children"].append(row)
        else:
            ready.append((None, *row, head))

    def send() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string(), pa.decimal128(38, 0)]
        names = ["parent_conv_id", *_STATS, "ends_sha256", "head"]
        rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready) if ready else [()] * 9, types)], names=names)
        ready.clear()
        return rows

    head = None
    for batch in batches:
        for row in batch.to_pylist():
            same = 0
            if row["container"] == container:
                for x, y in zip(before, row["ids"]):
                    if x != y:
                        break
                    same += 1
            while len(stack) > same:
                close(head)
            head, container, before = row["head"], row["container"], row["ids"]
            for i in range(same, len(before)):
                stack.append({"depth": row["depth"] + i, "chars": row["chars"][i], "conv": row["conv_id"], "n": 0, "leaves": 0,
                              "saved": 0, "children": [], "ends": hashlib.sha256()})
            last = stack[-1]
            last["ends"].update(b"," * (last["n"] > 0) + str(row["conv_id"]).encode())
            last["n"] += 1
        yield send()
    while stack:
        close(head)
    yield send()


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ids as text, from rows ``node``, ``conv_id`` in order."""
    for batch in batches:
        blocks: list[list] = []
        for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not blocks or blocks[-1][0] != node or len(blocks[-1][2]) >= _BLOCK:
                blocks.append([node, conv, []])
            blocks[-1][2].append(str(conv))
        yield pa.RecordBatch.from_arrays(
            [pa.array([b[0] for b in blocks], pa.decimal128(38, 0)), pa.array([b[1] for b in blocks], pa.int64()),
             pa.array([",".join(b[2]) for b in blocks], pa.string())], names=["node", "first", "ids"])


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, from blocks in order. Holds one block at a time."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.decimal128(38, 0)), pa.array([state.hexdigest()])],
                                          names=["node", "ends_sha256"])

    for batch in batches:
        for row in batch.to_pylist():
            if state is not None and row["node"] == node:
                state.update(b",")
            else:
                if state is not None:
                    yield done()
                node, state = row["node"], hashlib.sha256()
            state.update(row["ids"].encode())
    if state is not None:
        yield done()


def _ends(rows: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids that end there, ascending and comma-separated.

    The ids of a node with very many are written out by many tasks; only the hash runs in one.
    """
    blocks = store(rows.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
                   .mapInArrow(_join_ids, f"node {_KEY}, first long, ids string"), "ended-conversations")
    return blocks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _hash_blocks, f"node {_KEY}, ends_sha256 string")


def _head_nodes(heads: DataFrame, turns: DataFrame, roots: DataFrame, ended: DataFrame) -> DataFrame:
    """The heads with the figures of their whole subtrees.

    ``roots`` are the containers' top nodes. Each head first gets what hangs on it directly. To add
    this to all heads above, every head is represented by its smallest conversation: along that
    conversation the figures are summed from the end, and each prefix collects these sums.
    """
    below = roots.groupBy(F.col("head").alias("node")).agg(
        F.count("*").alias("containers"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    branches = heads.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("branches"))
    zero = F.lit(0).cast("long")
    own = heads.join(below, "node", "left").join(branches, "node", "left").select(
        heads["*"], (F.coalesce("containers", zero) + F.coalesce("branches", zero)).alias("n_children"),
        F.coalesce("leaves", zero).alias("leaves"),
        (F.coalesce("saved", zero) + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    own = store(own.withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("leaves"))), "trie-heads")

    speakers = own.select("conv_id").distinct()
    along = turns.select("conv_id", "place", "node").unionByName(speakers.select("conv_id", zero.alias("place"), F.lit(0).cast(_KEY).alias("node")))
    figures = own.select("node", F.col("conv_id").alias("speaker"), "leaves", "saved")
    path = along.join(speakers, "conv_id", "left_semi").join(figures, "node").withColumn("piece", -F.floor(F.col("place") / _PIECE))
    mine = F.col("conv_id") == F.col("speaker")
    sums = _running_sums(path.select("conv_id", "piece", "place", "node", F.when(mine, F.col("leaves")).otherwise(0).alias("leaves"),
                                     F.when(mine, F.col("saved")).otherwise(0).alias("saved")),
                         "conv_id", "piece", [F.desc("place")], {"n_leaves": F.col("leaves"), "saved_tokens": F.col("saved")})
    totals = sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = own.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.join(totals, "node").join(parents, "parent", "left").join(_ends(ended), "node", "left")
            .select("parent_conv_id", *_STATS, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def prefix_trie(turns: DataFrame, members: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node: each distinct sequence of first turns, from the empty one of depth 0.

    ``turns`` holds ``conv_id``, ``place`` from 1, ``turn_id`` and ``chars``; ``members`` every
    ``conv_id`` once, those without turns included. A node is named by its smallest conversation and
    its depth. It tells how many conversations begin with it (``n_convs``), its children, the
    childless nodes below it or itself (``n_leaves``), the characters saved if each turn of its
    subtree were stored once (``saved_tokens``) and a hash of the conversations that end there.
    No conversation gives no node.
    """
    # a prefix is known by the sum of its turns' hashes, each taken together with its place
    wide = F.xxhash64("turn_id", "place").cast(_KEY) * F.lit(1 << 32).cast("decimal(11,0)") + \
        F.pmod(F.xxhash64("place", "turn_id", F.lit(1)), F.lit(1 << 32)).cast("decimal(11,0)")
    keyed = turns.select("*", wide.cast(_KEY).alias("own"), F.floor(F.col("place") / _PIECE).alias("piece"))
    keyed = store(_running_sums(keyed, "conv_id", "piece", [F.col("place")], {"node": F.col("own")}).select(
        "conv_id", "place", "turn_id", "chars", F.col("node").cast(_KEY), (F.col("node") - F.col("own")).cast(_KEY).alias("parent")),
        "trie-turns")
    lengths = keyed.groupBy("conv_id").agg(F.max("place").alias("length"))
    sized = keyed.join(lengths, "conv_id")
    burst = sized.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("place").alias("depth"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.first("parent").alias("parent"), F.sum(F.col("length") - F.col("place") + 1).alias("turns"))
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast(_KEY).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("chars"),
        F.lit(None).cast(_KEY).alias("parent"))
    heads = store(burst.where(F.col("turns") > container_turns).drop("turns").unionByName(top), "burst-heads")

    suffixes = keyed.join(heads.select("node"), "node", "left_anti").groupBy("conv_id").agg(
        F.min(F.struct("place", "node", "parent")).alias("top"),
        F.sort_array(F.collect_list(F.struct("place", "turn_id", "chars"))).alias("rest"))  # a container's turns at most
    nodes = store(suffixes.select(F.col("top.node").alias("container"), F.col("top.parent").alias("head"), F.col("top.place").alias("depth"),
                                  "conv_id", F.col("rest.turn_id").alias("ids"), F.col("rest.chars").alias("chars"))
                  .repartition("container").sortWithinPartitions("container", "ids", "conv_id").mapInArrow(_sweep, _NODES), "swept-nodes")

    ended = sized.where("place = length").select("conv_id", "node").join(heads.select("node"), "node", "left_semi").unionByName(
        members.join(lengths, "conv_id", "left_anti").select("conv_id", F.lit(0).cast(_KEY).alias("node")))
    roots = nodes.where("head is not null")
    named = roots.drop("parent_conv_id").join(heads.select(F.col("node").alias("head"), F.col("conv_id").alias("parent_conv_id")), "head")
    columns = ["conv_id", "depth", "parent_conv_id", *_STATS[2:], "ends_sha256"]
    return (nodes.where("head is null").select(columns).unionByName(named.select(columns))
            .unionByName(_head_nodes(heads, keyed, roots, ended).select(columns)))


def conversation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie over all conversations, each begun like the first of its group."""
    turns = store(numbered_turns(read_table(spark, folder, "conversations")), "numbered-turns")
    members = turns.where("place = 1").select("conv_id")
    return prefix_trie(with_shared_openings(turns), members)
