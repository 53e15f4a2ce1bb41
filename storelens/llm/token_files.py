"""Token ids of a corpus in entropy-coded files.

Format: a folder with two Parquet tables. ``frequencies`` holds, per token id, its share of
2^scale_bits slots; it is shared by all blocks. Each row of ``blocks`` is one block of
consecutive whole documents, coded by a range asymmetric numeral system whose ``lanes``
interleaved coders take turns token by token. A block can be decoded on its own; so can each
run of steps between two of its checkpoints, which hold the coders' states and the position
in the coded words. A checksum of the ids guards every block.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from storelens.llm.batches import store, with_computed_columns
from storelens.sources.tables import read_table
from storelens.sources.workspace import new_work_dir

END_OF_DOCUMENT = 1
BLOCK_TOKENS = 1 << 19  # a block ends with the document that reaches this size
MAX_LANES = 1024
CHECKPOINT_STEPS = 256
_CACHED_WORDS = 500_000
_WORDS_AT_ONCE = 2_000
_ENDING = re.compile(rb"[,.;:!?](?<=[A-Za-z0-9].)(?!\S)")  # a mark behind a word
# How byte-level vocabularies write bytes: printable Latin-1 characters as they are, the others, in order, from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TEXT_CHARS = 1 << 21  # characters split into words at a time, unless one text alone is longer
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

_BLOCK_SCHEMA = T.StructType([
    T.StructField("part", T.LongType()), T.StructField("block", T.LongType()),
    T.StructField("first_token", T.LongType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("lanes", T.LongType()), T.StructField("words", T.BinaryType()),
    T.StructField("states", T.BinaryType()), T.StructField("positions", T.ArrayType(T.LongType())),
    T.StructField("ids_crc32", T.LongType())])


# Tokenising

def _settled_letters(word: str) -> bool:
    """Whether a word is all letters that composing and lower-casing leave as they are."""
    return word.isalpha() and unicodedata.is_normalized("NFC", word) and word.lower() == word


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space.

    Each distinct word is encoded by the tokenizer once and then remembered. Case makes no
    difference if the tokenizer ignores it, and marks behind a word count as words of their own if
    the tokenizer splits them off. New words go to the tokenizer many at a time, kept apart
    by a sign that always has an id of its own.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.width = id_width(self.tokenizer.get_vocab_size())
        self.known: dict[bytes, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.fold = _LOWER if normalizer and normalizer.normalize_str("AbcXYZ") == "abcxyz" else None
        self.sign = self._separator()
        joined, apart = (self.tokenizer.encode(t, add_special_tokens=False).ids
                         for t in ("ab, a1. b; c: d! e?! f...", "ab , a1 . b ; c : d ! e ?! f ..."))
        self.splits_ends = joined == apart
        # such a tokenizer takes a run of plain letters as it is, so its model can be asked directly
        self.plain = self.splits_ends and all(
            [t.id for t in self.tokenizer.model.tokenize(w)] == self.tokenizer.encode(w, add_special_tokens=False).ids
            for w in ("a", "the", "wordlike", "qzxjkvw"))
        self.wide = self.plain and all(
            [t.id for t in self.tokenizer.model.tokenize(w.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            == self.tokenizer.encode(w, add_special_tokens=False).ids for w in ("été", "größe", "niño", "слово", "日本"))

    def _separator(self) -> tuple[bytes, int] | None:
        """A punctuation mark that has one id of its own between two words, and that id."""
        for sign in "|~^@":
            alone, word, apart = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in (sign, "ab", f"ab {sign} ab"))
            if len(alone) == 1 and apart == [*word, *alone, *word]:
                return sign.encode(), alone[0]
        return None

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word."""
        if self.plain:
            code, tokenize = "H" if self.width == "<u2" else "I", self.tokenizer.model.tokenize
            letters = {w: array(code, [t.id for t in tokenize(w.decode())]).tobytes() for w in words if w.isalpha()}
            if self.wide:
                letters.update((w, array(code, [t.id for t in tokenize(w.decode("latin-1").translate(_BYTE_LETTERS))]).tobytes())
                               for w in words if not w.isascii() and _settled_letters(w.decode("utf-8")))
            others = [w for w in words if w not in letters]
            letters.update(zip(others, self._joined_ids(others), strict=True))
            return [letters[w] for w in words]
        return self._joined_ids(words)

    def _joined_ids(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word, from texts that hold many."""
        if self.sign is None:
            coded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
            return [np.array(c.ids, dtype=self.width).tobytes() for c in coded]
        mark, sign = self.sign
        out: list[bytes] = []
        for start in range(0, len(words), _WORDS_AT_ONCE):
            text = (b" " + mark + b" ").join([*words[start:start + _WORDS_AT_ONCE], b""]).decode("utf-8")
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.width)
            packed, size, first = ids.tobytes(), ids.itemsize, 0
            for end in np.flatnonzero(ids == sign).tolist():
                out.append(packed[first * size:end * size])
                first = end + 1
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each whole text, with the end-of-document id."""
        out: list[bytes] = []
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= _TEXT_CHARS or i == len(texts) - 1:
                out += self._encode(texts[start:i + 1])
                start, size = i + 1, 0
        return out

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        found = [(t or "").encode("utf-8").translate(self.fold) for t in texts]
        if self.splits_ends:
            found = [_ENDING.sub(rb" \g<0>", t) for t in found]
        words = [t.split() for t in found]
        if len(self.known) > _CACHED_WORDS:  # the first words met are mostly the frequent ones
            self.known = dict(islice(self.known.items(), _CACHED_WORDS // 4))
        new = list({w for found in words for w in found if w not in self.known})
        marked = [w for w in new if self.sign and self.sign[0] in w]
        if marked:
            coded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in marked], add_special_tokens=False)
            self.known.update((w, np.array(c.ids, dtype=self.width).tobytes()) for w, c in zip(marked, coded))
            new = [w for w in new if w not in self.known]
        self.known.update(zip(new, self._ids(new), strict=True))
        end = np.array([END_OF_DOCUMENT], dtype=self.width).tobytes()
        return [b"".join(map(self.known.__getitem__, found)) + end for found in words]


def id_width(vocabulary: int) -> str:
    """The narrowest unsigned integer type that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenize_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and the packed ids of each whole text, with the end-of-document id appended.

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(shared.value)
        return lambda texts: [encoder.encode(texts.to_pylist())]

    return with_computed_columns(docs.select("doc_id", "text"), ["text"], [T.StructField("ids", T.BinaryType())],
                                 make).select("doc_id", "ids")


# Frequency table

def count_tokens(tokens: DataFrame, width: str) -> dict[int, int]:
    """How often each id occurs in the whole corpus: at most one entry per vocabulary item."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=width))
            if len(found) > len(total):
                found[:len(total)] += total
                total = found
            else:
                total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())],
                                         names=["token", "n"])

    counts = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in counts.collect()}


class FrequencyTable:
    """Shares of 2^scale_bits slots, one at least for every id that occurs."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray) -> None:
        self.scale_bits = int(shares.sum()).bit_length() - 1 if len(shares) else 0
        size = int(tokens.max()) + 1 if len(tokens) else 1
        self.share = np.zeros(size, dtype=np.uint64)
        self.share[tokens] = shares
        self.start = np.zeros(size, dtype=np.uint64)
        np.cumsum(self.share[:-1], out=self.start[1:])
        self.token_at = np.repeat(np.arange(size, dtype=np.uint32), self.share.astype(np.int64))

    @classmethod
    def fit(cls, counts: dict[int, int]) -> "FrequencyTable":
        tokens = np.array(sorted(counts), dtype=np.int64)
        found = np.array([counts[t] for t in tokens.tolist()], dtype=np.float64)
        slots = 1 << max(12, len(tokens).bit_length() + 2)
        shares = np.maximum(1, np.floor(found / max(found.sum(), 1) * slots)).astype(np.int64)
        order = np.argsort(-shares, kind="stable")
        excess, at = int(shares.sum()) - slots, 0
        while excess and len(order):  # rounding leaves or takes too much: settle it on the most frequent ids
            i = order[at % len(order)]
            change = min(excess, int(shares[i]) // 2) if excess > 0 else excess
            shares[i] -= change
            excess -= change
            at += 1
        return cls(tokens, shares)


# Coding one block

def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code ids; lane ``i % lanes`` takes the i-th. Coders run backwards, so that decoding runs forwards."""
    lanes = int(np.clip(len(ids) // 64, 1, MAX_LANES))
    steps = -(-len(ids) // lanes)
    share, start, scale = table.share[ids], table.start[ids], np.uint64(table.scale_bits)
    limit = ((_LOW >> scale) << _WORD) * share
    state = np.full(lanes, _LOW, dtype=np.uint64)
    words, saved, emitted, marks = [], [], 0, []
    for step in range(steps - 1, -1, -1):
        low, high = step * lanes, min((step + 1) * lanes, len(ids))
        x = state[:high - low]
        full = x >= limit[low:high]
        if full.any():
            words.append(x[full].astype(np.uint32))
            emitted += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        whole, rest = np.divmod(x, share[low:high])
        state[:high - low] = (whole << scale) + rest + start[low:high]
        if step % CHECKPOINT_STEPS == 0:
            saved.append(state.copy())
            marks.append(emitted)
    coded = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    return {"lanes": lanes, "words": coded.astype("<u4").tobytes(),
            "states": np.concatenate(saved[::-1]).astype("<u8").tobytes(),
            "positions": [emitted - m for m in marks[::-1]]}


def decode_block(block: dict, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids between checkpoints ``first`` and ``last`` of a block; by default all of them."""
    lanes, n = block["lanes"], block["n_tokens"]
    words = np.frombuffer(block["words"], dtype="<u4").astype(np.uint64)
    states = np.frombuffer(block["states"], dtype="<u8").reshape(-1, lanes)
    last = len(states) if last is None else last
    scale, mask = np.uint64(table.scale_bits), np.uint64((1 << table.scale_bits) - 1)
    begin, end = first * CHECKPOINT_STEPS * lanes, min(last * CHECKPOINT_STEPS * lanes, n)
    out = np.empty(max(0, end - begin), dtype=np.uint32)
    state, at = states[first].copy(), block["positions"][first]
    for low in range(begin, end, lanes):
        high = min(low + lanes, end)
        x = state[:high - low]
        slot = x & mask
        ids = table.token_at[slot]
        out[low - begin:high - begin] = ids
        x = table.share[ids] * (x >> scale) + slot - table.start[ids]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | words[at:at + len(empty)]
        at += len(empty)
        state[:high - low] = x
    return out


# Files

def write_token_files(tokens: DataFrame, path: str, width: str) -> None:
    """Write packed token ids, in ascending order of ``doc_id``, to a new folder."""
    spark = tokens.sparkSession
    table = FrequencyTable.fit(count_tokens(tokens, width))
    seen = np.flatnonzero(table.share)
    rows = [(int(t), int(table.share[t])) for t in seen]
    spark.createDataFrame(rows, "token long, share long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast((seen, table.share[seen].astype(np.int64)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part = FrequencyTable(*shared.value), TaskContext.get().partitionId()
        docs: list[int] = []
        ids: list[bytes] = []
        state = {"size": 0, "block": 0, "first": 0}

        def block() -> pa.RecordBatch:
            found = np.frombuffer(b"".join(ids), dtype=width)
            row = {"part": part, "block": state["block"], "first_token": state["first"], "n_tokens": len(found),
                   "doc_ids": docs[:], "lengths": [len(x) // found.itemsize for x in ids],
                   "ids_crc32": zlib.crc32(found.astype("<u4").tobytes()), **encode_block(found, model)}
            state.update(size=0, block=state["block"] + 1, first=state["first"] + len(found))
            docs.clear()
            ids.clear()
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCKS)

        for batch in batches:
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc)
                ids.append(packed)
                state["size"] += len(packed) // np.dtype(width).itemsize
                if state["size"] >= BLOCK_TOKENS:
                    yield block()
        if docs:
            yield block()

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


_ARROW_BLOCKS = pa.schema([(f.name, {T.LongType(): pa.int64(), T.BinaryType(): pa.binary()}.get(
    f.dataType, pa.list_(pa.int64()))) for f in _BLOCK_SCHEMA.fields])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids`` (unsigned 32-bit).

    Fails on a block whose ids do not match their checksum.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").orderBy("token").collect()  # one row per vocabulary item
    shared = spark.sparkContext.broadcast((np.array([r["token"] for r in frequencies], dtype=np.int64),
                                           np.array([r["share"] for r in frequencies], dtype=np.int64)))
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(*shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = decode_block(block, table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != block["ids_crc32"]:
                    raise ValueError(f"Damaged block {block['block']} of part {block['part']}")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + block["offset"] + block["first_token"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(offsets, "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents, write them to token files, and list every document as read back from these."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    width = id_width(Tokenizer.from_str(definition).get_vocab_size())
    tokens = store(tokenize_documents(read_table(spark, folder, "documents"), definition), "token-ids")
    path = new_work_dir(spark, "token-files")
    write_token_files(tokens, path, width)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
