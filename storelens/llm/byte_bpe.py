"""Byte-level BPE encoding and decoding of whole texts.

Exact BPE merges are reproduced without a merge loop. An Aho-Corasick automaton over
the vocabulary (bytes mapped to Latin-1 characters) lists all tokens that start at each
byte. Starting from the longest one, a token is accepted if BPE would keep the boundary
to its predecessor; otherwise shorter ones are tried, then the predecessor is revised.
Positions found to be dead ends are remembered, so the work is linear in the text, and
whether two adjacent tokens are compatible is computed once per pair.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import with_computed_columns
from storelens.sources.tables import read_table

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CACHED_WORDS = 400_000  # encoded words remembered per worker; when full, it starts afresh
_SPACE_RUN = re.compile(r"\s\s").search


class ByteBpe(dict):
    """A vocabulary with its encoder; as a dict, it maps words to the ids of " " + word."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.tokens: dict[int, bytes] = {}
        for line in rank_file.splitlines():
            if line.strip():
                token, rank = line.split()
                self.tokens[int(rank)] = base64.b64decode(token)
        self.ranks = {t: r for r, t in self.tokens.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.sizes = {r: len(t) for t, r in self.ranks.items()}
        self.shorter = {r: self._longest_prefix(t) for t, r in self.ranks.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank in sorted(self.tokens):
            self.halves[rank] = self._last_merge(rank)

    def _longest_prefix(self, token: bytes) -> int | None:
        """The longest other token that this one starts with."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _last_merge(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one; a token never merged is its own halves."""
        token = self.tokens[rank]
        for cut in range(len(token) - 1, 0, -1):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if left < rank and right < rank and self._boundary_stays(left, right, rank):
                return left, right
        return rank, rank

    def _boundary_stays(self, left: int, right: int, below: int | None = None) -> bool:
        """Whether BPE, run on both tokens' bytes, never merges across their boundary.

        Undoes the merges of both sides, latest first: the boundary is crossed if the
        tokens then beside it merge to one of a lower rank than the merge undone last.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self.halves
        limit = below if below is not None else 1 << 60
        while True:
            merged = ranks.get(tokens[left] + tokens[right])
            if merged is not None and merged < limit:
                return False
            inner_left, inner_right = halves[left][1], halves[right][0]
            can_left, can_right = inner_left != left, inner_right != right
            if not can_left and not can_right:
                return True
            if can_left and (left > right or not can_right):
                limit, left = left, inner_left
            else:  # on equal rank the left pair merges first, so the right one is undone first
                limit, right = right + 1, inner_right

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(self.compatible) >= _CACHED_WORDS:
            self.compatible.clear()
        found = self._encode_span(" " + word)
        if len(word) <= 64:
            self[word] = found
        return found

    def _encode_span(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            data = piece.encode("utf-8", "surrogatepass")
            rank = self.ranks.get(data)
            if rank is None:
                ids += self._encode_piece(data)
            else:
                ids.append(rank)
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_piece(self, data: bytes) -> list[int]:
        sizes, shorter, compatible, size = self.sizes, self.shorter, self.compatible, len(data)
        longest = [0] * size  # by start: matches come by increasing end, so the longest stays
        for end, rank in self.automaton.iter(data.decode("latin-1")):
            longest[end - sizes[rank] + 1] = rank
        dead = bytearray(size + 1)
        chosen: list[int] = []
        at, rank, previous = 0, longest[0], -1
        while at < size:
            while rank is not None:
                if not dead[at + sizes[rank]]:
                    pair = (previous, rank)
                    stays = compatible.get(pair)
                    if stays is None:
                        stays = compatible[pair] = previous < 0 or self._boundary_stays(previous, rank)
                    if stays:
                        break
                rank = shorter[rank]
            if rank is not None:
                chosen.append(rank)
                at += sizes[rank]
                previous, rank = rank, longest[at] if at < size else None
            else:  # no token fits here: revise the one before
                dead[at] = 1
                rank = chosen.pop()
                at -= sizes[rank]
                rank, previous = shorter[rank], chosen[-1] if chosen else -1
        return chosen

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers.

        A single space between two other characters always starts a new piece, so the
        words between such spaces are encoded, and remembered, one by one. Texts with
        runs of white space are split by the pattern as a whole.
        """
        if _SPACE_RUN(text):
            return self._encode_span(text)
        first, *words = text.split(" ")
        return self._encode_span(first) + b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def read_rank_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file of the tokenizer folder (by default, the one that TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as a binary column of unsigned 32-bit integers.

    Null and empty texts have no ids. A column already named ``output`` is replaced; all
    others stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def make():
        encode = _codec(ranks.value).encode
        return lambda texts: [[encode(t) if t else b"" for t in texts.to_pylist()]]

    return with_computed_columns(docs, [text], [T.StructField(output, T.BinaryType())], make)


def decode_ids(docs: DataFrame, rank_file: bytes, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; null ids give none."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def make():
        decode = _codec(ranks.value).decode
        return lambda found: [pa.array([decode(x) if x else b"" for x in found.to_pylist()], type=pa.binary())]

    return with_computed_columns(docs, [ids], [T.StructField(output, T.BinaryType())], make)


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    ranks = read_rank_file(tokenizer_dir)
    both = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return both.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of the whole documents table, checked by decoding it again."""
    return encoding_digests(read_table(spark, folder, "documents"))
