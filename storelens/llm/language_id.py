"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text recognises every substring of it. A
text is cut greedily into the longest phrases that occur there. The better a language's text
predicts another, the fewer phrases are needed; the language that needs fewest wins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import with_computed_columns
from storelens.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_TEXTS = 48  # labelled texts read per language, in the order of a hash of their id
SAMPLE_TEXT_CHARS = 8_000  # of longer texts, so many characters from the middle are learned
SAMPLE_CHARS = 40_000  # characters learned per language
PIECE_CHARS = 512  # texts are parsed in pieces of this length, side by side
_BATCH_PIECES = 8_192
_CODE_POINTS = 0x110000


def is_held_out(doc_id: str) -> Column:
    """A fixed quarter of all ids, never used for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def suffix_automaton(codes: list[int], letters: int) -> np.ndarray:
    """Transitions (state x code) of the automaton of all substrings; -1 where there is none."""
    links, lengths, moves, last = [-1], [0], [{}], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = links[state]
        if state >= 0:
            target = moves[state][code]
            if lengths[state] + 1 == lengths[target]:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = links[state]
                links[target] = links[new] = copy
        last = new
    table = np.full((len(moves), letters), -1, dtype=np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


class LanguageModel:
    """Suffix automata of several languages over one alphabet.

    Letters are lower-cased; all that is not a letter counts as one kind of gap, and letters
    in no training text as one unknown letter.
    """

    GAP, UNKNOWN = 0, 1

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        alphabet = sorted({c for t in samples.values() for c in t.lower() if c.isalpha()})
        self.alphabet = {c: i + 2 for i, c in enumerate(alphabet)}
        self.tables = []
        for language in self.languages:
            codes = [self.alphabet[c] if c.isalpha() else self.GAP for c in samples[language].lower()]
            packed = [c for i, c in enumerate(codes) if c or i == 0 or codes[i - 1]]
            self.tables.append(suffix_automaton(packed[:SAMPLE_CHARS], len(alphabet) + 2))

    def code_table(self) -> np.ndarray:
        """The code of every code point."""
        codes = np.array([self.UNKNOWN if chr(i).isalpha() else self.GAP for i in range(_CODE_POINTS)], dtype=np.int16)
        for letter, code in self.alphabet.items():
            codes[ord(letter)] = code
            if len(letter.upper()) == 1:
                codes[ord(letter.upper())] = code
        return codes


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.codes = model, model.code_table()

    def score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Best language and its lead over the second, from 0 (tie) to 1, for each text."""
        languages, scores = [], []
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "") // PIECE_CHARS + 1
            if size >= _BATCH_PIECES or i == len(texts) - 1:
                found = self._score(texts[start:i + 1])
                languages += found[0]
                scores += found[1]
                start, size = i + 1, 0
        return languages, scores

    def _score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        coded = []
        for text in texts:
            codes = self.codes[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
            keep = codes > 0
            keep[1:] |= codes[:-1] > 0  # a run of gaps counts once
            coded.append(codes[keep])
        letters = np.array([int((c > 0).sum()) for c in coded])
        pieces = [-(-len(c) // PIECE_CHARS) for c in coded]
        grid = np.full((sum(pieces), PIECE_CHARS), -1, dtype=np.int16)
        lengths = np.zeros(sum(pieces), dtype=np.int64)
        at = 0
        for codes, n in zip(coded, pieces):
            grid[at:at + n].reshape(-1)[:len(codes)] = codes
            lengths[at:at + n] = PIECE_CHARS
            if n:
                lengths[at + n - 1] = len(codes) - (n - 1) * PIECE_CHARS
            at += n
        order = np.argsort(-lengths, kind="stable")  # longest first: finished pieces leave at the end
        columns = np.ascontiguousarray(grid[order].T)
        alive = np.searchsorted(-lengths[order], -np.arange(PIECE_CHARS), side="left")
        owner = np.repeat(np.arange(len(texts)), pieces)[order]
        phrases = np.array([np.bincount(owner, self._phrases(t, columns, alive), len(texts)) for t in self.model.tables])
        languages, scores = [], []
        for i in range(len(texts)):
            if not letters[i] or not len(phrases):
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            ranked = np.sort(phrases[:, i])
            languages.append(self.model.languages[int(np.argmin(phrases[:, i]))])
            scores.append(float(1 - ranked[0] / ranked[1]) if len(ranked) > 1 else 1.0)
        return languages, scores

    @staticmethod
    def _phrases(table: np.ndarray, columns: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Phrases per piece. A letter that even the start state cannot read is a phrase of its own."""
        width, flat = table.shape[1], table.reshape(-1)
        fresh = np.maximum(table[0], 0)
        state = np.zeros(columns.shape[1], dtype=np.int32)
        count = np.zeros(columns.shape[1], dtype=np.int32)
        for step, n in enumerate(alive.tolist()):
            if not n:
                break
            codes = columns[step, :n]
            following = flat[state[:n] * width + codes]
            broken = following < 0
            count[:n] += broken | (state[:n] == 0)  # a phrase starts here
            state[:n] = np.where(broken, fresh[codes], following)
        return count


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of ``doc_id``, ``text`` and ``lang`` (constants above).

    Rows without text or language are ignored. Reruns draw the same sample.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    start = F.greatest(F.floor((F.length("text") - SAMPLE_TEXT_CHARS) / 2), F.lit(0)).cast("int") + 1
    excerpt = F.substring("text", start, F.lit(SAMPLE_TEXT_CHARS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (usable.select("doc_id", "lang", F.row_number().over(order).alias("place"), excerpt.alias("text"))
            .where(F.col("place") <= SAMPLE_TEXTS).orderBy("lang", "place").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({lang: "\n".join(texts) for lang, texts in samples.items()})


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text; other columns stay.

    Null texts and texts without a letter get ``und`` and 0. Ties go to the language whose
    code sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        parser = CrossParser(shared.value)
        return lambda texts: list(parser.score(texts.to_pylist()))

    return with_computed_columns(docs, [text], [T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType())], make)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~is_held_out("doc_id")))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
