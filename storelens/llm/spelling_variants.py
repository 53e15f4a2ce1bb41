"""Groups of words that differ by one character, each led to its most frequent spelling.

Near words are found with a variable-length gram index:

1. A gram starts at every place of a word and grows as long as it is frequent. The frequent grams
   form a dictionary of bounded size, pruned by their count over all words.
2. One edit changes only the grams that contain its place. The largest number of grams over one
   place is the word's bound: all others survive in every near word.
3. Of each word, as many of its rarest grams as the bound, and one more, enter the lists. Two near
   words share at least one of these, at the same distance from the start or from the end.
4. Pairs that meet in a list are verified by their edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import store
from storelens.sources.tables import read_table

MIN_LENGTH = 6  # characters of a word
MIN_COUNT = 5  # occurrences over all texts
LEADS = 5  # a spelling leads another if it is so many times as frequent
SHORTEST_GRAM, LONGEST_GRAM = 2, 5  # the longest is below MIN_LENGTH, so one edit never changes all grams
DICTIONARY_SHARE = 100_000  # a gram is frequent above this part of all gram places, which bounds the dictionary
FREQUENT = 20  # and above this count
_HELD_WORDS = 400_000  # distinct words that a task counts before it sends them on
_END = "$"

_RUN = re.compile(rb"[a-z\xc0-\xff]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TYPO = 199  # one of so many words of a text is read with a character missing


def _text_words(doc_id: int | None, text: str | None) -> Iterator[tuple[bytes, int]]:
    """Words of a text in Latin-1 with their counts; a few lose a character, chosen by a checksum."""
    start = None if doc_id is None else zlib.crc32(f"{doc_id}:".encode())
    # characters outside Latin-1 belong to no word, so it doesn't matter what they become
    for word, n in Counter(_RUN.findall((text or "").encode("latin-1", "replace").translate(_LOWER))).items():
        if start is not None:
            check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
            if check % _TYPO == 0:
                place = check % len(word)
                word = word[:place] + word[place + 1:]
        yield word, n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[bytes] = Counter()

    def send() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()),
                                           pa.array(list(held.values()), pa.int64())], names=["word", "n"])
        held.clear()
        return rows

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for word, n in _text_words(doc_id, text.as_py()):
                if len(word) >= MIN_LENGTH:
                    held[word] += n
            if len(held) >= _HELD_WORDS:
                yield send()
    yield send()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every word of ``doc_id``, ``text`` that is long and frequent enough.

    Words are runs of Latin letters up to U+00FF, with A-Z lower-cased. Null texts have none.
    """
    return (docs.select("doc_id", "text").mapInArrow(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def _frequent_grams(words: DataFrame) -> dict[str, int]:
    """Count of every gram that is frequent over all places of all words, for each length below the longest.

    At most ``DICTIONARY_SHARE`` grams of a length can be frequent, however many words there are.
    """
    marked = F.concat("word", F.lit(_END))
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    found: dict[str, int] = {}
    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        grams = words.select(F.explode(F.transform(
            F.sequence(F.lit(1), F.length("word") + 2 - size), lambda p: F.substring(marked, p, F.lit(size)))).alias("gram")) \
            .where(F.length("gram") == size)
        rows = grams.groupBy("gram").count().where(F.col("count") > max(FREQUENT, places // DICTIONARY_SHARE)).toArrow()
        found.update(zip(rows["gram"].to_pylist(), rows["count"].to_pylist()))
    return found


def variable_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at every place of a word: the shortest that is not frequent, within the allowed lengths.

    The word's end counts as a character, so that the last gram starts at its last letter.
    """
    marked, grams = word + _END, []
    for start in range(len(word)):
        end = start + SHORTEST_GRAM
        while end < len(marked) and end - start < LONGEST_GRAM and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
    return grams


def affected_grams(grams: list[str]) -> int:
    """How many grams, at most, contain the same place of the word."""
    change = np.zeros(len(grams) + LONGEST_GRAM + 1, dtype=np.int64)
    starts = np.arange(len(grams))
    change[:len(grams)] += 1
    np.subtract.at(change, starts + np.array([len(g) for g in grams]), 1)
    return int(np.cumsum(change).max())


def _list_entries(frequent: dict[str, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``word``, ``n``, ``gram``, ``place`` and ``size`` (the word's length) of the grams that enter the lists."""
    for batch in batches:
        rows = []
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            grams = variable_grams(word, frequent)
            rarest = sorted(range(len(grams)), key=lambda p: (frequent.get(grams[p], 0), grams[p], p))
            rows += [(word, n, grams[p], p, len(word)) for p in rarest[:affected_grams(grams) + 1]]
        columns = zip(*rows) if rows else [()] * 5
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["word", "n", "gram", "place", "size"])


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``n_a``, ``b``, ``n_b``: all pairs of words one inserted, deleted or replaced character apart, once each.

    ``words`` holds distinct words of at least ``MIN_LENGTH`` characters with their counts ``n``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(_frequent_grams(words))
    entries = store(words.select("word", "n").mapInArrow(
        lambda batches: _list_entries(frequent.value, batches), "word string, n long, gram string, place long, size long"),
        "gram-lists")
    # a surviving gram keeps its distance from the start or, behind the edit, from the end
    asked = entries.selectExpr(
        "word as a", "n as n_a", "gram",
        "inline(array(struct(place, size as size), struct(place, size + 1 as size), struct(place + 1 as place, size + 1 as size)))")
    held = entries.withColumnsRenamed({"word": "b", "n": "n_b"})
    met = asked.join(held, ["gram", "place", "size"]).where(
        (F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps taken."""
    roots = store(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = store(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                      "spelling-roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per word its ``form``, the near word that leads it, and ``root``, where following forms ends.

    A word's form is its most frequent near word (ties: the first in code-point order), if that is
    ``LEADS`` times as frequent, else null; ``form_n`` is its count. ``n_near`` counts all near words.
    A word without form is its own root. No word gives no row.
    """
    words = store(words.select("word", "n"), "spelling-words")
    pairs = store(near_words(words), "near-words")
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("m")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("m")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("m"), "other")).alias("best"))
    leads = -F.col("best.col1") >= LEADS * F.col("n")
    found = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(leads, F.col("best.other")).alias("form"),
        F.when(leads, -F.col("best.col1")).alias("form_n")), "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_counts(read_table(spark, folder, "documents")))
