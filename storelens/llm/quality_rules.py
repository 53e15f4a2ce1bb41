"""Quality rules for texts, run as a short-circuit cascade.

A text is out as soon as one rule rejects it, so the order of the rules decides the work, not the
result. The order is learned: every rule runs on a sample of the texts, which gives its cost and
the texts that it rejects. Then, again and again, the rule comes next that rejects most of what is
left per unit of cost.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import store, with_computed_columns
from storelens.sources.tables import read_table

SAMPLE_TEXTS = 4_000  # about so many texts, chosen by a hash of their id, show what the rules cost and reject
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # words in repeated windows
WINDOW = 3

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_UPPER, _LOWER = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[a-zà-öø-ÿ]")
_LETTER = re.compile(r"[^\W\d_]")


class TextStats:
    """What the rules ask about one text; each figure is computed when first asked for.

    Words are runs of characters other than ASCII white space. A null text is an empty one.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - (len(self.data) - len(self.data.translate(None, _SPACES)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip(_SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that repeat an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_ids(self) -> np.ndarray:
        """The words as numbers, in the order of their first use."""
        known: dict[bytes, int] = {}
        return np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64, self.n_words)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words found more than once."""
        ids = windows = self.word_ids
        if len(ids) <= WINDOW:
            return 0
        for shift in range(1, WINDOW):  # numbers for windows one word longer each time; none exceeds the text's length
            windows = np.unique(windows[:-1] * len(ids) + ids[shift:], return_inverse=True)[1]
        repeated = np.bincount(windows)[windows] > 1
        covered = np.zeros(len(ids), dtype=bool)
        for shift in range(WINDOW):
            covered[shift:shift + len(repeated)] |= repeated
        return int(covered.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextStats], bool]


def _mostly_upper_case(t: TextStats) -> bool:
    upper = len(_UPPER.findall(t.text))
    return upper > 10 and upper > len(_LOWER.findall(t.text))


def _few_words_with_letters(t: TextStats) -> bool:
    return 10 * sum(_LETTER.search(w) is not None for w in t.text.split()) < 6 * t.n_words


def _one_word_dominates(t: TextStats) -> bool:
    return 5 * int(np.bincount(t.word_ids).max(initial=0)) > 2 * t.n_words


# Rules on texts that have words. Their order here means nothing.
RULES = [
    Rule("words too short or too long", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("many symbols", lambda t: 5 * t.n_symbols > t.n_words),
    Rule("many repeated lines", lambda t: 10 * t.n_dup_lines > 3 * len(t.lines)),
    Rule("many exclamation or question marks", lambda t: 2 * (t.data.count(b"!") + t.data.count(b"?")) > t.n_words),
    Rule("mostly bullet points", lambda t: 10 * sum(x.lstrip(_SPACES)[:1] in b"-*" or x.lstrip(_SPACES).startswith("•".encode())
                                                    for x in t.lines) > 9 * len(t.lines)),
    Rule("lines cut off", lambda t: 10 * sum(x.endswith((b"...", "…".encode())) for x in t.lines) > 3 * len(t.lines)),
    Rule("mostly upper case", _mostly_upper_case),
    Rule("few words with letters", _few_words_with_letters),
    Rule("one word dominates", _one_word_dominates),
]


def passes_base(t: TextStats) -> bool:
    """Enough words, and not too many of them in repeated passages."""
    return t.n_words >= MIN_WORDS and 100 * t.n_repeat_words <= MAX_REPEATED_PERCENT * t.n_words


def try_rules(docs: DataFrame, rules: list[Rule]) -> tuple[dict[int, int], list[float]]:
    """What the rules do on a sample of ``doc_id``, ``text``.

    Returns how many texts each set of rules rejects (one bit per rule) and the mean seconds that
    each rule takes on a text. Only texts that pass the base rules count, as no others reach the
    cascade. Nothing but these figures leaves the executors.
    """
    every = max(1, docs.count() // SAMPLE_TEXTS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        seconds = np.zeros(len(rules))
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if not passes_base(TextStats(text)):
                    continue
                mask = 0
                for i, rule in enumerate(rules):
                    fresh = TextStats(text)
                    passes_base(fresh)  # its figures are known when the cascade starts
                    start = time.perf_counter()
                    mask |= rule.rejects(fresh) << i
                    seconds[i] += time.perf_counter() - start
                found[mask] = found.get(mask, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64()),
             pa.array([seconds.tolist() if i == 0 else None for i in range(len(found))], pa.list_(pa.float64()))],
            names=["mask", "n", "seconds"])

    rows = store(sample.mapInArrow(run, "mask long, n long, seconds array<double>"), "rule-trials")
    masks = {r["mask"]: r["n"] for r in rows.groupBy("mask").agg(F.sum("n").alias("n")).collect()}
    total = max(1, sum(masks.values()))
    costs = dict(rows.select(F.posexplode("seconds")).groupBy("pos").agg(F.sum("col")).collect())
    return masks, [costs.get(i, 0.0) / total for i in range(len(rules))]


def cascade_order(masks: dict[int, int], costs: list[float]) -> list[int]:
    """Places of the rules by rejection per cost, each judged on what the rules before it leave."""
    left, order = dict(masks), []
    while len(order) < len(costs):
        rejected = {i: sum(n for mask, n in left.items() if mask >> i & 1) for i in range(len(costs)) if i not in order}
        # rules that reject nothing more come last, the cheapest of them first
        best = max(rejected, key=lambda i: (rejected[i] / max(costs[i], 1e-12), -costs[i], -i))
        order.append(best)
        left = {mask: n for mask, n in left.items() if not mask >> best & 1}
    return order


def apply_cascade(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with the figures behind the base rules, ``base_failed``, ``kept`` and ``rejected_by``.

    ``rules`` run in the given order on the column ``text`` until one rejects; ``rejected_by``
    names it, and so may change with the order where several would. A text that fails the base
    rules, as a null or empty one does, is not kept and no further rule sees it. Every row stays;
    columns of the same names are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [*[T.StructField(c, T.LongType()) for c in counts], T.StructField("base_failed", T.BooleanType()),
              T.StructField("kept", T.BooleanType()), T.StructField("rejected_by", T.StringType())]

    def make():
        def compute(texts):
            found = []
            for text in texts:
                t = TextStats(text.as_py())
                base = passes_base(t)
                by = next((r.name for r in rules if r.rejects(t)), None) if base else None
                found.append((*[getattr(t, c) for c in counts], not base, base and by is None, by))
            return [list(column) for column in zip(*found)] if found else [[] for _ in fields]
        return compute

    return with_computed_columns(docs, ["text"], fields, make)


def judge_texts(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Judge every row of ``doc_id``, ``text`` by a cascade whose order is learned from a sample of them."""
    rules = RULES if rules is None else rules
    order = cascade_order(*try_rules(docs.select("doc_id", "text"), rules))
    return apply_cascade(docs, [rules[i] for i in order])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep."""
    return judge_texts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text", "rejected_by")
