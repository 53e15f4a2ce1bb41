"""Toxicity categories predicted by a classifier chain.

One linear model per category. Each later model also sees the probabilities of the earlier
categories; while fitting, these come from models that did not see the row (out of fold), as
they will for new texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import store, with_computed_columns
from storelens.sources.tables import read_table

KINDS = ("kind_1", "kind_2")  # finer categories, drawn from the labelled texts, as labels know only toxic or not
TYPICAL = 4  # a word is typical of toxic texts if they hold it so many times as often as others
SAMPLE_PER_LABEL = 4_000  # labelled texts of each kind used for learning, in hash order of their id
MAX_TERMS = 1_000  # words with the strongest association with toxicity
MIN_TEXTS = 5  # texts of the sample that must hold such a word
FOLDS = 4
THRESHOLD = 0.5

words_of = re.compile(r"[^\W\d_]+").findall


@dataclass
class ClassifierChain:
    """Linear models over the presence of words; ``links`` has (category, bias, weights, earlier) in order."""

    terms: dict[str, int]
    links: list[tuple[str, float, np.ndarray, np.ndarray]]

    def probabilities(self, text: str | None) -> list[float]:
        """Probability of each category for a whole text, last the overall one."""
        present = [self.terms[w] for w in self.terms.keys() & set(words_of((text or "").lower()))]
        earlier: list[float] = []
        for _, bias, weights, chain in self.links:
            logit = bias + weights[present].sum() + float(np.dot(chain, earlier))
            earlier.append(float(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
        return earlier


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, seen: np.ndarray, penalty: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights, then bias, of L2-penalised logistic regressions, by accelerated gradient descent.

    Fits one model per column of ``seen``, which holds 1 for the rows that the model learns from
    and 0 for others. All models share each pass over ``x``.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    ridge = np.full((x.shape[1], 1), penalty, x.dtype)
    ridge[-1] = 0.0
    vector = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # largest eigenvalue: bounds the step, also for any part of the rows
        vector = x.T @ (x @ vector)
        size = np.linalg.norm(vector)
        vector /= max(size, 1e-12)
    rate = x.dtype.type(1 / (0.25 * 1.05 * size + penalty))
    y, seen = y[:, None].astype(x.dtype), seen.astype(x.dtype)
    w = ahead = np.zeros((x.shape[1], seen.shape[1]), x.dtype)
    for step in range(steps):
        new = ahead - rate * (x.T @ (seen * (_sigmoid(x @ ahead) - y)) + ridge * ahead)
        ahead, w = new + x.dtype.type(step / (step + 3)) * (new - w), new
    return w


def fit_chain(terms: list[str], present: list[list[int]], labels: dict[str, np.ndarray]) -> ClassifierChain:
    """Fit one model per category, in the order of ``labels``.

    ``present`` lists the terms (by position) that each row's text holds.
    """
    x = np.zeros((len(present), len(terms)), dtype=np.float32)  # halves the time of a fit
    for row, found in enumerate(present):
        x[row, found] = 1.0
    fold = np.arange(len(x)) % FOLDS
    seen = np.column_stack([np.ones(len(x)), *(fold != k for k in range(FOLDS))])
    earlier = np.empty((len(x), 0), dtype=x.dtype)
    links = []
    for category, y in labels.items():
        features = np.hstack([x, earlier])
        fitted = _fit_logistic(features, y, seen)
        weights = fitted[:, 0]
        links.append((category, float(weights[-1]), weights[:len(terms)], weights[len(terms):-1]))
        unseen = _sigmoid(features @ fitted[:-1, 1:] + fitted[-1, 1:])[np.arange(len(x)), fold]
        earlier = np.hstack([earlier, unseen[:, None].astype(x.dtype)])
    return ClassifierChain({t: i for i, t in enumerate(terms)}, links)


def _toxic_kinds(texts: list[set[str]], typical: list[str]) -> list[list[bool]]:
    """Which texts are of each kind: those that hold its word.

    A kind's word is the typical one that most of the texts without an earlier kind's word hold.
    """
    kinds: list[list[bool]] = []
    left = texts
    for _ in KINDS:
        word = max(typical, key=lambda w: sum(w in t for t in left), default=None)
        kinds.append([word in t for t in texts])
        left = [t for t in left if word not in t]
    return kinds


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Learn from a bounded sample of ``docs`` (``doc_id``, ``text``) labelled ``toxic`` 1 or 0.

    Rows without text or label are ignored. With no labelled toxic text, nothing is toxic.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LABEL).drop("place"))
    # the sample is bounded, so that no other text needs to be shuffled
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def make():
        return lambda found: [[sorted(set(words_of(t.lower()))) for t in found.to_pylist()]]

    held = store(with_computed_columns(texts, ["text"], [T.StructField("words", T.ArrayType(T.StringType()))], make)
                 .select("doc_id", "toxic", "words"), "labelled-words")
    size = held.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in size if r["toxic"] == k) for k in (1, 0))
    ratio = (F.col("t") + 0.5) / (F.col("c") * (max(toxic, 1) / max(clean, 1)) + 0.5)
    ranked = (held.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where(F.col("t") + F.col("c") >= MIN_TEXTS)
              .orderBy(F.desc(F.greatest("t", "c") * F.abs(F.log(ratio))), "word").limit(MAX_TERMS))
    found = ranked.select("word", (ratio > TYPICAL).alias("typical")).collect()
    terms = [r["word"] for r in found]
    known = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    rows = held.select("doc_id", "toxic", F.array_intersect("words", known).alias("words")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    if not toxic:
        return ClassifierChain({}, [(c, -30.0, np.zeros(0), np.zeros(i)) for i, c in enumerate([*KINDS, "toxic"])])
    at = {t: i for i, t in enumerate(terms)}
    kinds = _toxic_kinds([set(r["words"]) if r["toxic"] else set() for r in rows], [r["word"] for r in found if r["typical"]])
    targets = {c: np.array(k, dtype=float) for c, k in zip(KINDS, kinds)}
    targets["toxic"] = np.array([float(r["toxic"]) for r in rows])
    return fit_chain(terms, [[at[w] for w in r["words"]] for r in rows], targets)


def score_toxicity(docs: DataFrame, chain: ClassifierChain, text: str = "text") -> DataFrame:
    """Add ``toxic`` (boolean), ``toxicity`` and one probability per finer category; other columns stay.

    Whole texts are read; a null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    finer = [c for c, *_ in chain.links[:-1]]

    def make():
        model = shared.value

        def compute(texts):
            found = [model.probabilities(t) for t in texts.to_pylist()]
            return [[p[-1] >= THRESHOLD for p in found], [p[-1] for p in found],
                    *[[p[i] for p in found] for i in range(len(finer))]]
        return compute

    fields = [T.StructField("toxic", T.BooleanType()), T.StructField("toxicity", T.DoubleType()),
              *[T.StructField(c, T.DoubleType()) for c in finer]]
    return with_computed_columns(docs, [text], fields, make)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, learn_toxicity(docs, read_table(spark, folder, "labels"))).drop("text")
