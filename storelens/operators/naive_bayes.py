"""Multinomial Naive Bayes over TF-IDF weights, as grouped sums.

For class c and term t: s(c, t) = sum of weights over c's documents;
log_prob = ln((s(c, t) + alpha) / (sum_t s(c, t) + alpha * V)); log_prior =
ln(documents of c / documents), unsmoothed. The model has classes x V rows,
bounded by the vocabulary size, and is broadcast for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.text import bounded_values
from storelens.sources.workspace import reliable_checkpoint

MAX_CLASSES = 1000


def fit(weights: DataFrame, docs: DataFrame, vocabulary: DataFrame, label: str = "label",
        alpha: float = 1.0) -> DataFrame:
    """Model table ``label, term, log_prob, log_prior``.

    ``weights`` is ``doc, label, term, weight``; ``docs`` holds every training
    document's label, including documents without terms.
    """
    classes = sorted(r[0] for r in bounded_values(docs.select(label).distinct(), [label], MAX_CLASSES))
    if not classes:  # no document to learn from
        return docs.sparkSession.createDataFrame([], f"{label} string, term string, log_prob double, log_prior double")
    v = vocabulary.count()
    priors = docs.groupBy(label).agg(F.count(F.lit(1)).alias("_docs"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    sums = weights.groupBy(label, "term").agg(F.sum("weight").alias("_s"))
    totals = weights.groupBy(label).agg(F.sum("weight").alias("_total"))
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(c) for c in classes])).alias(label))
    model = (grid.join(sums, [label, "term"], "left")
             .join(totals, label, "left").join(priors, label, "left"))
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    total = F.coalesce(F.col("_total"), F.lit(0.0))
    return model.select(label, "term",
                        F.log((s + F.lit(alpha)) / (total + F.lit(alpha * v))).alias("log_prob"),
                        F.log(F.col("_docs") / n_docs).alias("log_prior"))


@dataclass
class CompiledModel:
    """A fitted model ready for scoring: priors per class and log-probabilities by term."""
    classes: list[str]
    priors: dict[str, float]
    by_term: DataFrame  # term, _lp0, _lp1, ... in class order


def compile_model(model: DataFrame, label: str = "label") -> CompiledModel:
    """Pivot the model to one row per term (at most the vocabulary size) and materialise it."""
    priors = {r[0]: r[1] for r in bounded_values(model.select(label, "log_prior").distinct(),
                                                  [label, "log_prior"], MAX_CLASSES)}
    classes = sorted(priors)
    if not classes:
        return CompiledModel([], {}, model.select("term"))
    wide = model.groupBy("term").agg(*[F.first(F.when(F.col(label) == c, F.col("log_prob")), ignorenulls=True)
                                       .alias(f"_lp{i}") for i, c in enumerate(classes)])
    return CompiledModel(classes, priors, reliable_checkpoint(wide))


def predict(weights: DataFrame, docs: DataFrame, model, doc: str, label: str = "label",
            output: str = "predicted") -> DataFrame:
    """Highest-scoring class per document (alphabetically first on ties).

    score = log_prior + sum(weight x log_prob) over the document's terms; a
    document without vocabulary terms scores on its priors alone. Without any class the
    prediction is null. ``docs`` lists
    the documents to score with any columns to keep. ``model`` is a model table
    or a ``CompiledModel``.
    """
    compiled = model if isinstance(model, CompiledModel) else compile_model(model, label)
    classes, priors = compiled.classes, compiled.priors
    if not classes:
        return docs.withColumn(output, F.lit(None).cast("string"))
    scored = (weights.join(F.broadcast(compiled.by_term), "term")
              .groupBy(doc).agg(*[F.sum(F.col("weight") * F.col(f"_lp{i}")).alias(f"_s{i}")
                                  for i in range(len(classes))]))
    joined = docs.join(scored, doc, "left")
    best = F.least(*[F.struct((-(F.lit(priors[c]) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0)))).alias("neg"),
                              F.lit(c).alias("c")) for i, c in enumerate(classes)]) if len(classes) > 1 else \
        F.struct(F.lit(0.0).alias("neg"), F.lit(classes[0]).alias("c"))
    return joined.select(*docs.columns, best["c"].alias(output))
