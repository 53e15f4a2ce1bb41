"""L2-regularised logistic regression on MLlib, for two labels or, as one softmax model, for more.

The objective 0.5 * ||beta||^2 + C * sum(log-loss), with a free, unpenalised
intercept, has the same minimiser as MLlib's mean log-loss plus
(regParam / 2) * ||beta||^2 with regParam = 1 / (C * n) and no standardisation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COEFFICIENTS = "term string, coefficient double"


def fit(features: DataFrame, label: str, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-8,
        features_col: str = "features", classes: int = 2):
    """Fit a model; ``label`` holds whole numbers from 0.0 to ``classes`` - 1."""
    n = features.count()
    lr = LogisticRegression(featuresCol=features_col, labelCol=label, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol,
                            family="multinomial" if classes > 2 else "binomial")
    return lr.fit(features)


def coefficients(spark, model, terms: list[str]) -> DataFrame:
    """One row per term with its coefficient, plus the intercept with a null term (two labels)."""
    coef = model.coefficients.toArray().tolist()
    rows = [(t, float(v)) for t, v in zip(terms, coef)] + [(None, float(model.intercept))]
    return spark.createDataFrame(rows, COEFFICIENTS)


def no_coefficients(spark) -> DataFrame:
    """What ``coefficients`` gives without any text to learn from."""
    return spark.createDataFrame([], COEFFICIENTS)


def label_coefficients(spark, model, terms: list[str], labels: list[str]) -> DataFrame:
    """One row per label and term of a softmax model, plus each label's intercept with a null term."""
    rows = [(label, t, float(v)) for label, row, own in zip(labels, model.coefficientMatrix.toArray(), model.interceptVector)
            for t, v in [*zip(terms, row), (None, own)]]
    return spark.createDataFrame(rows, f"label string, {COEFFICIENTS}")


def gradient_max(features: DataFrame, label: str, model, c: float = 1.0, features_col: str = "features") -> float:
    """Largest absolute gradient component of 0.5*||beta||^2 + C*sum(log-loss).

    Residuals p - y come from the model's probabilities, one per label of a softmax model;
    per-feature sums are a grouped aggregate over the exploded feature values.
    """
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features.select(features_col, label))
    beta = model.coefficientMatrix.toArray()
    known = range(model.numClasses) if len(beta) > 1 else [1]  # a model of two labels describes the second
    resid = scored.select(vector_to_array(features_col).alias("x"), F.posexplode(F.array(*[
        vector_to_array("probability")[k] - (F.col(label) == k).cast("double") for k in known])).alias("k", "r"))
    grads = [c * r["g"] for r in resid.groupBy("k").agg(F.sum("r").alias("g")).collect()]
    sums = (resid.select("k", "r", F.posexplode("x").alias("i", "xi")).filter(F.col("xi") != 0)
            .groupBy("k", "i").agg(F.sum(F.col("xi") * F.col("r")).alias("g")).collect())
    slopes = beta.copy()
    for r in sums:
        slopes[r["k"], r["i"]] += c * r["g"]
    return max(abs(g) for g in [*grads, *slopes.ravel().tolist()])
