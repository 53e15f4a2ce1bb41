"""Classification metrics from a prediction table ``actual, predicted``.

Everything derives from the small confusion table ``groupBy(actual,
predicted).count()``; precision, recall and F1 are 0 when their denominator is
0, and macro averages run over labels seen in actual or predicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label(preds: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    conf = preds.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    sides = conf.select(F.explode(F.array(
        F.struct(F.col(actual).alias("label"), F.col("n").alias("act"), F.lit(0).cast("bigint").alias("pred"),
                 F.when(F.col(actual) == F.col(predicted), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col(predicted).alias("label"), F.lit(0).cast("bigint").alias("act"), F.col("n").alias("pred"),
                 F.lit(0).cast("bigint").alias("tp")))).alias("s")).select("s.*")
    sums = sides.groupBy("label").agg(F.sum("act").alias("support"), F.sum("pred").alias("pred"),
                                      F.sum("tp").alias("tp"))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0)).cast("double")
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double")
    scored = sums.select("label", p.alias("precision"), r.alias("recall"), "support", "tp")
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return scored.select("label", "precision", "recall", f1.alias("f1"),
                         F.col("support").cast("bigint").alias("support"), F.col("tp").cast("bigint").alias("tp"))


def classification_report(preds: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-label precision, recall, F1 and support, then macro and weighted averages."""
    labels = per_label(preds, actual, predicted)
    total = F.sum("support")
    avgs = labels.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.cast("bigint").alias("n"))
    summary = avgs.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.coalesce("wp", F.lit(0.0)).alias("precision"),
                 F.coalesce("wr", F.lit(0.0)).alias("recall"), F.coalesce("wf", F.lit(0.0)).alias("f1"),
                 F.col("n").alias("support")))))
    return labels.drop("tp").unionByName(summary)


def accuracy(preds: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows, correct rows and their share."""
    return preds.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col(actual) == F.col(predicted)).alias("correct")).select(
        "rows", "correct", F.try_divide(F.col("correct"), F.col("rows")).cast("double").alias("accuracy"))


def confusion_matrix(preds: DataFrame, labels: list[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Zero-filled label x label counts over the given (sorted) labels."""
    counts = preds.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    spark = preds.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("actual", "predicted"))


def model_summary(preds: DataFrame, model: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: model name, accuracy and macro precision, recall and F1."""
    labels = per_label(preds, actual, predicted)
    macro = labels.agg(F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
                       F.avg("f1").alias("macro_f1"), F.sum("tp").alias("_tp"), F.sum("support").alias("_n"))
    return macro.select(F.lit(model).alias("model"),
                        F.coalesce(F.try_divide(F.col("_tp"), F.col("_n")), F.lit(0.0)).cast("double").alias("accuracy"),
                        F.coalesce("macro_precision", F.lit(0.0)).alias("macro_precision"),
                        F.coalesce("macro_recall", F.lit(0.0)).alias("macro_recall"),
                        F.coalesce("macro_f1", F.lit(0.0)).alias("macro_f1"))
