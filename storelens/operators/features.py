"""TF-IDF vocabulary and weights over a long document-term table.

A document-term table has one row per (document, term) with its count ``tf``.
The vocabulary holds at most ``max_features`` terms, so it is small by
construction and is broadcast to the document side.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_FEATURES = 5000


def doc_terms(docs: DataFrame, doc: str, counts: str, keep: list[str] = ()) -> DataFrame:
    """Long table ``doc, *keep, term, tf`` from an ``array<struct<term, tf>>`` column.

    ``inline_outer`` plus a null filter, rather than ``inline``: for ``inline``
    Spark infers a ``size(counts) > 0`` filter and pushes it below the
    projections, which re-evaluates the whole text pipeline inside that filter.
    """
    return docs.select(doc, *keep, F.inline_outer(counts)).filter(F.col("term").isNotNull())


def fit_vocabulary(terms: DataFrame, n_docs: Column, max_features: int = MAX_FEATURES) -> DataFrame:
    """Top terms by total count (ties by term) with document frequency and idf.

    idf = ln((1 + n) / (1 + df)) + 1, with n the number of documents, those
    without terms included.
    """
    totals = terms.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    indexed = top.withColumn("index", (F.row_number().over(
        Window.orderBy(F.desc("total"), F.asc("term"))) - 1).cast("int"))
    return indexed.select("term", "index", F.col("total").cast("bigint"), F.col("df").cast("bigint"),
                          (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tfidf_weights(terms: DataFrame, vocabulary: DataFrame, doc: str, keep: list[str] = ()) -> DataFrame:
    """L2-normalised tf x idf per document over the vocabulary; other terms ignored."""
    joined = terms.join(F.broadcast(vocabulary.select("term", "idf")), "term")
    w = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(w * w).over(Window.partitionBy(doc)))
    return joined.select(doc, *keep, "term", (w / norm).alias("weight"))


def vocabulary_lists(vocabulary: DataFrame) -> tuple[list[str], list[float]]:
    """Terms and idf values in index order (at most ``max_features`` rows)."""
    rows = vocabulary.orderBy("index").select("term", "idf").collect()
    return [r[0] for r in rows], [float(r[1]) for r in rows]


def tfidf_vectors(docs: DataFrame, terms_col: str, vocabulary: DataFrame, output: str = "features") -> DataFrame:
    """Sparse L2-normalised TF-IDF vectors with MLlib transformers (index = vocabulary index)."""
    vocab, idf = vocabulary_lists(vocabulary)
    if not vocab:  # no document has a term: one that never occurs keeps the vectors' form
        vocab, idf = [""], [1.0]
    tf = CountVectorizerModel.from_vocabulary(vocab, inputCol=terms_col, outputCol="_tf").transform(docs)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf").transform(tf)
    return Normalizer(p=2.0, inputCol="_tfidf", outputCol=output).transform(scaled).drop("_tf", "_tfidf")
