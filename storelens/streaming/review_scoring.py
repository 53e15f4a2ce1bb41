"""Scoring arriving product reviews with the Naive Bayes sentiment model.

The model (vocabulary with idf, per-class term log-probabilities and priors) is
fitted in batch on the labelled review lines and materialised once; it is
bounded by the vocabulary size. Each micro-batch of posts is cleaned, weighted
and scored with the same batch operators, then written as that batch's
partition of the output, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.operators import features, naive_bayes
from storelens.plans.sentiment import Corpus, WordLists, prepare
from storelens.sources.batch_table import BatchTable
from storelens.sources.tables import spread
from storelens.sources.workspace import reliable_checkpoint


COUNTS = "product_ref string, positive bigint, negative bigint"


@dataclass
class SentimentScorer:
    words: WordLists
    vocabulary: DataFrame
    model: naive_bayes.CompiledModel

    @classmethod
    def fit(cls, spark: SparkSession, folder: str) -> "SentimentScorer":
        corpus = Corpus(spark, folder, texts=False)
        vocabulary = reliable_checkpoint(corpus.vocabulary.select("term", "idf"))
        return cls(corpus.words, vocabulary, naive_bayes.compile_model(corpus.nb_model, "sentiment"))

    def score(self, posts: DataFrame, doc: str, text_col: str = "review_text") -> DataFrame:
        """``doc, predicted`` for every post with text; ``doc`` must identify a row."""
        docs = posts.filter(F.col(text_col).isNotNull()).select(doc, F.col(text_col).alias("text"))
        prepared = prepare(docs, self.words, doc=doc, keep=())
        terms = features.doc_terms(prepared, doc, "counts")
        weights = features.tfidf_weights(terms, self.vocabulary, doc)
        return naive_bayes.predict(weights, prepared.select(doc), self.model, doc, "sentiment")


def score_rows(scorer: SentimentScorer, batch: DataFrame, key: str) -> DataFrame:
    """``key`` and ``predicted`` of every post with text; repeated posts count each time."""
    rows = spread(batch.select("*", F.monotonically_increasing_id().alias("_row")), "_row")
    return scorer.score(rows, "_row").join(rows.select("_row", key), "_row").select(key, "predicted")


def score_batch(scorer: SentimentScorer, batch: DataFrame, batch_id: int, output_dir: str) -> None:
    score_rows(scorer, batch, "post_id").write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")


def sentiment_counts(scored: DataFrame, key: str) -> DataFrame:
    """Positive and negative predictions per key."""
    return scored.groupBy(key).agg(F.count_if(F.col("predicted") == "positive").alias("positive"),
                                   F.count_if(F.col("predicted") == "negative").alias("negative"))


def run_sentiment_count_stream(spark: SparkSession, scorer: SentimentScorer, landing_dir: str, schema: StructType,
                               table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Score every landed post; return the positive and negative predictions per product so far.

    Each micro-batch adds its counts to the table below ``table_dir``, which is current whenever a
    batch ends. Late and repeated posts count like any other. A batch replayed after a stop
    takes the place of its first attempt, so none is dropped or counted twice.
    """
    table = BatchTable(spark, table_dir, ["product_ref"])
    posts = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    (posts.where("review_text is not null").writeStream
     .foreachBatch(lambda batch, i: table.add_batch(
         sentiment_counts(score_rows(scorer, batch, "product_ref"), "product_ref"), i))
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    counts = table.read()
    return spark.createDataFrame([], COUNTS) if counts is None else counts


def run_scoring_stream(spark: SparkSession, scorer: SentimentScorer, landing_dir: str, schema: StructType,
                       output_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1) -> DataFrame:
    """Score every landed post; return ``post_id, predicted`` for all scored posts."""
    posts = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
             .filter(F.col("review_text").isNotNull()))
    writer = (posts.writeStream.foreachBatch(lambda b, i: score_batch(scorer, b, i, output_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(output_dir).select("post_id", "predicted")
