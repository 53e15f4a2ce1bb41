"""Turns the documents table into token ids for training, stage by stage.

Toxic texts and texts without language go, one document of each group of near copies stays, the
sources are mixed to their target weights, and what remains is tokenised. Every stage is written
as Parquet in the shared work folder and read again by the next, so a lost executor costs no more
than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import store
from storelens.llm.byte_bpe import encode_texts, read_rank_file
from storelens.llm.language_id import UNDETERMINED, is_held_out, learn_languages, predict_languages
from storelens.llm.mixing import mix_sources
from storelens.llm.similar_documents import similar_groups
from storelens.llm.toxicity import learn_toxicity, score_toxicity
from storelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, learned from the labels table, does not call toxic."""
    chain = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, chain).where(~F.col("toxic")).select(docs.columns)


def drop_languageless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language: those that are null or hold no letter go.

    Without labelled texts no language is known, but texts with letters still stay.
    """
    model = learn_languages(docs.where(~is_held_out("doc_id")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def _without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document. Only the rows of repeated ids are grouped, so that other texts need no shuffle."""
    repeated = store(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
                     .select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    single = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return store(docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single), "single-documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once if its row is repeated."""
    docs = _without_repeats(docs)
    copies = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row as often as the mix takes it: not at all, once or twice.

    The mix decides on each row of a repeated document; one row then stands for all of them.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").alias("copies")).where("copies > 0")
    repeated = _without_repeats(docs).join(taken, "doc_id").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids (unsigned 32-bit) of every document."""
    ids = encode_texts(docs.select("doc_id", "source", "text"), read_rank_file())
    return ids.select("doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_languageless),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
