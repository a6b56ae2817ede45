"""From raw documents to a training mix, in five stages.

Toxic documents go, one document of each near-duplicate group stays, repeated passages are cut,
documents with benchmark passages go, and the sources are mixed to their target weights.
Every stage works on what the stage before it kept, written to and read from the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import decontamination, jobs, mixing, sentence_spans, shingle_join, toxicity
from alphaloom.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    lexicon = jobs.toxicity_lexicon(spark, sf_dir)
    return docs.where(toxicity.toxicity_column(F.col("text"), lexicon) < jobs.TOXIC_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate group.

    Documents without an id cannot be told apart and stay.
    """
    groups = shingle_join.near_duplicate_components(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents that lose all their text go."""
    cut = sentence_spans.remove_repeated_spans(docs).where("cut_spans = 0 or text <> ''")
    return cut.withColumn("n_chars", F.when(F.col("cut_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which no benchmark item stands."""
    return decontamination.without_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for.

    Documents without an id are told apart by their text and source.
    """
    told = docs.withColumn("own_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text", "source")))
    return mixing.take_copies(told, mixing.mix_sources(told)).withColumn("doc_id", F.col("own_id")).drop("own_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the training mix."""
    folder = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
