"""Jobs over the corpus tables; each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import archives, byte_network, decontamination, lm_scoring, mixing, page_text, sentence_spans, shingle_join, toxicity
from alphaloom.session import shared_dir

#: Texts that score this much or more count as toxic.
TOXIC_SCORE = 0.3
#: Texts that score this much or more count as good.
GOOD_SCORE = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for measuring, never for learning."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """The lexicon learned from the labels that are not held out."""
    return toxicity.learn_lexicon(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree by 80 % or more."""
    return shingle_join.near_duplicate_components(table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix with weights 1, 2, 3 by source takes each document."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, edited ones included."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages cut out that stand in an earlier place of the corpus."""
    return sentence_spans.remove_repeated_spans(table(spark, data_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages into archive packages in the shared folder, and list what they hold."""
    folder = f"{shared_dir(spark)}/web-archives/{uuid.uuid4().hex}"
    return archives.read_archives(archives.write_archives(table(spark, data_dir, "pages"), folder))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learned from three quarters of the labels."""
    score = toxicity.toxicity_column(F.col("text"), toxicity_lexicon(spark, data_dir))
    scored = table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much more every document reads like those labelled as good than like the whole corpus."""
    good = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return lm_scoring.cross_entropy_difference(table(spark, data_dir, "documents"), good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by a network over its bytes, trained on two thirds of the labels."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    net = byte_network.fit(docs, table(spark, data_dir, "labels").where(~apart))
    scored = docs.select("doc_id", apart.alias("held_out"), byte_network.quality_column(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
