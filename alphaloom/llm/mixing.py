"""Mixing document sources to target weights by systematic sampling.

A source's target decides how many copies each of its documents is expected to give.  The
expected copies are summed along the source, one random offset is added, and a document is
taken once for every whole number that the running sum crosses in it.  Along the source,
documents lie by size, so long and short ones are taken evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.words import WORD_PATTERN
from alphaloom.session import cut_lineage

#: Parts into which documents of about one size in one source are dealt, so that none is large.
PARTS = 16


def word_count(text: Column) -> Column:
    """Number of words of a text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """Target size of each source: columns ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last, take the
    weights in turn and share the total size by them.  A target stops at ``most`` times its
    source's size; the excess is shared again by weight until none is above.  Works on one
    row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight.  The share of what is left per
    # weight rises as long as each next source stays below it, and falls from there on.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    share = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    level = F.max("share").over(everyone)
    return sources.withColumn("share", share).withColumn("level", level).select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), most: float = 3.0, seed: int = 17) -> DataFrame:
    """Copies of each document in a mix that gives every source its target size.

    ``docs`` has ``doc_id``, ``text`` and ``source``; further columns are ignored.  Returns one
    row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words times copies).  No document is taken more than ``most``
    (rounded up) times.  A null source is a source of its own; null and empty texts have size 0
    and add nothing.  The same documents and seed give the same mix.
    """
    slim = cut_lineage(docs.sparkSession, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(slim, weights, most)
    digits = F.length(F.bin("size"))
    leading = F.substring(F.bin("size"), 1, 6)
    about = digits * 64 + F.conv(leading, 2, 10).cast("int")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    placed = slim.withColumn("about", about).withColumn("draw", draw).withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int"))
    cells = placed.groupBy("source", "about", "part").agg(F.count("*").alias("n"))
    along = Window.partitionBy("source").orderBy("about", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "about", "part", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("start"))
    starts = starts.join(targets, starts.source.eqNullSafe(targets.source)).select(*[starts[c] for c in starts.columns], "source_size", "target").toDF("s", "a", "p", "start", "source_size", "target")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("source", "about", "part").orderBy("size", "draw", "doc_id")))
    met = ranked.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("about") == F.col("a")) & (F.col("part") == F.col("p")))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("start") + F.col("rank")
    copies = F.floor(each * place + offset) - F.floor(each * (place - 1) + offset)
    return met.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")).withColumn("taken", F.col("copies") * F.col("size"))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it, numbered in ``copy``.

    Rows that share a ``doc_id`` are taken equally often; rows without one are not taken.
    """
    copies = mix.where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").cast("int").alias("taken_copies"))
    met = docs.join(copies, docs["doc_id"] == copies["taken_id"])
    return met.select(*[docs[c] for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), "taken_copies")).alias("copy"))
