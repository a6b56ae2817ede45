"""Near-duplicate documents: an n-gram Jaccard join by signature trees.

Every document becomes the set of its distinct word shingles.  Documents with equal sets
form one class and are compared once.  Classes meet in trees keyed by the smallest shingle
hashes; a dual traversal over token bitmaps of those hashes drops node pairs that cannot
overlap enough.  What is left forms small families, and a second tree over the complete sets
decides every remaining pair exactly.  Large keys and families are split into blocks that
meet pairwise, and only a forest of links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.components import connected_components
from alphaloom.llm.signature_tree import bitmaps, groups_in_order, linked_forest
from alphaloom.llm.words import mix, shingle_hashes, text_slices, text_word_hashes
from alphaloom.session import cut_lineage

#: Keys per document.  A pair at the threshold t shares none of k keys with a chance of
#: (1 - t)^k: 4e-9 at 0.8.  Sets that are small enough take the whole prefix and miss none.
KEYS = 12
#: Smallest shingle hashes in a document's bitmap for the first tree.
SKETCH = 64
SKETCH_BITS = 1024
#: Most members of one tree half; larger keys and families are split into such blocks.
BLOCK = 4000
#: Most bits in all bitmaps of one second tree; longer documents share bits, which only loosens the bound.
MOST_BITS = 1 << 26

_PROFILE = "doc_id long, n_shingles long, node long, keys array<long>, tokens int, bits binary"


def _class_of(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles, whatever their order."""
    total = np.array([shingles.sum(dtype=np.uint64)])
    return int(mix(total * np.uint64(3) + np.bitwise_xor.reduce(mix(shingles))).view(np.int64)[0])


def _profiles(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 1):
                hashes, offsets = text_word_hashes(batch.column(1).to_pylist())
                sets = [np.unique(shingle_hashes(hashes[a:b], width)) for a, b in zip(offsets[:-1], offsets[1:])]
                sketches = [s[:SKETCH] for s in sets]
                tokens = np.array([len(s) for s in sketches], dtype=np.int32)
                bits = bitmaps(mix(np.concatenate(sketches)), np.repeat(np.arange(len(sets)), tokens), len(sets), SKETCH_BITS)
                prefix = [min(KEYS, len(s) - -(-percent * len(s) // 100) + 1) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([s[:p].view(np.int64) for s, p in zip(sets, prefix)], pa.list_(pa.int64())),
                        pa.array(tokens),
                        pa.array([row.tobytes() for row in bits], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "node", "keys", "tokens", "bits"],
                )

    return run


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Give each member the block pairs in which it meets the others of its key.

    A key of up to ``BLOCK`` members is one block.  Adds the columns ``i`` and ``j``.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("n_key")).where("n_key > 1")
    blocks = F.ceil(F.col("n_key") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")), lambda x: F.struct(F.least(x, F.col("own")).alias("i"), F.greatest(x, F.col("own")).alias("j")))
    )
    met = members.join(sizes, key).withColumn("blocks", blocks).withColumn("own", own)
    return met.withColumn("pair", F.explode(pairs)).select(*members.columns, "pair.i", "pair.j")


def _likely(percent: int):
    """Links between classes whose smallest hashes overlap by half of what can be expected, or more."""

    def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (np.minimum(np.minimum(a, b), SKETCH) + 1) // 2

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_in_order(frames, ["key", "i", "j"]):
            nodes, sizes, tokens = (group[c].to_numpy() for c in ("node", "n_shingles", "tokens"))
            if len(nodes) == 2:
                low, high = sorted(sizes.tolist())
                x, y = (int.from_bytes(b) for b in group["bits"])
                slack = min(int(tokens[0]) - x.bit_count(), int(tokens[1]) - y.bit_count())
                links = [(0, 1)] if 100 * low >= percent * high and (x & y).bit_count() + slack >= (min(low, SKETCH) + 1) // 2 else []
            else:
                bits = np.frombuffer(b"".join(group["bits"]), dtype=np.uint64).reshape(len(group), -1)
                links = linked_forest(bits, sizes, tokens.astype(np.int64), needed, percent)
            if links:
                yield pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]})

    return run


def _exact(width: int, percent: int):
    """Links between classes whose complete sets reach the threshold."""

    def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return -(-percent * (a + b) // (100 + percent))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_in_order(frames, ["family", "i", "j"]):
            hashes, offsets = text_word_hashes(group["text"])
            sets = [np.unique(shingle_hashes(hashes[a:b], width)) for a, b in zip(offsets[:-1], offsets[1:])]
            nodes = group["node"].to_numpy()
            mine = [k for k, s in enumerate(sets) if len(s) and _class_of(s) == nodes[k]]
            nodes, sets = nodes[mine], [sets[k] for k in mine]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            if len(sets) < 2:
                continue

            def similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                both = np.array([_overlap(sets[a], sets[b]) for a, b in zip(left.tolist(), right.tolist())], dtype=np.int64)
                return 100 * both >= percent * (sizes[left] + sizes[right] - both)

            width_wanted = 1 << int(2 * sizes.max()).bit_length()
            width_most = 1 << (MOST_BITS // len(sets)).bit_length() - 1
            bits = bitmaps(mix(np.concatenate(sets)), np.repeat(np.arange(len(sets)), sizes), len(sets), max(64, min(width_wanted, width_most)))
            links = linked_forest(bits, sizes, sizes, needed, percent, similar)
            if links:
                yield pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]})

    return run


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common members of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  Two documents link
    when the Jaccard similarity of their shingle sets is ``percent`` / 100 or more;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A text with fewer than
    ``width`` words is one shingle of all its words.  Null, empty and blank texts have no
    shingle, link with nothing and keep their own id.  Repeated rows come back repeated; a null
    ``doc_id`` takes part but never names a component unless all its members lack one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = cut_lineage(spark, texts.mapInArrow(_profiles(width, percent), _PROFILE))
    payload = F.struct("n_shingles", "keys", "tokens", "bits")
    classes = profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first(payload).alias("p")).select("node", "first_id", "p.*")
    classes = cut_lineage(spark, classes)

    keyed = _in_blocks(classes.select("node", F.explode("keys").alias("key")), "key")
    trees = keyed.join(classes.select("node", "n_shingles", "tokens", "bits"), "node").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    families = connected_components(trees.mapInPandas(_likely(percent), "a long, b long"))

    members = _in_blocks(families.withColumnRenamed("component", "family"), "family").join(classes.select("node", "first_id"), "node")
    wanted = texts.withColumnRenamed("doc_id", "first_id").join(members.withColumnRenamed("first_id", "wanted_id"), F.expr("first_id <=> wanted_id"))
    sets = wanted.select("family", "i", "j", "node", "text").repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
    groups = connected_components(sets.mapInPandas(_exact(width, percent), "a long, b long"))

    named = classes.select("node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_class = named.join(lowest, "component").select("node", "component_id")
    return profiles.join(by_class, "node", "left").select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
