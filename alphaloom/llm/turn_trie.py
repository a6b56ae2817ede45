"""The prefix tree of conversations: which turns many of them begin with, and what sharing them saves.

Conversations become sequences of turn digests, and equal ones are counted together.  The tree is
built as a burst trie: sequences lie in containers under heads, the first turns that they share.
A container with too many turns bursts, and its sequences move to new containers, one for each next
turn.  What remains is small enough: the sequences of a container are sorted and swept once, which
gives all nodes below its head.  The heads themselves are summed up from their containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.words import WORD_PATTERN
from alphaloom.session import cut_lineage

#: Turns below the head of a container, at most; containers with more burst.
CONTAINER = 4000
NOTHING = hashlib.sha256(b"").hexdigest()

_TURNS = pa.list_(pa.struct([("id", pa.binary()), ("words", pa.int64())]))
_SEQUENCES = "turns array<struct<id: binary, words: long>>, conv_id long, n_convs long, ends string"
_SEQUENCE_TYPES = pa.schema([("turns", _TURNS), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
#: ``kind`` tells nodes below a head from the head's own sums; ``place`` is a node's number in its container.
_NODES = "head array<binary>, below boolean, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, words long"
_NODE_TYPES = pa.schema(
    [("head", pa.list_(pa.binary())), ("below", pa.bool_()), ("depth", pa.int32())] + [(c, pa.int64()) for c in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [("ends", pa.string()), ("words", pa.int64())]
)


def _equal_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal sequences, which come in a row by ascending id, and hash their ids as they pass."""
    now, digest, out = None, None, []

    def done() -> dict:
        return {"turns": now["turns"], "conv_id": now["conv_id"], "n_convs": count, "ends": digest.hexdigest()}

    count = 0
    for batch in batches:
        for row in batch.to_pylist():
            name = str(row["conv_id"]).encode()
            if now is not None and row["turns"] == now["turns"]:
                digest.update(b"," + name)
                count += 1
                continue
            if now is not None:
                out.append(done())
            now, digest, count = row, hashlib.sha256(name), 1
        yield pa.RecordBatch.from_pylist(out, schema=_SEQUENCE_TYPES)
        out = []
    if now is not None:
        yield pa.RecordBatch.from_pylist([done()], schema=_SEQUENCE_TYPES)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Distinct conversations as sequences of turns: ``turns``, least ``conv_id``, ``n_convs`` and ``ends``.

    ``ends`` is a digest of the ids of all conversations with this sequence.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.struct(F.unhex(F.md5(F.concat(F.md5(role), text))).alias("id"), F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    placed = F.when(F.col("turn").isNotNull(), F.struct(F.col("turn"), turn.alias("said")))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.transform(F.array_sort(F.collect_list(placed)), lambda t: t["said"]).alias("turns"))
    return whole.repartition("turns").sortWithinPartitions("turns", "conv_id").select("turns", "conv_id").mapInArrow(_equal_conversations, _SEQUENCES)


def _first(ids: Column, n: Column) -> Column:
    return F.slice(ids, F.lit(1), n)


def into_containers(sequences: DataFrame, most: int = CONTAINER) -> DataFrame:
    """Give every sequence the length ``held`` of its container's head.

    The first containers stand under the first turns.  One with more than ``most`` turns bursts at the
    first turn after those that all its sequences share, until none is too large or has one sequence.
    """
    spark = sequences.sparkSession
    ids = F.transform("turns", lambda t: t["id"])
    held = cut_lineage(spark, sequences.withColumn("ids", ids).withColumn("held", F.least(F.size("turns"), F.lit(1))))
    while True:
        sizes = held.groupBy(_first(F.col("ids"), F.col("held")).alias("head"), F.col("held").alias("at")).agg(F.sum(F.size("ids") - F.col("held")).alias("turns_left"), F.min("ids").alias("low"), F.max("ids").alias("high"))
        differs = F.array_position(F.zip_with("low", "high", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
        large = cut_lineage(spark, sizes.where((F.col("turns_left") > most) & (F.col("low") != F.col("high"))).select("head", "at", differs.cast("int").alias("next")))
        if large.isEmpty():
            return held
        met = held.join(large, (_first(held["ids"], held["held"]) == large["head"]) & (held["held"] == large["at"]), "left")
        held = cut_lineage(spark, met.withColumn("held", F.coalesce(F.least("next", F.size("ids")), "held")).select(held.columns))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk through sorted sequences and give out each node when its last sequence has passed.

    Only the nodes of the current sequence are open.  A node's parent is named by the least id of
    its members, which is known once the parent closes, so nodes wait for that with their parent.
    """
    head: list[bytes] | None = None
    path: list[bytes] = []
    opened: list[dict] = []
    out: list[dict] = []

    def close(length: int) -> None:
        while len(opened) > length:
            node = opened.pop()
            waiting = node.pop("waiting")
            for child in waiting:
                child["parent_conv_id"] = node["conv_id"]
            out.extend(waiting)
            node["n_leaves"] += node["n_children"] == 0 and node["below"]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"] if node["below"] else 0
            if not opened:
                out.append(node)
                continue
            parent = opened[-1]
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += 1
            for c in ("n_convs", "n_leaves", "saved_tokens"):
                parent[c] += node[c]
            parent["waiting"].append(node)

    def fresh(depth: int, row: dict, words: int) -> dict:
        sums = {"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends": None, "parent_conv_id": None}
        return {"head": head, "below": depth > len(head), "depth": depth, "conv_id": row["conv_id"], "words": words, "waiting": []} | sums

    for batch in batches:
        for row in batch.to_pylist():
            ids, held = row["ids"], row["held"]
            if ids[:held] != head:
                close(0)
                head, path = ids[:held], ids[:held]
                opened.append(fresh(held, row, row["turns"][held - 1]["words"] if held else 0))
            same = held
            while same < min(len(path), len(ids)) and path[same] == ids[same]:
                same += 1
            close(same - held + 1)
            for depth in range(same + 1, len(ids) + 1):
                opened.append(fresh(depth, row, row["turns"][depth - 1]["words"]))
            path = ids
            node = opened[-1]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["n_convs"] += row["n_convs"]
            node["ends"] = row["ends"]
        yield pa.RecordBatch.from_pylist(out, schema=_NODE_TYPES)
        out.clear()
    close(0)
    yield pa.RecordBatch.from_pylist(out, schema=_NODE_TYPES)


def prefix_tree(turns: DataFrame, most: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored, null roles and
    texts count as empty.  A row whose ``turn`` is null only names a conversation, which may have no turns.
    Turns are taken by ``turn``; repeated rows are turns of their own, in the order of their digests.
    A node's members are the conversations that begin with it.  Columns: ``conv_id`` (least member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree), ``saved_tokens`` (words that need not be kept again, over its subtree) and
    ``ends_sha256`` (digest of the members that end here).
    """
    spark = turns.sparkSession
    held = into_containers(turn_sequences(turns), most).withColumn("head", _first(F.col("ids"), F.col("held")))
    swept = cut_lineage(spark, held.repartition("head", "held").sortWithinPartitions("head", "ids").select("turns", "ids", "held", "conv_id", "n_convs", "ends").mapInArrow(_sweep, _NODES))

    # Each container's path of heads: its own and all beginnings of it, with the words of their last turns.
    words = held.groupBy("head").agg(F.first(F.transform(_first(F.col("turns"), F.size("head")), lambda t: t["words"])).alias("path_words"))
    tops = swept.where("not below").drop("words").join(words, "head")
    steps = F.explode(F.sequence(F.lit(0), F.size("head"))).alias("at")
    own = F.col("at") == F.size("head")

    def mine(column: str) -> Column:
        return F.sum(F.when(own, F.col(column)).otherwise(0))

    last_words = F.when(F.col("at") > 0, F.get("path_words", F.col("at") - 1)).otherwise(0)
    paths = tops.select("*", steps).withColumn("node", _first(F.col("head"), F.col("at"))).withColumn("next", F.when(~own, F.get("head", F.col("at")))).withColumn("last_words", last_words)
    heads = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        (F.count_distinct("next") + mine("n_children")).alias("n_children"),
        mine("n_leaves").alias("leaves"),
        mine("saved_tokens").alias("saved"),
        F.max("last_words").alias("last_words"),
        F.max(F.when(own, F.col("ends"))).alias("ends"),
    )
    heads = cut_lineage(spark, heads)
    own_leaves, own_saved = F.col("leaves") + (F.col("n_children") == 0).cast("long"), F.col("saved") + (F.col("n_convs") - 1) * F.col("last_words")
    above = heads.select("node", own_leaves.alias("leaves"), own_saved.alias("saved"), F.explode(F.sequence(F.lit(0), F.size("node"))).alias("at"))
    sums = above.groupBy(_first(F.col("node"), F.col("at")).alias("node")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = heads.join(sums, "node").withColumn("parent", F.when(F.size("node") > 0, _first(F.col("node"), F.size("node") - 1))).join(parents, "parent", "left").withColumn("depth", F.size("node"))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")]
    return swept.where("below").select(columns).union(named.select(columns))
