"""The byte network finds junk in made-up texts that it has not seen, and reads whole texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from alphaloom.llm import byte_network

SCHEMA = "doc_id long, text string, quality int"


def invented(n, seed):
    """Made-up texts; every third is bad, with a stretch of shouting or signs somewhere."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(30, 400))]
        bad = i % 3 == 0
        if bad:
            at = rng.randrange(len(words) // 2)
            for k in range(at, min(len(words), at + 30)):
                words[k] = words[k].upper() + "!!" if i % 2 else words[k] + "###"
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


def test_held_out_texts(spark):
    known = spark.createDataFrame(invented(400, 1) + [(1001, None, 1), (1002, "x", None), (None, "x", 1)], SCHEMA)
    net = byte_network.fit(known, known.select("doc_id", "quality", F.lit(1).alias("text")))
    late = "fine words here. " * 40000 + "AWFUL!! SHOUTING!! " * 20
    rows = invented(200, 2) + [(900, late, 0), (901, None, 1), (902, "", 1)]
    scored = spark.createDataFrame(rows, SCHEMA).withColumn("score", byte_network.quality_column(F.col("text"), net)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in scored if r.doc_id < 901)
    assert right >= 0.97 * 201
    assert next(r.score for r in scored if r.doc_id == 900) < 0.5


def test_chunks_cover_the_text():
    for n in (0, 1, 255, 256, 257, 448, 449, 5000):
        text = "".join(chr(97 + i % 26) for i in range(n))
        rows = byte_network.chunks(text)
        joined = rows[0].tobytes() + b"".join(r[byte_network.CHUNK - byte_network.HOP :].tobytes() for r in rows[1:])
        assert joined.rstrip(b"\0").decode() == text
        assert len(joined) - n <= byte_network.CHUNK


def test_batches_agree_with_single_texts():
    net = byte_network.Network.fresh()
    texts = [t for _, t, _ in invented(30, 4)] + [None, "", "long text " * 3000]
    assert np.allclose(net.probabilities(texts), [net.probability(t) for t in texts], atol=1e-5)


def test_gradients_match_small_changes():
    net = byte_network.Network.fresh(3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    texts, labels = [t for _, t, _ in invented(4, 5)], np.array([0, 1, 1, 0])
    rows = [byte_network.chunks(t) for t in texts]
    found = net.gradients(np.concatenate(rows), np.repeat(np.arange(4), [len(r) for r in rows]), labels)

    def loss():
        p = np.array([net.probability(t) for t in texts])
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))

    for name, at in (("bytes", (97, 2)), ("filters", (5, 7)), ("filters_bias", (3,)), ("units", (4, 2)), ("units_bias", (2,)), ("last", (1, 0)), ("last_bias", (0,))):
        net.weights[name][at] += 1e-5
        more = loss()
        net.weights[name][at] -= 2e-5
        less = loss()
        net.weights[name][at] += 1e-5
        assert abs((more - less) / 2e-5 - found[name][at]) < 1e-3


def test_one_class_or_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert 0 <= spark.range(1).select(byte_network.quality_column(F.lit("any"), byte_network.fit(empty, empty))).first()[0] <= 1
    good = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    assert spark.range(1).select(byte_network.quality_column(F.lit("any"), byte_network.fit(good, good))).first()[0] > 0.5
