"""Differences recovered from sketches against plain set differences."""

import random

from pyspark.sql import functions as F

from alphaloom.llm import fingerprints


def test_differences_and_likeness(spark):
    rng = random.Random(4)
    rows = [(None, None), ("", None), ("a\nb", None), ("a\nb", "a\nb"), ("a\na\nb", "b\n\n a\na"), ("One. Two. " * 30, "One. Two. " * 29)]
    for _ in range(60):
        left = [f"Line {rng.randrange(10**6)}" for _ in range(rng.choice([1, 5, 30, 200]))]
        right = [line if rng.random() < rng.choice([0.2, 0.9]) else line + "x" for line in left]
        rows.append(("\n".join(left), "\n".join(right)))
    texts = spark.createDataFrame(rows, "a string, b string")
    both = texts.select("a", "b", fingerprints.paragraph_digests(F.col("a")).alias("x"), fingerprints.paragraph_digests(F.col("b")).alias("y"))
    left, right = (F.struct(F.col(c).alias("digests"), fingerprints.sketch(F.col(c)).alias("cells")) for c in "xy")
    both = both.select("*", left.alias("l"), right.alias("r"))
    both = both.select("*", fingerprints.differing_digests(F.col("l"), F.col("r")).alias("d"), fingerprints.likeness(F.col("l"), F.col("r")).alias("like"), fingerprints.fingerprint(F.col("l.cells")).alias("f"), fingerprints.fingerprint(F.col("r.cells")).alias("g"))
    for r in both.collect():
        x, y = set(r.x), set(r.y)
        assert sorted(r.d) == sorted(x ^ y)
        assert abs(r.like - (len(x & y) / len(x | y) if x | y else 1.0)) < 1e-12
        assert (r.f == r.g) == (x == y)
