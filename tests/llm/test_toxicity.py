"""The lexicon learns made-up words of abuse and finds them again in disguise."""

import random

from pyspark.sql import functions as F

from alphaloom.llm import toxicity


def invented(n, seed):
    """Made-up texts; toxic ones hold ``zorgle`` or a word that begins with ``quibb``."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.randrange(400):03d}x" for _ in range(rng.randrange(20, 200))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(max(1, len(words) // 30)):
                words[rng.randrange(len(words))] = rng.choice(["zorgle", "Zorgle,", f"quibb{rng.choice('aeiou')}{rng.choice('rst')}"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts(spark):
    schema = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(invented(600, 1) + [(1001, None, 1), (1002, "x", None), (None, "x", 1)], schema)
    lexicon = toxicity.learn_lexicon(known, known.select("doc_id", "toxic", F.lit(1).alias("text")))
    assert "zorgle" in lexicon.words and any("quibb".startswith(s) for s in lexicon.stems)
    tests = invented(300, 2) + [(900, "you z0rg1e zоrgle there", 1), (901, None, 0), (902, "", 0), (903, "the azorglex of", 0), (904, "fine words " * 40000, 0)]
    scored = spark.createDataFrame(tests, schema).withColumn("score", toxicity.toxicity_column(F.col("text"), lexicon)).collect()
    assert [r.doc_id for r in scored if (r.score >= 0.3) != (r.toxic == 1)] == []
    assert all(0 <= r.score <= 1 for r in scored)


def test_exceptions_and_no_labels(spark):
    lexicon = toxicity.Lexicon({"trash": 5.0}, {}, 1.0, -3.0)
    automaton = lexicon.automaton()
    assert lexicon.density("you trash", automaton) == 2.5
    assert lexicon.density("a trash can", automaton) == 0
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    nothing = toxicity.learn_lexicon(empty, empty)
    assert spark.range(1).select(toxicity.toxicity_column(F.lit("any text"), nothing)).first()[0] < 0.01
