"""Repeated passages against a plain loop over all spans."""

import random
import re

import corpus_pipeline
from alphaloom.llm import sentence_spans


def plain(rows, width=3, least_words=8):
    """Cut repeated spans by dictionaries; texts here have one blank between sentences."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        sentences = re.findall(r"\S[^.\n]*(?:\.|\n|$)", text)
        spans = {i: " ".join(" ".join(sentences[i : i + width]).split()) for i in range(len(sentences) - width + 1)}
        covered, mine = set(), set()
        for i, span in spans.items():
            if len(span.split()) < least_words:
                continue
            if span in mine or seen.get(span, doc_id) != doc_id:
                covered |= set(range(i, i + width))
            mine.add(span)
        for span in mine:
            seen.setdefault(span, doc_id)
        out[doc_id] = " ".join(" ".join(s for k, s in enumerate(sentences) if k not in covered).split())
    return out


def test_matches_a_plain_loop(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices("abcdefghij", k=rng.randrange(1, 9))).capitalize() + "." for _ in range(60)]
    passage = ["The first of it é.", "Then comes the second sentence here.", "At last the third."]
    rows = []
    for k in range(60):
        text = rng.choices(pool, k=rng.randrange(0, 25))
        if k % 3 == 0:
            text[2:2] = passage
        if k % 7 == 0:
            text = text * 2
        rows.append((k, " ".join(text) if k % 2 else "\n".join(text)))
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, span string, place string").repartition(4)
    got = {r.doc_id: " ".join(r.text.split()) for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == plain(rows)
    assert sum("Then comes the second" in t for t in got.values()) == 1


def test_odd_rows(spark):
    text = "One two three four. Five six seven eight. Nine ten eleven twelve. Own."
    rows = [(1, text), (1, text), (None, text), (None, None), (3, ""), (4, "\n . \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, sentence_spans.remove_repeated_spans(docs).collect()), key=str)
    assert got == sorted([(1, text, 0), (1, text, 0), (None, "", 2), (None, None, 0), (3, "", 0), (4, "\n . \n", 0)], key=str)
    assert sentence_spans.remove_repeated_spans(docs.limit(0)).collect() == []


def test_passages_without_whole_sentences(spark):
    """Shared stretches of 50 made-up words inside longer sentences lose most of their words in the later text."""
    rng = random.Random(9)

    def words(n):
        return ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n)]

    rows, passages = [], []
    for k in range(0, 60, 2):
        passage = words(50)
        passages.append(passage)
        for doc_id in (k, k + 1):
            rows.append((doc_id, " ".join(words(rng.randrange(1, 40)) + passage + words(rng.randrange(1, 40)))))
    long_sentence = " ".join(words(60)).capitalize() + "."
    rows += [(100, "Short one here. " + long_sentence), (101, long_sentence + " Another end.")]
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    for k, passage in enumerate(passages):
        assert got[2 * k] == texts[2 * k]
        left = set(got[2 * k + 1].split())
        assert sum(w in left for w in passage) <= 25
        assert all(w in left for w in texts[2 * k + 1].split() if w not in passage)
    assert got[100] == texts[100] and len(got[101].split()) <= 25


def test_texts_are_cut_once_where_rows_are_chosen_by_them(spark):
    """A second pass would take twice the time and twice the Python workers."""
    docs = spark.createDataFrame([(1, "x", 1)], "doc_id long, text string, n_chars long")
    chosen = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert chosen._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1


def test_batches_do_not_change_sentences():
    texts = ["one two three four five six seven eight nine ten eleven twelve thirteen", "a b c d e f g h i j k l m n o p", "x"]
    together = sentence_spans._spans(texts, 1, 1)
    alone = [sentence_spans._spans([t], 1, 1) for t in texts]
    assert together[0].tolist() == [h for a in alone for h in a[0].tolist()]
