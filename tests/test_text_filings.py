"""Filer lookup, feed parsing, paragraph text, tone scores and the feed stream."""

import datetime as dt
import html
import math
import os
import tempfile
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from alphaloom.functions.numeric import softmax_difference
from alphaloom.operators import filings as FL
from alphaloom.operators import sentiment as S
from alphaloom.operators import text as TX
from alphaloom.streaming import feed as FS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_softmax_difference(spark):
    df = spark.createDataFrame([([0.0, math.log(2.0), 0.0],)], "l array<double>")
    assert df.select(softmax_difference("l", 1, 0).alias("s")).first().s == pytest.approx(0.25)


def test_ticker_cik(spark):
    # made-up lookup pages
    rows = [
        ("abc ", T0, 200, '<a href="?CIK=ABC">x</a><a href="?CIK=0000123456&type=">y</a>'),
        ("ABC", T0 + dt.timedelta(days=1), 200, "CIK=000012345 former; CIK=00000999991"),
        ("ABC", T0 + dt.timedelta(days=2), 503, "CIK=0000000001"),
        ("NOPE", T0, 200, "CIK=NOPE only"),
    ]
    pages = spark.createDataFrame(rows, "stock_ticker string, fetched_at timestamp, status int, html string")
    got = {r.stock_ticker: r.cik for r in FL.ticker_cik(pages).collect()}
    assert got == {"ABC": "0000099999"}


def _entry(acc, form="8-K", date=" 2021-03-04\n", href="https://x.test/a.htm", updated="2021-03-04T10:00:00-05:00"):
    link = f"<filing-href>{href}</filing-href>" if href else ""
    return (
        f'<entry><category term="{form}"/><content><accession-number>{acc}</accession-number>'
        f"<filing-date>{date}</filing-date>{link}<filing-type>{form}</filing-type></content>"
        f"<updated>{updated}</updated></entry>"
    )


def test_feed_entries_collapse_and_skip(spark):
    rows = [
        ("0000000001", T0 + dt.timedelta(hours=2), _entry("A-1")),
        ("0000000001", T0, _entry("A-1")),
        ("0000000001", T0, _entry("A-1")),
        ("0000000001", T0, _entry("A-2", href=None)),
        ("0000000001", T0, _entry("A-3")[:60]),  # cut off: not well-formed
    ]
    feed = spark.createDataFrame(rows, "cik string, fetched_at timestamp, entry_xml string")
    got = {r.accession_number: r for r in FL.feed_entries(feed).collect()}
    assert set(got) == {"A-1", "A-2"}
    assert got["A-1"].n_copies == 3 and got["A-1"].filing_date == dt.date(2021, 3, 4)
    assert got["A-1"].updated == dt.datetime(2021, 3, 4, 15, 0)
    assert got["A-2"].filing_href is None
    assert FL.malformed_count(feed).first().n_malformed == 1
    assert [r.accession_number for r in FL.select_filings(FL.feed_entries(feed)).collect()] == ["A-1"]


def test_paragraph_text(spark):
    # made-up filing body with an unclosed paragraph, script markup and entities
    html = (
        "<html><head><style>p {margin:0}</style><script>var s='<p>not text</p>';</script></head>"
        "<body><div>outside</div><P class='x'>Profits &amp; gains&nbsp;rose<p>Second <b>bold</b> "
        "&#8217;q&ldquo;<p></p><pre>kept out</pre></body></html>"
    )
    docs = spark.createDataFrame(
        [("u1", T0, 200, "text/html", html), ("u1", T0 + dt.timedelta(days=1), 404, "text/html", "gone")],
        "url string, fetched_at timestamp, status int, content_type string, html string",
    )
    r = TX.paragraph_text(TX.latest_bodies(docs)).first()
    assert r.n_paragraphs == 3
    assert r.text == "Profits & gains rose Second bold ’q“"


def test_only_references_are_decoded_in_python(spark):
    # made-up texts with whole, cut off, unknown and doubly escaped references
    texts = ["a &amp;lt; b&nbsp;&NotEqualTilde;&notit; &#8217;&#x41;&#0;&bogus; &", "&amp;&amp;", "no reference", "", "&" + "x" * 50 + ";"]
    df = spark.createDataFrame([(t, t) for t in texts], "source string, text string")
    decoded = TX.decode_references(df, "text")
    assert {r.source: r.text for r in decoded.collect()} == {t: html.unescape(t) for t in texts}
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert "unescape_html(__kinds" in plan


def test_tone_counts_first_512_words(spark):
    text = " ".join(["gain"] * 500 + ["loss"] * 20) + " Ünïcode-letters 42"
    df = spark.createDataFrame([("u", text), ("e", "")], "url string, text string")
    got = {r.url: r for r in TX.tone_counts(df, ["GAIN"], ["LOSS"]).collect()}
    assert (got["u"].n_words, got["u"].n_positive, got["u"].n_negative) == (512, 500, 12)
    assert got["e"].n_words == 0
    s = {r.url: r.sentiment for r in TX.tone_score(TX.tone_counts(df, ["GAIN"], ["LOSS"])).collect()}
    assert s["u"] == pytest.approx((500 - 12) / (512 + 3))
    assert s["e"] == pytest.approx(0.0)


def test_attach_exact_and_month(spark):
    panel = spark.createDataFrame(
        [("A", dt.date(2001, 1, 31), dt.date(2001, 1, 1))], "stock_ticker string, date date, year_month date"
    )
    events = spark.createDataFrame(
        [("A", dt.date(2001, 1, 15), "8-K", 0.9), ("A", dt.date(2001, 1, 31), "8-K", 0.2), ("A", dt.date(2001, 1, 31), "10-K", 0.4)],
        "stock_ticker string, date date, form_type string, sentiment double",
    )
    exact = sorted(r.sentiment for r in S.attach_exact(panel, events).collect())
    assert exact == pytest.approx([0.2, 0.4])
    month = S.attach_month(panel, events).collect()
    assert len(month) == 1 and month[0].sentiment == pytest.approx(0.5) and month[0].n_filings == 3


def test_feed_stream_restarts_match_batch(spark, sf01):
    feed = pq.read_table(os.path.join(sf01, "filing_feed.parquet")).sort_by("fetched_at")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    n = feed.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    table, rejected, ckpt = (os.path.join(work, x) for x in ("filings", "rejected", "ckpt"))
    for i in range(3):
        pq.write_table(feed.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(src, f"part-{i}.parquet"))
        q = FS.start_feed_stream(spark, src, table, rejected, ckpt)
        q.awaitTermination()
    # a replayed copy of early rows arrives late: counts rise, first fetch stays
    pq.write_table(feed.slice(0, 50), os.path.join(src, "part-late.parquet"))
    FS.start_feed_stream(spark, src, table, rejected, ckpt).awaitTermination()
    streamed = {r.accession_number: tuple(r) for r in FS.read_filings(spark, table).collect()}
    both = pa.concat_tables([feed, feed.slice(0, 50)])
    pq.write_table(both, os.path.join(work, "all.parquet"))
    batch = FL.feed_entries(spark.read.parquet(os.path.join(work, "all.parquet")))
    want = {r.accession_number: tuple(r) for r in batch.collect()}
    assert streamed == want
    assert spark.read.parquet(rejected).count() == FL.malformed_count(
        spark.read.parquet(os.path.join(work, "all.parquet"))
    ).first().n_malformed


def test_batch_scorer_path_matches_lexicon_logits(spark, sf01):
    from alphaloom.plans import filing_jobs, inputs

    jvm = {r.url: r.logits for r in filing_jobs.tone_score(spark, sf01).collect()}
    scorer = partial(TX.LexiconBatchScorer, *TX.lexicon_arrays(inputs.tone_lexicon(spark, sf01)))
    batch = {r.url: r.logits for r in TX.classify_texts(filing_jobs.filing_paragraph_text(spark, sf01), scorer).collect()}
    assert set(jvm) == set(batch)
    for url, logits in jvm.items():
        assert batch[url] == pytest.approx(logits, abs=1e-12)


def test_large_lexicon(spark):
    lexicon = spark.range(25_000).selectExpr("concat('W', translate(cast(id as string), '0123456789', 'ABCDEFGHIJ')) word", "if(id % 2 = 0, 'positive', 'negative') tone")
    counts = TX.tone_counts(spark.createDataFrame([("u", "wbc wbd other"), ("v", None)], "url string, text string"), *TX.lexicon_arrays(lexicon))
    assert {(r.url, r.n_words, r.n_positive, r.n_negative) for r in counts.collect()} == {("u", 3, 1, 1), ("v", 0, 0, 0)}


def test_white_space_of_any_kind_becomes_one_blank(spark):
    html = "<p>\u2003one two\u00a0\u00a0three \t\n four\u3000five  six\x85 </p>"
    docs = spark.createDataFrame([("u", html, None)], "url string, html string, fetched_at timestamp")
    assert TX.paragraph_text(docs).first().text == "one two three four five six"


def test_classifier_gets_only_the_words_it_reads(spark):
    pieces = ["[CLS]", "[SEP]", "[UNK]", "gain", "loss"]
    vectors = [[0.0, 0.0], [0.0, 0.0], [0.1, 0.1], [1.0, 0.0], [0.0, 1.0]]

    def make_scorer():
        score = TX.PieceToneScorer(pieces, vectors, [0.0], [[1.0, -1.0]], [[-1.0, 1.0, 0.0]])

        def checked(texts):
            if any(len(t.split()) > TX.MAX_WORDS for t in texts if t):
                raise ValueError("a text has more words than the classifier reads")
            return score(texts)

        return checked

    long = " ".join(["gain", "loss", "gain"] * 170 + ["loss"] * 5000)
    texts = [long, "gain loss", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "url int, text string")
    found = {r.url: r.logits for r in TX.classify_texts(rows, make_scorer, words_read=TX.MAX_WORDS).collect()}
    whole = TX.PieceToneScorer(pieces, vectors, [0.0], [[1.0, -1.0]], [[-1.0, 1.0, 0.0]])(texts).tolist()
    for k, expected in enumerate(whole):
        assert found[k] == pytest.approx(expected, abs=1e-12)
