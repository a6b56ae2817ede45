"""Filing feed, filing text and sentiment jobs."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom import sources
from alphaloom.functions.numeric import softmax_difference
from alphaloom.functions.text import strip_ws
from alphaloom.operators import filings as FL
from alphaloom.operators import panel as P
from alphaloom.operators import sentiment as S
from alphaloom.operators import text as TX
from alphaloom.operators.text import OnnxToneScorer, PieceToneScorer
from alphaloom.plans import inputs
from alphaloom.plans.panel_jobs import clean_panel_wide
from alphaloom.session import job_dir

log = logging.getLogger(__name__)


def ticker_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.ticker_cik(inputs.company_pages(spark, data_dir))


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filing of the feed; malformed entries are counted and skipped."""
    parsed = FL.parse_entries(inputs.filing_feed(spark, data_dir))
    bad = parsed.filter(~F.col("well_formed")).count()
    log.info("filing feed: %d entries are not well-formed and were skipped", bad)
    return FL.collapse_entries(parsed)


def selected_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.select_filings(FL.feed_entries(inputs.filing_feed(spark, data_dir)))


def crawl_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the crawl still has to fetch: ticker lookups and filing bodies without a successful fetch."""
    tickers = clean_panel_wide(spark, data_dir).select(F.upper("stock_ticker").alias("item"))
    lookups = inputs.company_pages(spark, data_dir).withColumn("item", F.upper(strip_ws("stock_ticker")))
    filings = selected_filings(spark, data_dir).join(ticker_cik(spark, data_dir), "cik", "left_semi")
    bodies = inputs.filing_docs(spark, data_dir).withColumn("item", F.col("url"))
    companies = FL.unfetched(tickers, lookups).select(F.lit("company").alias("kind"), "*")
    documents = FL.unfetched(filings.select(F.col("filing_href").alias("item")), bodies)
    return companies.unionByName(documents.select(F.lit("filing").alias("kind"), "*"))


def filing_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.filing_activity_monthly(FL.feed_entries(inputs.filing_feed(spark, data_dir)))


def filing_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.filing_arrival_lag(FL.feed_entries(inputs.filing_feed(spark, data_dir)))


def approx_distinct_filers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.approx_distinct_filers_monthly(FL.feed_entries(inputs.filing_feed(spark, data_dir)))


def filing_paragraph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.paragraph_text(TX.latest_bodies(inputs.filing_docs(spark, data_dir)))


def lexicon_tone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pos, neg = TX.lexicon_arrays(inputs.tone_lexicon(spark, data_dir))
    return TX.tone_counts(filing_paragraph_text(spark, data_dir), pos, neg)


def tone_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.tone_score(lexicon_tone_counts(spark, data_dir))


def lexicon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment events of every selected filing of every resolved ticker (lexicon scorer)."""
    tickers = ticker_cik(spark, data_dir)
    filings = selected_filings(spark, data_dir)
    return S.sentiment_events(tickers, filings, tone_score(spark, data_dir))


def lexicon_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score filings with the lexicon and store the sentiment events table."""
    out = job_dir(spark, "sentiment_events", data_dir)
    sources.write_table(lexicon_events(spark, data_dir), out)
    return spark.read.parquet(out)


def panel_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach same-day filing sentiment to the clean panel and store it."""
    wide = clean_panel_wide(spark, data_dir)
    attached = S.attach_exact(P.with_factor_map(wide), lexicon_events(spark, data_dir))
    out = job_dir(spark, "panel_sentiment", data_dir)
    sources.write_table(attached, out)
    return spark.read.parquet(out)


def attach_sentiment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = clean_panel_wide(spark, data_dir)
    return S.attach_month(P.with_factor_map(wide), lexicon_events(spark, data_dir)).select(
        "date", "stock_ticker", "permno", "stock_exret", "factors", "year_month", "n_filings", "sentiment"
    )


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = clean_panel_wide(spark, data_dir).select("date", "stock_ticker", "year_month")
    return S.sentiment_coverage(S.attach_month(wide, lexicon_events(spark, data_dir)))


def resolved_ticker_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = clean_panel_wide(spark, data_dir)
    return S.resolved_panel(P.with_factor_map(wide), ticker_cik(spark, data_dir)).select(
        "date", "stock_ticker", "permno", "stock_exret", "factors", "year_month", "cik"
    )


TONE_MODEL_CONF = "alphaloom.tone.model"
TONE_TOKENIZER_CONF = "alphaloom.tone.tokenizer"


def _scorer_factory(spark: SparkSession, data_dir: str):
    """The classifier named by the session settings, else the one supplied as tables."""
    model = spark.conf.get(TONE_MODEL_CONF, None)
    tokenizer = spark.conf.get(TONE_TOKENIZER_CONF, None)
    if model and tokenizer:
        return partial(OnnxToneScorer, model, tokenizer)
    pieces = inputs.tone_model_pieces(spark, data_dir).orderBy("piece").collect()
    units = inputs.tone_model_units(spark, data_dir).orderBy("unit").collect()
    return partial(
        PieceToneScorer,
        [r.piece for r in pieces],
        [r.vector for r in pieces],
        [r.bias for r in units],
        [r.input_weights for r in units],
        [r.output_weights for r in units],
    )


def pretrained_tone_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class logits (negative, positive, neutral) per filing text from the supplied classifier.

    That is the one in the tables ``tone_model_pieces`` and ``tone_model_units``, or an ONNX
    model set with ``alphaloom.tone.model`` and ``alphaloom.tone.tokenizer`` (tokenizers JSON).
    """
    texts = filing_paragraph_text(spark, data_dir)
    make_scorer = _scorer_factory(spark, data_dir)
    words_read = TX.MAX_WORDS if make_scorer.func is PieceToneScorer else None
    return TX.classify_texts(texts, make_scorer, words_read=words_read)


def filing_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 8-K and 10-K filings of every resolved ticker with the supplied classifier.

    Stores and returns the (ticker, accession, date, form, sentiment) events.
    """
    logits = pretrained_tone_logits(spark, data_dir)
    scores = logits.select("url", softmax_difference("logits", pos=1, neg=0).alias("sentiment"))
    events = S.sentiment_events(ticker_cik(spark, data_dir), selected_filings(spark, data_dir), scores)
    out = job_dir(spark, "classified_sentiment_events", data_dir)
    sources.write_table(events, out)
    return spark.read.parquet(out)
