"""Filer lookup and filing-feed parsing over crawled tables.

Pages and feed entries are stored as fetched; parsing happens here with Spark's
built-in regular expressions and XML reader, so nothing runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.functions.dates import RESEARCH_END, RESEARCH_START
from alphaloom.functions.text import strip_ws
from alphaloom.operators.quantiles import exact_quantiles

# A filer id on a lookup page: 'CIK=' directly followed by ten ASCII digits.
CIK_PATTERN = r"CIK=([0-9]{10})"

# Schema of one Atom <entry> of the filing feed; ``_corrupt`` receives entries that
# are not well-formed XML.
ENTRY_SCHEMA = (
    "category STRUCT<_term: STRING>, "
    "content STRUCT<`accession-number`: STRING, `filing-date`: STRING, `filing-href`: STRING, "
    "`filing-type`: STRING, `form-name`: STRING, `film-number`: STRING, `size`: STRING, "
    "`items-desc`: STRING>, "
    "updated STRING, _corrupt STRING"
)

REPORT_FORMS = ("8-K", "10-K")


def ticker_cik(pages: DataFrame) -> DataFrame:
    """Each looked-up ticker (trimmed, upper case) with its 10-digit filer id.

    Only status-200 pages count.  When a ticker's pages disagree, the latest fetch
    wins, then the smallest id.  Tickers whose pages hold no id are absent.
    """
    found = pages.filter(F.col("status") == 200).select(
        F.upper(strip_ws("stock_ticker")).alias("stock_ticker"),
        F.col("fetched_at"),
        F.nullif(F.regexp_extract("html", CIK_PATTERN, 1), F.lit("")).alias("cik"),
    ).filter(F.col("cik").isNotNull() & (F.length("stock_ticker") > 0))
    best = found.groupBy("stock_ticker").agg(
        F.min(F.struct((-F.unix_micros("fetched_at")).alias("k"), F.col("cik").alias("cik"))).alias("b")
    )
    return best.select("stock_ticker", F.col("b.cik").alias("cik"))


def parse_entries(feed: DataFrame) -> DataFrame:
    """Parse each feed row's entry; adds ``well_formed`` and the entry's fields.

    Element texts are trimmed; ``filing_date`` is a DATE and ``updated`` the instant
    of the ISO local time with its UTC offset.
    """
    x = F.from_xml(
        "entry_xml", ENTRY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "rowTag": "entry"}
    )
    parsed = feed.select("cik", "fetched_at", "entry_xml", x.alias("x"))

    def text(path: str):
        return F.nullif(strip_ws(F.col(path)), F.lit(""))

    return parsed.select(
        "cik",
        "fetched_at",
        "entry_xml",
        F.col("x._corrupt").isNull().alias("well_formed"),
        text("x.content.`accession-number`").alias("accession_number"),
        text("x.content.`filing-type`").alias("form_type"),
        F.try_to_date(text("x.content.`filing-date`"), "yyyy-MM-dd").alias("filing_date"),
        text("x.content.`filing-href`").alias("filing_href"),
        F.try_to_timestamp(text("x.updated"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("updated"),
    )


ENTRY_COLUMNS = [
    "accession_number",
    "cik",
    "form_type",
    "filing_date",
    "filing_href",
    "updated",
    "first_fetched_at",
    "n_copies",
]


def collapse_entries(parsed: DataFrame) -> DataFrame:
    """One row per accession number: earliest copy's values, first fetch time, copy count.

    Copies are combined by a grouped min over (fetched_at, entry_xml, fields), which
    Spark pre-aggregates on every task, so a filer with many rows costs no more than
    its share.
    """
    good = parsed.filter(F.col("well_formed") & F.col("accession_number").isNotNull())
    pick = F.struct(
        "fetched_at", "entry_xml", "cik", "form_type", "filing_date", "filing_href", "updated"
    )
    g = good.groupBy("accession_number").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min(pick).alias("p"),
    )
    return g.select(
        "accession_number",
        F.col("p.cik").alias("cik"),
        F.col("p.form_type").alias("form_type"),
        F.col("p.filing_date").alias("filing_date"),
        F.col("p.filing_href").alias("filing_href"),
        F.col("p.updated").alias("updated"),
        "first_fetched_at",
        F.col("n_copies").cast("long"),
    )


def feed_entries(feed: DataFrame) -> DataFrame:
    return collapse_entries(parse_entries(feed))


def malformed_count(feed: DataFrame) -> DataFrame:
    """Number of feed rows whose entry is not well-formed XML."""
    return parse_entries(feed).agg(F.count_if(~F.col("well_formed")).alias("n_malformed"))


def select_filings(entries: DataFrame, forms=REPORT_FORMS, start=RESEARCH_START, end=RESEARCH_END) -> DataFrame:
    """Current and annual reports in the date range that have a document link."""
    return entries.filter(
        F.col("form_type").isin(*forms)
        & F.col("filing_date").between(F.lit(start), F.lit(end))
        & F.col("filing_href").isNotNull()
    ).select("accession_number", "cik", "form_type", "filing_date", "filing_href")


def unfetched(wanted: DataFrame, fetches: DataFrame) -> DataFrame:
    """Wanted items without a successful fetch, with their attempts so far.

    ``wanted`` has one column ``item``; ``fetches`` has item, status and fetched_at.  The
    last attempt is the latest; of equal times, that with the highest status.
    """
    attempts = fetches.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.struct("fetched_at", "status")).alias("last"),
        F.bool_or(F.col("status") == 200).alias("done"),
    )
    return wanted.distinct().join(attempts, "item", "left").where("done is null or not done").select(
        "item",
        F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
        F.col("last.status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
    )


def filing_activity_monthly(entries: DataFrame) -> DataFrame:
    dated = entries.filter(F.col("filing_date").isNotNull())
    return dated.groupBy("cik", F.trunc("filing_date", "month").alias("month"), "form_type").agg(
        F.count(F.lit(1)).alias("n_filings"), F.count("filing_href").alias("n_with_link")
    )


def filing_arrival_lag(entries: DataFrame) -> DataFrame:
    """Delay from update time to first arrival, per form type and filing year."""
    e = entries.filter(F.col("updated").isNotNull() & F.col("filing_date").isNotNull()).select(
        "form_type",
        F.year("filing_date").alias("year"),
        ((F.unix_micros("first_fetched_at") - F.unix_micros("updated")) / F.lit(3.6e9)).alias("delay_hours"),
    )
    basic = e.groupBy("form_type", "year").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.count_if(F.col("delay_hours") > 24).alias("n_late"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    med = exact_quantiles(e, ["form_type", "year"], "delay_hours", [0.5], ["median_delay_hours"])
    return basic.join(med, ["form_type", "year"], "left").select(
        "form_type", F.col("year").cast("int"), "n_filings", "n_late", "max_delay_hours", "median_delay_hours"
    )


def approx_distinct_filers_monthly(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct filers per filing month (HyperLogLog++, relative sd ``rsd``)."""
    dated = entries.filter(F.col("filing_date").isNotNull())
    return dated.groupBy(F.trunc("filing_date", "month").alias("month")).agg(
        F.approx_count_distinct("cik", rsd).alias("n_filers"), F.count(F.lit(1)).alias("n_filings")
    )
