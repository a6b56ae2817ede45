"""Main text of web pages: the best contiguous region by word and tag weights.

A page is read as a sequence of words and tags.  Words score positive and tags negative; how
negative a tag is comes from labelled pages, whose ``<article>`` element shows which tags
stand inside the main text.  One linear scan finds the region with the highest sum.  Parts
that are never main text (menus, forms, adverts, comments and the like) count for nothing and
are left out of the text, wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that are read to fit the tag weights, at most.
FIT_PAGES = 5000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z](?:[^<>]*)\Z",
    re.I | re.S,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("nav footer aside form button menu head dialog".split())
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|footer|sidebar|side|aside|widget|notice|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|login|share|social|related|recommend\w*|comments?|replies|reply|respond|disqus)(?:$|[\s_-])",
    re.I,
)
_HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
_MARKED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())


def _left_out(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is never main text.  A header inside the article holds its title."""
    if tag in _LEFT_OUT or (tag == "header" and not in_article):
        return True
    if tag in ("body", "html", "main", "article") or "=" not in attributes:
        return False
    values = [next(filter(None, m.groups()), "") for m in _MARKED.finditer(attributes)]
    return any(_NAMES.search(v) or v.lower() in _ROLES or (not in_article and _HEADER.search(v)) for v in values)


def page_tokens(page: str) -> list[tuple[str, str, bool]]:
    """Pieces of a page in order: (tag, "", left out) or ("", text, left out).

    Closing tags start with ``/``.  ``left out`` tells whether the piece lies in a part that is
    never main text.
    """
    out: list[tuple[str, str, bool]] = []
    skipped: list[str] = []  # open elements below and including one that is left out
    articles, at = 0, 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            out.append(("", page[at : m.start()], bool(skipped)))
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if m[2]:
            if tag in skipped:
                out.append(("/" + tag, "", True))
                while skipped.pop() != tag:
                    pass
                continue
            articles -= tag == "article"
            if tag in ("article", "main", "body"):
                skipped.clear()
            out.append(("/" + tag, "", bool(skipped)))
            continue
        if tag == "article" and skipped and "article" not in skipped and skipped[0] in ("header", "head"):
            skipped.clear()
        if tag not in _VOID and not m[4].endswith("/") and (skipped or _left_out(tag, m[4], articles > 0)):
            if tag not in ("p", "li") or tag not in skipped[-1:]:
                skipped.append(tag)
        articles += tag == "article"
        out.append((tag, "", bool(skipped)))
    if at < len(page):
        out.append(("", page[at:], bool(skipped)))
    return out


def count_tags(page: str, inside: Counter, outside: Counter) -> None:
    """Count the tags inside and outside the ``<article>`` element of a labelled page."""
    depth = 0
    for tag, _, left_out in page_tokens(page):
        depth += tag == "article"
        if tag:
            (inside if depth > 0 and not left_out and tag not in ("article", "/article") else outside)[tag] += 1
        depth -= tag == "/article"


def fit_tag_weights(pages: DataFrame, most: int = FIT_PAGES) -> dict[str, float]:
    """Tag weights from up to ``most`` labelled pages, those of the smallest url hashes.

    A page is labelled when it has exactly one ``<article>``.  A tag that mostly stands outside
    weighs the log-odds of that, up to about 9; one that mostly stands inside hardly weighs.
    """
    opened = F.regexp_count("html", F.lit(r"(?i)<article[\s>]"))
    labelled = pages.where(opened == 1).select("html", F.xxhash64("url", "html").alias("draw"))
    # Only hashes are sorted; the pages themselves stay where they are.
    last = labelled.select("draw").orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    sample = labelled.where(F.col("draw") <= F.lit(last).cast("long")).select("html")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for frame in frames:
            for page in frame["html"]:
                count_tags(page, inside, outside)
        tags = sorted({*inside, *outside})
        if tags:
            yield pd.DataFrame({"tag": tags, "inside": [inside[t] for t in tags], "outside": [outside[t] for t in tags]})

    counted = sample.mapInPandas(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = counted.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(1000).collect()
    return {r.tag: -max(0.05, math.log((r.outside + 1) / (r.inside + 1))) for r in rows}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best region of one page; blocks and runs of white space become one space."""
    if not page:
        return ""
    tokens = page_tokens(page)
    best = (0.0, 0, 0)
    total, begin = 0.0, 0
    for k, (tag, text, left_out) in enumerate(tokens):
        if left_out:
            continue
        total += weights.get(tag, -1.0) if tag else float(len(text.split()))
        if total <= 0:
            total, begin = 0.0, k + 1
        elif total > best[0]:
            best = (total, begin, k + 1)
    pieces = []
    for tag, text, left_out in tokens[best[1] : best[2]]:
        if left_out:
            pieces.append(" " if tag.lstrip("/") not in _INLINE else "")
        elif tag:
            pieces.append("" if tag.lstrip("/") in _INLINE else " ")
        else:
            pieces.append(html.unescape(text))
    return " ".join("".join(pieces).split())


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are ignored.  Without
    ``weights`` they are fitted on the pages themselves.  Null and empty pages, and pages
    without any text, have an empty text.  Repeated rows come back repeated.
    """
    pages = pages.select("page_id", "url", "html")
    found = fit_tag_weights(pages) if weights is None else weights

    @F.pandas_udf("string")
    def text_of(html_column: pd.Series) -> pd.Series:
        return html_column.map(lambda page: main_text(page, found))

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
