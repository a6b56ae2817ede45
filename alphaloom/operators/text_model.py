"""A text classifier for filings, trained on what the stock did in the following month.

Every filing is a sparse vector of its word counts, scaled to length one.  Spark's logistic
regression finds the weights; each expanding-window fold trains only on returns that were
known before its first test date.  The vocabulary and one weight for each word lie on the
driver: they grow with the language of the filings, far slower than their number.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.operators.models import date_segments

FOLD_SCORES = "fold int, n_train long, n_test long, accuracy double, majority_accuracy double, log_loss double"


def words(text: Column) -> Column:
    """Upper-cased runs of letters of a whole text, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), F.lit(0)), F.upper)


def labelled_filings(filings: DataFrame, returns: DataFrame) -> DataFrame:
    """Filings with the return of their ticker in the next calendar month as a label.

    ``filings`` has ``stock_ticker`` and ``date``; ``returns`` has ``ticker`` (upper-cased),
    ``year_month`` and ``month_return``.  Adds ``label`` (1.0 for a gain, else 0.0) and
    ``known_from``, the last day of the return's month.  Filings without that return go.
    """
    after = F.add_months(F.trunc("date", "month"), 1)
    keyed = filings.withColumn("ticker", F.upper("stock_ticker")).withColumn("year_month", after)
    return keyed.join(returns, ["ticker", "year_month"]).select(
        *filings.columns,
        (F.col("month_return") > 0).cast("double").alias("label"),
        F.last_day("year_month").alias("known_from"),
    )


def text_changes(reports: DataFrame) -> DataFrame:
    """Compare each company's reports with the one before: cosine of their word counts.

    ``reports`` has ``cik``, ``accession_number``, ``filing_date`` and ``text``; those without
    words are skipped.  Every report hands its counts to its own comparison and to the next
    one's, so the two texts meet word by word and no company's reports gather in one task.
    """
    worded = reports.where(F.col("text").rlike(r"\p{L}"))
    in_order = Window.partitionBy("cik").orderBy("filing_date", "accession_number")
    order = worded.select(
        "cik",
        "filing_date",
        "accession_number",
        F.lag("accession_number").over(in_order).alias("previous_accession_number"),
    ).where("previous_accession_number is not null")
    sides = F.explode(
        F.array(
            F.struct(F.col("accession_number").alias("report"), F.lit(1).alias("new"), F.lit(0).alias("old")),
            F.struct(F.col("previous_accession_number").alias("report"), F.lit(0).alias("new"), F.lit(1).alias("old")),
        )
    )
    wanted = order.select(F.col("accession_number").alias("compared"), sides.alias("side")).select("compared", "side.*")
    texts = worded.select(F.col("accession_number").alias("report"), words(F.col("text")).alias("words"))
    counts = (
        texts.join(wanted, "report")
        .select("compared", "new", "old", F.explode("words").alias("word"))
        .groupBy("compared", "word")
        .agg(F.sum("new").cast("double").alias("a"), F.sum("old").cast("double").alias("b"))
    )
    cosine = F.sum(F.col("a") * F.col("b")) / F.sqrt(F.sum(F.col("a") ** 2) * F.sum(F.col("b") ** 2))
    likeness = counts.groupBy(F.col("compared").alias("accession_number")).agg(cosine.alias("similarity"))
    return order.join(likeness, "accession_number")


def word_vectors(texts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace ``text`` by ``features``, its word counts scaled to length one, and give the vocabulary.

    A text without words is a vector of zeros.
    """
    counted = texts.withColumn("words", words(F.col("text"))).drop("text")
    vocabulary = sorted(r[0] for r in counted.select(F.explode("words")).distinct().toLocalIterator())
    counter = CountVectorizerModel.from_vocabulary(vocabulary or [""], inputCol="words", outputCol="counts")
    scaled = Normalizer(p=2.0, inputCol="counts", outputCol="features").transform(counter.transform(counted))
    return scaled.drop("words", "counts"), vocabulary


def fit_words(examples: DataFrame, n: int) -> LogisticRegressionModel:
    """Weights w and a free intercept that minimise half the sum of w² plus the summed log loss of ``n`` examples."""
    fit = LogisticRegression(regParam=1.0 / n, standardization=False, family="binomial", tol=1e-11, maxIter=1000)
    return fit.fit(examples)


@dataclass(frozen=True)
class FoldResult:
    """Figures of one fold, and the probability of each of its test filings (none where training lacks a label)."""

    scores: tuple
    predictions: DataFrame | None


def validate_in_time(examples: DataFrame, keys: list[str], n_splits: int = 5) -> list[FoldResult]:
    """Train on the past and test on the next block of dates; the folds run side by side.

    ``examples`` has ``date``, ``known_from``, ``label`` and ``features``.  Too few dates for the
    splits give no fold.
    """
    segments = date_segments(examples, n_splits).where("t > 0 and segment > 0").groupBy("segment")
    spans = segments.agg(F.min("date").alias("first"), F.max("date").alias("last")).collect()
    if not spans:
        return []
    run = inheritable_thread_target(examples.sparkSession)(
        lambda span: _fold(examples, keys, span.segment - 1, span["first"], span["last"])
    )
    with ThreadPool(n_splits) as pool:
        return pool.map(run, sorted(spans))


def _fold(examples: DataFrame, keys: list[str], fold: int, first: date, last: date) -> FoldResult:
    train = examples.where(F.col("known_from") < F.lit(first))
    test = examples.where(F.col("date").between(F.lit(first), F.lit(last)))
    gains, n_train = train.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if gains in (0, n_train):
        return FoldResult((fold, n_train, test.count(), None, None, None), None)
    margin = vector_to_array("rawPrediction")[1]
    scored = fit_words(train, n_train).transform(test).select(
        F.lit(fold).alias("fold"),
        *keys,
        "date",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.log1p(F.exp(F.when(F.col("label") == 1, -margin).otherwise(margin))).alias("loss"),
    )
    usual = int(2 * gains > n_train)
    figures = scored.agg(
        F.count("*"),
        F.avg(((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double")),
        F.avg((F.col("label") == usual).cast("double")),
        F.avg("loss"),
    ).first()
    return FoldResult((fold, n_train, *figures), scored.drop("loss"))
