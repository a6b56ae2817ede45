"""Paragraph text of filing bodies and tone scoring.

Extraction is done with Java regular expressions in the JVM: script and style
blocks are removed, paragraphs are taken from each opening ``<p>`` tag to the
first closing tag, next opening tag or end of the body, and tags are stripped.
Character references are decoded in Python (``html.unescape``), since Spark has no
built-in for named HTML entities.  Only the different references of a text go there,
never the text, so the workers' memory does not depend on the length of the filings.

The built-in scorer counts lexicon words among the first 512 words of a text and
turns the counts into three class logits; a pretrained classifier can replace it
through :func:`classify_texts`.  Lexicon scores are not those of a neural model.
"""

from __future__ import annotations

import html as _html
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.functions.numeric import softmax_difference
from alphaloom.functions.text import strip_ws

# Script and style elements, whose content is not text.
_SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
# A paragraph begins after an opening p tag.
_OPENING = r"(?i)<p(?=[\s/>])[^>]*>"
# It ends before a closing p tag, the next opening p tag (even one cut off), or with the body.
_BEYOND = r"(?is)(?:</p\s*>|<p(?=[\s/>])).*"
_TAG = r"(?s)<[^>]*>"
# What ``html.unescape`` takes for a character reference.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
# White space (all of Unicode's) but for blanks.  The first class rules out most characters at once.
_WIDE = r"[[^ -~]&&[\x09-\x0D\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]]"
_WORD = r"\p{L}+"

# Class order of the three logits.
CLASSES = ("negative", "positive", "neutral")
MAX_WORDS = 512


@F.pandas_udf(T.ArrayType(T.StringType()))
def unescape_html(references: pd.Series) -> pd.Series:
    """Decode arrays of named and numeric character references."""
    return references.map(lambda found: [_html.unescape(r) for r in found])


def decode_references(texts: DataFrame, column: str) -> DataFrame:
    """Replace every character reference in a text column by its characters."""
    found = F.regexp_extract_all(column, F.lit(_REFERENCE), F.lit(0))
    step = texts.withColumn("__found", found).withColumn("__kinds", F.array_distinct("__found"))
    step = step.withColumn("__decoded", unescape_html("__kinds"))
    decoded = F.transform("__found", lambda r: F.get("__decoded", F.array_position("__kinds", r).cast("int") - 1))
    between = F.split(column, _REFERENCE, -1)
    whole = F.array_join(F.zip_with(between, decoded, lambda text, r: F.concat(text, F.coalesce(r, F.lit("")))), "")
    return step.withColumn(column, F.when(F.size("__found") > 0, whole).otherwise(F.col(column))).drop("__found", "__kinds", "__decoded")


def latest_bodies(docs: DataFrame) -> DataFrame:
    """Per url, the status-200 fetch with the latest fetched_at (ties: the longer body)."""
    ok = docs.filter(F.col("status") == 200)
    best = ok.groupBy("url").agg(
        F.max(F.struct("fetched_at", F.length("html").alias("n"), "html")).alias("b")
    )
    return best.select("url", F.col("b.fetched_at").alias("fetched_at"), F.col("b.html").alias("html"))


def paragraph_text(bodies: DataFrame) -> DataFrame:
    """Paragraph text per body: tags removed, entities decoded, white space collapsed."""
    body = F.regexp_replace(F.coalesce(F.col("html"), F.lit("")), _SCRIPT_STYLE, " ")
    step = bodies.select("url", "fetched_at", F.split(body, _OPENING, -1).alias("parts"))
    # The first part stands before any paragraph.
    paras = F.slice("parts", F.lit(2), F.size("parts") - 1)
    stripped = F.transform(paras, lambda p: F.regexp_replace(F.regexp_replace(p, _BEYOND, ""), _TAG, ""))
    joined = step.select(
        "url", "fetched_at", F.array_join(stripped, " ").alias("text"), (F.size("parts") - 1).cast("int").alias("n_paragraphs")
    )
    # Two simple passes take less than half the time of one for all runs but single blanks.
    text = F.trim(F.regexp_replace(F.regexp_replace("text", _WIDE, " "), "  +", " "))
    return decode_references(joined, "text").select("url", "fetched_at", text.alias("text"), "n_paragraphs")


def lexicon_arrays(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    """Positive and negative words of a lexicon."""
    rows = lexicon.select(F.upper(strip_ws("word")).alias("w"), F.lower(strip_ws("tone")).alias("t")).collect()
    pos = sorted({r.w for r in rows if r.t == "positive"})
    neg = sorted({r.w for r in rows if r.t == "negative"})
    return pos, neg


def tone_counts(texts: DataFrame, positive: list[str], negative: list[str], max_words: int = MAX_WORDS) -> DataFrame:
    """n_words (first ``max_words`` letter runs), n_positive and n_negative per text."""
    words = F.slice(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD), 0), 1, max_words)
    step = texts.select("url", F.transform(words, F.upper).alias("w"))
    # One constant string each keeps the plan small for lexicons of any length.
    pos, neg = (F.split(F.lit("\n".join(side)), "\n") for side in (positive, negative))

    def count(side):
        # The text's own tone words are found once, so that no word is looked up in the whole lexicon.
        own = F.array(F.array_intersect("w", side))
        return F.transform(own, lambda tone: F.size(F.filter("w", lambda x: F.array_contains(tone, x))))[0].cast("int")

    return step.select(
        "url", F.size("w").cast("int").alias("n_words"), count(pos).alias("n_positive"), count(neg).alias("n_negative")
    )


def tone_score(counts: DataFrame) -> DataFrame:
    """Three class logits (negative, positive, neutral) and softmax positive minus negative."""
    neutral = F.col("n_words") - F.col("n_positive") - F.col("n_negative")
    logits = F.array(
        F.log1p(F.col("n_negative").cast("double")),
        F.log1p(F.col("n_positive").cast("double")),
        F.log1p(neutral.cast("double")),
    )
    step = counts.select("url", logits.alias("logits"))
    return step.select("url", "logits", softmax_difference("logits", pos=1, neg=0).alias("sentiment"))


# ------------------------------------------------------------- pluggable scorers


class LexiconBatchScorer:
    """The lexicon scorer as a batch callable: texts -> (n, 3) logits.

    Used on the batch path when no pretrained model is supplied; it gives the same
    logits as :func:`tone_counts` followed by :func:`tone_score`.
    """

    def __init__(self, positive, negative, max_words: int = MAX_WORDS):
        import regex

        self.pos = frozenset(positive)
        self.neg = frozenset(negative)
        self.max_words = max_words
        self._word = regex.compile(r"\p{L}+")

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for i, t in enumerate(texts):
            words = self._word.findall(t or "")[: self.max_words]
            p = sum(1 for w in words if w.upper() in self.pos)
            n = sum(1 for w in words if w.upper() in self.neg)
            out[i] = (np.log1p(n), np.log1p(p), np.log1p(len(words) - p - n))
        return out


class OnnxToneScorer:
    """A supplied pretrained classifier: an ONNX model and a ``tokenizers`` JSON file.

    The model takes ``input_ids`` and ``attention_mask`` (int64) and returns class
    logits; texts are truncated to ``max_tokens`` word pieces.  ``class_order``
    names the model's classes so logits are reordered to negative, positive, neutral.
    """

    def __init__(self, model_path: str, tokenizer_path: str, max_tokens: int = 512, class_order=CLASSES):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.enable_truncation(max_tokens)
        self.tokenizer.enable_padding()
        self.order = [list(class_order).index(c) for c in CLASSES]

    def __call__(self, texts: list[str]) -> np.ndarray:
        enc = self.tokenizer.encode_batch([t or "" for t in texts])
        ids = np.array([e.ids for e in enc], dtype=np.int64)
        mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
        names = {i.name for i in self.session.get_inputs()}
        feed = {"input_ids": ids, "attention_mask": mask}
        logits = self.session.run(None, {k: v for k, v in feed.items() if k in names})[0]
        return np.asarray(logits, dtype=np.float64)[:, self.order]


class PieceToneScorer:
    """A small pretrained classifier over word pieces, supplied as two tables.

    A text is cut into pieces (longest match first, lower case, markers at both ends, at most
    ``max_tokens``).  The mean of the pieces' vectors passes one layer of tanh units, whose
    weighted sum gives the logits for negative, positive and neutral.
    """

    def __init__(self, pieces: list, vectors: list, biases: list, input_weights: list, output_weights: list, max_tokens: int = MAX_WORDS):
        from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

        self.vectors = np.array(vectors)
        self.biases = np.array(biases)
        self.input_weights = np.array(input_weights)
        self.output_weights = np.array(output_weights)
        self.most_pieces = max_tokens - 2
        vocabulary = {piece: i for i, piece in enumerate(pieces)}
        self.start, self.end = vocabulary["[CLS]"], vocabulary["[SEP]"]
        self.tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
        self.tokenizer.normalizer = normalizers.BertNormalizer(lowercase=True)
        self.tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def __call__(self, texts: list[str]) -> np.ndarray:
        # Every word gives a piece or more, so later words cannot be among the first pieces.
        heads = [" ".join((t or "").split(None, self.most_pieces)[: self.most_pieces]) for t in texts]
        found = [[self.start, *e.ids[: self.most_pieces], self.end] for e in self.tokenizer.encode_batch(heads)]
        means = np.array([self.vectors[ids].mean(axis=0) for ids in found])
        return np.tanh(means @ self.input_weights.T + self.biases) @ self.output_weights


def classify_texts(texts: DataFrame, make_scorer, batch_size: int = 32, words_read: int | None = None) -> DataFrame:
    """Class logits per text from a scorer built once per task, fed in batches.

    ``make_scorer`` is a zero-argument callable returning ``texts -> (n, 3) logits``;
    it runs on the executors so model weights load once per Python worker.  A scorer that
    reads only the first words of a text gets no more than ``words_read`` words parted by
    blanks, so that long texts do not fill its worker's memory.
    """
    text = F.col("text") if words_read is None else F.substring_index("text", " ", words_read)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()
        for s in batches:
            values = s.tolist()
            out = []
            for start in range(0, len(values), batch_size):
                out.extend(scorer(values[start : start + batch_size]).tolist())
            yield pd.Series(out, dtype=object)

    return texts.select("url", logits_udf(text).alias("logits"))
