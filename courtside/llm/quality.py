"""Quality classifier by positive-unlabelled learning.

Trusted texts are the positives; the web text around them is a mixture of good
and bad that carries no labels.  The classifier minimises the non-negative
unbiased risk of that setting: the risk on the mixture, less the share that the
positives in it account for, never below zero.  The share of good text (the
class prior) is estimated from an audit of labelled rows.

A text is described by hashed character n-grams and by shares that tell how it
is laid out.  Texts whose letters make no words are rare in a sample of the web,
so some texts of the mixture are joined by a copy with its letters dealt out
anew; the prior is lowered to match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.langid import document_fold
from courtside.llm.ngrams import letters, ngram_counts
from courtside.sources.tables import read_table

#: Classes of signs counted in a text; everything that falls in none of them is the last.
SIGN_CLASSES = ("Lu", "Ll", "Lo", "N", "Z", ".,;:'\"-", "!?", "|", "other")

#: Buckets of the hashed character n-grams, as a power of two.
NGRAM_BITS = 8
#: One text of the mixture in so many also gives a copy with its letters dealt out anew.
SCRAMBLED_ONE_IN = 3


@cache
def _class_table() -> np.ndarray:
    table = np.full(0x110000, len(SIGN_CLASSES) - 1, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        for i, name in enumerate(SIGN_CLASSES[:5]):
            if kind.startswith(name):
                table[code] = i
    for i, signs in enumerate(SIGN_CLASSES[5:8], 5):
        table[[ord(c) for c in signs]] = i
    table[[9, 10, 13]] = SIGN_CLASSES.index("Z")
    return table


def text_features(text: str | None) -> np.ndarray:
    """Layout and character n-grams of a whole text."""
    counts = ngram_counts(letters(text), NGRAM_BITS)
    return np.r_[layout_features(text), np.sqrt(counts / counts.sum())]


def scrambled(text: str | None) -> str:
    """The text with its letters in random order; all other signs keep their places."""
    signs = np.array(list(text or ""), dtype=object)
    places = np.flatnonzero([sign.isalpha() for sign in signs])
    signs[places] = signs[np.random.default_rng(len(signs)).permutation(places)]
    return "".join(signs)


def layout_features(text: str | None) -> np.ndarray:
    """Shares that describe how a whole text is laid out; all zero but the first for an empty text."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return np.r_[1.0, np.zeros(2 * (len(SIGN_CLASSES) + 5))]
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    signs = np.bincount(_class_table()[codes], minlength=len(SIGN_CLASSES)) / len(codes)
    pairs = list(zip(words, words[1:]))
    lines = text.count("\n") + 1
    shares = np.r_[
        signs,
        sum(a == b for a, b in pairs) / n,
        1.0 - len(set(pairs)) / max(1, len(pairs)),
        1.0 - len(set(words)) / n,
        min(1.0, len(text) / n / 30.0),
        min(1.0, lines / n),
    ]
    return np.r_[0.0, shares, np.sqrt(shares)]


@dataclass
class QualityModel:
    """Logistic weights over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[np.ones(len(features)), (features - self.mean) / self.scale]
        return 1.0 / (1.0 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def train_pu(positives: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.03, l2: float = 1e-3) -> QualityModel:
    """Weights that minimise the non-negative unbiased risk, by Adam on all rows at once."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.c_[np.ones(len(x)), (x - mean) / scale] for x in (positives, unlabelled))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda s: 1.0 / (1.0 + np.exp(-np.clip(s, -30, 30)))
    softplus = lambda s: np.logaddexp(0.0, s)
    for t in range(1, rounds + 1):
        sp, su = p @ w, u @ w
        taken_for_bad = softplus(su).mean() - prior * softplus(sp).mean()
        g_bad = u.T @ sigmoid(su) / len(u) - prior * (p.T @ sigmoid(sp)) / len(p)
        if taken_for_bad >= 0:
            g = g_bad - prior * (p.T @ sigmoid(-sp)) / len(p)
        else:  # the estimate has gone below what a risk can be: step back
            g = -g_bad
        g = g + l2 * np.r_[0.0, w[1:]]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, w, prior)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    may_learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 6000,
) -> QualityModel:
    """Fits the classifier on the rows for which ``may_learn`` (over the id) holds.

    The class prior is the share of label 1 among all those labelled rows.  At
    most ``sample_rows`` trusted texts and as many unlabelled ones are used
    whole, the first in the order of a hash of their ids.  With no positive or
    no text at all, every text scores the prior.
    """
    known = labels.filter(may_learn & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    good, audited = known.agg(F.sum((F.col("label") == 1).cast("long")), F.count("*")).first()
    prior = min(0.99, max(0.01, (good or 0) / audited)) if audited else 0.5

    order = [F.xxhash64("id"), F.col("id")]
    trusted = known.filter("label = 1").select("id").distinct().orderBy(*order).limit(sample_rows)
    mixture = docs.filter(may_learn).select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id", F.lit(1)), "id").limit(sample_rows)
    chosen = trusted.withColumn("kind", F.lit("trusted")).unionByName(mixture.withColumn("kind", F.lit("mixture")))
    copied = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(SCRAMBLED_ONE_IN)) == 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "kind": frame["kind"], "x": [text_features(t) for t in frame["text"]]})
            copied = frame[(frame["kind"] == "mixture") & frame["copied"]]
            yield pd.DataFrame({"id": copied["id"], "kind": "scrambled", "x": [text_features(scrambled(t)) for t in copied["text"]]})

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = texts.select("id", "kind", copied.alias("copied"), "text")
    rows = rows.mapInPandas(featurise, f"id {id_type}, kind string, x array<float>").collect()
    rows.sort(key=lambda r: (r.kind, r.id))
    p, u, noise = (np.array([r.x for r in rows if r.kind == kind], np.float32) for kind in ("trusted", "mixture", "scrambled"))
    if not len(p) or not len(u):
        width = len(text_features(None))
        return QualityModel(np.zeros(width), np.ones(width), np.r_[np.log(prior / (1 - prior)), np.zeros(width)], prior)
    return train_pu(p, np.concatenate([u, noise]) if len(noise) else u, prior * len(u) / (len(u) + len(noise)))


def quality_scores(spark: SparkSession, docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) in place of any column of that name; null counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            features = np.array([text_features(t) for t in batch]).reshape(len(batch), -1)
            yield pd.Series(shared.value.score(features) if len(batch) else [], dtype=float)

    return docs.withColumn("score", score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = document_fold(5) == 0
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return quality_scores(spark, docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
