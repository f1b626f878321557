"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every text that may be learnt from.  The
weights are trained with follow-the-regularised-leader and elastic-net
penalties on a bounded sample of labelled texts, then one temperature is chosen
on texts left out of the fit, so that the score reads as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.ngrams import letters, ngram_counts
from courtside.sources.tables import read_table

#: The language given to texts without any letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights by bucket and language, with the inverse document frequencies they apply to."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bits: int
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        codes = letters(text)
        if not self.languages or (codes == 32).all():
            return UNDETERMINED, 0.0
        buckets, values = tf_idf(ngram_counts(codes, self.bits), self.idf)
        p = softmax(values @ self.weights[buckets] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur and their damped counts times rarity, of length 1."""
    buckets = np.flatnonzero(counts)
    values = np.log1p(counts[buckets]) * idf[buckets]
    return buckets, values / (np.linalg.norm(values) or 1.0)


def document_frequencies(texts: DataFrame, bits: int) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each bucket occurs; one row a bucket reaches the driver."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(1 << bits, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                total += ngram_counts(letters(text), bits) > 0
                n += 1
        yield pd.DataFrame({"bucket": np.r_[-1, np.arange(1 << bits)], "n": np.r_[n, total]})

    rows = texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = np.zeros((1 << bits) + 1, np.int64)
    for bucket, n in rows:
        found[bucket] = n
    return int(found[-1]), found[:-1]


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_buckets: int,
    n_labels: int,
    epochs: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Multinomial weights by follow-the-regularised-leader with elastic-net penalties."""
    z, n = np.zeros((n_buckets, n_labels)), np.zeros((n_buckets, n_labels))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            buckets, values = rows[i]
            w = weights(buckets)
            error = softmax(values @ w)
            error[labels[i]] -= 1.0
            g = values[:, None] * error
            step = (np.sqrt(n[buckets] + g * g) - np.sqrt(n[buckets])) / alpha
            z[buckets] += g - step * w
            n[buckets] += g * g
    return weights(slice(None))


def calibrated_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which left-out labels are likeliest."""
    grid = np.geomspace(0.05, 5.0, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(
    docs: DataFrame,
    may_learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    bits: int = 13,
    sample_rows: int = 3000,
) -> LanguageModel:
    """Fits the classifier on the rows of ``docs`` for which ``may_learn`` holds.

    Rare buckets are weighed by counts over all those rows; the weights are
    fitted on at most ``sample_rows`` whole labelled texts, the first in the
    order of a hash of their ids.  Rows without text or language teach nothing.
    Without any labelled text the model knows no language.
    """
    usable = docs.filter(may_learn & F.col(text_col).isNotNull())
    total, frequency = document_frequencies(usable.select(F.col(text_col).alias("text")), bits)
    idf = np.log((1.0 + total) / (1.0 + frequency)) + 1.0

    sample = (
        usable.filter(F.col(lang_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = usable.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [tf_idf(ngram_counts(letters(t), bits), idf) for t in frame["text"]]
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "lang": frame["lang"],
                    "buckets": [b.astype(np.int32) for b, _ in found],
                    "vals": [v.astype(np.float32) for _, v in found],
                }
            )

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang string, buckets array<int>, vals array<float>"
    rows = texts.join(F.broadcast(sample), "id").select("id", "lang", "text").mapInPandas(featurise, schema).collect()
    rows.sort(key=lambda r: r.id)
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << bits, 0)), bits)
    features = [(np.array(r.buckets, np.int64), np.array(r.vals, float)) for r in rows]
    labels = np.array([languages.index(r.lang) for r in rows])
    left_out = np.arange(len(rows)) % 5 == 4
    fit = [i for i in range(len(rows)) if not left_out[i]]
    weights = train_ftrl([features[i] for i in fit], labels[fit], 1 << bits, len(languages))
    model = LanguageModel(languages, idf, weights, bits)
    if left_out.any():
        scores = np.array([features[i][1] @ weights[features[i][0]] for i in np.flatnonzero(left_out)])
        model.temperature = calibrated_temperature(scores, labels[left_out])
    return model


def with_language(spark: SparkSession, docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``prediction``, a struct of ``lang_pred`` and ``score``.

    Only the text is read.  Null texts and texts without letters get ``und``
    and a score of 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    return docs.withColumn("prediction", predict(F.col(text_col)))


def document_fold(folds: int, id_col: str = "doc_id") -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the last third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = document_fold(3) == 1
    model = train_language_model(docs, ~held_out)
    return with_language(spark, docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "prediction.lang_pred", "prediction.score"
    )
