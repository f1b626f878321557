"""Language-model scores of whole texts.

Every token of the training texts is counted.  The most frequent words are
classes of their own, the others share classes by a hash of the word.  A
log-bilinear model gives the probability of a token's class after the two before
it (``bilinear``); within a shared class, a word's count gives the rest, so the
probabilities of all words, unseen ones included, add up to 1.

Counts of the most frequent words go to every task; their number is fixed.  The
counts of all other words stay in a table and are joined, and none of those
words can make up more than a small share of all tokens.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.bilinear import BilinearModel, Scorer, Trainer
from courtside.llm.langid import document_fold
from courtside.sources.tables import read_table
from courtside.storage import staged

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
#: Tokens worked on at once.
BLOCK_TOKENS = 1 << 17


def word_blocks(text: str | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words of a whole text with A-Z lower-cased, in blocks cut at blanks."""
    data = (text or "").encode("utf-8", "replace")
    at = 0
    while at < len(data):
        blank = _BLANK.search(data, at + size)
        end = blank.start() if blank else len(data)
        yield data[at:end].lower().split()
        at = end


@dataclass
class Vocabulary:
    """What is known of words: token counts, and the class each belongs to.

    Class 0 is the end of a text.  ``counts``, ``classes`` and ``within`` (the
    log10 share of a word in its class) are those of the frequent words in
    ``places``; place 0 is the end.  ``share`` and ``sizes`` are by class: its
    share of all tokens, and the counts of its words, each raised by one, with
    one more for all words that never occurred.  Classes from ``own`` on are shared.
    """

    places: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    within: np.ndarray
    share: np.ndarray
    sizes: np.ndarray
    own: int
    tokens: int
    distinct: int

    def shared_class(self, word: bytes) -> int:
        return self.own + zlib.crc32(word) % (len(self.share) - self.own)

    def streams(self, texts: pd.Series, note: Callable = lambda *found: None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Classes of all texts in a row, with the number of the text of each.

        Two starts come before every text and an end after it.  Blocks begin
        with the last two of the one before.  ``note`` is told of each piece of
        a text: its number, the places of its words (-1 for rarer ones), and
        the rarer words with their classes.
        """
        start = np.full(2, len(self.share), np.int32)
        stream, owner, size = [start], [np.zeros(2, np.int64)], 0
        for row, text in enumerate(texts):
            coded = [start]
            for words in itertools.chain(word_blocks(text), [None]):
                if words is None:
                    places, classes, rare = np.zeros(1, np.int32), np.zeros(1, np.int32), []
                else:
                    places = np.fromiter(map(self.places.get, words, itertools.repeat(-1)), np.int32, len(words))
                    classes = self.classes[places]
                    rare = [words[i] for i in np.flatnonzero(places < 0)]
                    classes[places < 0] = [self.shared_class(word) for word in rare]
                note(row, places, rare, classes[places < 0])
                coded.append(classes)
                if size + sum(map(len, coded)) >= BLOCK_TOKENS or words is None:
                    stream += coded
                    owner.append(np.full(sum(map(len, coded)), row))
                    size, coded = size + len(owner[-1]), []
                if size >= BLOCK_TOKENS:
                    whole, rows = np.concatenate(stream), np.concatenate(owner)
                    yield whole, rows
                    stream, owner, size = [whole[-2:]], [rows[-2:]], 0
        if size:
            yield np.concatenate(stream), np.concatenate(owner)


def count_words(texts: DataFrame, distinct: int = 200_000) -> DataFrame:
    """``word`` and ``n``, how often it occurs in column ``text`` of all rows."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame["text"]:
                for words in word_blocks(text):
                    total.update(words)
                    if len(total) > distinct:  # bounded memory; Spark adds up what tasks hand over
                        yield pd.DataFrame({"word": list(total), "n": list(total.values())})
                        total.clear()
        if total:
            yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, texts: int, frequent: int, own: int, shared: int) -> Vocabulary:
    """Sums up a table of word counts.

    Words that make up at least one in ``frequent`` tokens go into the
    vocabulary; the first ``own`` of them get a class each, all other words
    share ``shared`` classes.
    """
    sums = counts.groupBy((F.crc32("word") % shared).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    n, words = np.zeros(shared, np.int64), np.zeros(shared, np.int64)
    for row in sums:
        n[row["class"]], words[row["class"]] = row.n, row.words
    tokens, distinct = int(n.sum()) + texts, int(words.sum()) + (texts > 0)
    # No more than ``frequent`` words can hold that share of the tokens each.
    head = sorted(counts.filter(F.col("n") * frequent >= tokens).collect(), key=lambda row: (-row.n, row.word))
    alone = min(own, len(head))
    for row in head[:alone]:
        n[zlib.crc32(row.word) % shared] -= row.n
        words[zlib.crc32(row.word) % shared] -= 1

    head_counts = np.array([texts, *(row.n for row in head)], np.int64)
    places = {bytes(row.word): i + 1 for i, row in enumerate(head)}
    classes = np.array([i if i <= alone else alone + 1 + zlib.crc32(w) % shared for w, i in [(b"", 0), *places.items()]], np.int32)
    share = np.concatenate([head_counts[: alone + 1] + 1.0, n + 1.0])
    within = np.zeros(len(head_counts))
    rest = classes > alone
    sizes = np.r_[np.ones(alone + 1), n + words + 1.0]
    within[rest] = np.log10((head_counts[rest] + 1) / sizes[classes[rest]])
    return Vocabulary(places, head_counts, classes, within, share / share.sum(), sizes, alone + 1, tokens, distinct)


def train_bilinear(spark: SparkSession, texts: DataFrame, vocabulary: Vocabulary, size: int) -> BilinearModel:
    """Trains over column ``text`` of all rows: a copy of the model in each task, averaged by tokens read."""
    model = BilinearModel.from_frequencies(vocabulary.share, size)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = shared.value
        trainer, read = Trainer(model, vocabulary.share), 0
        for frame in frames:
            for stream, _ in vocabulary.streams(frame["text"]):
                trainer.learn(stream)
                read += len(stream) - 2
        if read:
            rows = trainer.model.tables().astype(np.float64) * read
            yield pd.DataFrame({"row": np.arange(len(rows)), "n": read, "v": list(rows)})

    tables = texts.select("text").mapInPandas(learn, "row int, n long, v array<double>").groupBy("row")
    rows = tables.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("v")[i]) for i in range(size + 1))).alias("v")).collect()
    if not rows:
        return model
    return BilinearModel.from_tables(np.array([np.array(row.v) / row.n for row in sorted(rows, key=lambda row: row.row)]))


def score_texts(
    spark: SparkSession,
    docs: DataFrame,
    may_learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = 1 << 20,
    own: int = 480,
    shared: int = 32,
    size: int = 16,
) -> DataFrame:
    """Log10 probability of every text under a model of the rows for which ``may_learn`` holds.

    Tokens are the words of a text, with A-Z lower-cased, and one end.  Returns
    a row a document with ``id_col``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (by counts alone, each
    token for itself, add-one smoothed) and ``score`` (by the model).

    A null text counts as empty and holds the end alone.  Rows that share an id
    are scored each.  Without training texts every token is unseen.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learnt = docs.filter(may_learn).select(F.col(text_col).alias("text"))
    counts = staged(spark, count_words(learnt), "word-counts")
    vocabulary = build_vocabulary(counts, learnt.count(), frequent, own, shared)
    model = train_bilinear(spark, learnt, vocabulary, size)
    known = spark.sparkContext.broadcast((vocabulary, model))
    total = vocabulary.tokens + vocabulary.distinct + 1

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = known.value
        scorer = Scorer(model)
        log_counts, log_sizes = np.log10((vocabulary.counts + 1) / total), np.log10(vocabulary.sizes)
        for frame in frames:
            sums = np.zeros((len(frame), 4))  # tokens, known tokens, base score, score
            rarer = [Counter() for _ in range(len(frame))]

            def note(row: int, places: np.ndarray, rare: list[bytes], classes: np.ndarray) -> None:
                common = places[places >= 0]
                base = log_counts[common].sum() - len(rare) * math.log10(total)
                within = vocabulary.within[common].sum() - log_sizes[classes].sum()
                sums[row] += len(places), (vocabulary.counts[common] > 0).sum(), base, within
                rarer[row].update(rare)

            for stream, rows in vocabulary.streams(frame["text"], note):
                found = scorer.log_probabilities(stream) / math.log(10)
                sums[:, 3] += np.bincount(rows[2:], found, len(frame))
            counted = dict(zip(("n_tokens", "n_known"), sums[:, :2].T.astype(np.int64)))
            rarer = [[{"word": word, "times": times} for word, times in words.items()] for words in rarer]
            yield pd.DataFrame({"id": frame["id"], **counted, "base_score": sums[:, 2], "score": sums[:, 3], "rarer": rarer})

    schema = (
        f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, "
        "rarer array<struct<word binary, times long>>"
    )
    found = staged(spark, texts.mapInPandas(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # What the rarer words lack so far is the log of their own counts; unseen words have none to add.
    gain = F.sum(F.col("times") * F.log10(F.col("n") + 1.0))
    counted = found.select("row", F.inline("rarer")).join(counts, "word").groupBy("row").agg(F.sum("times").alias("times"), gain.alias("gain"))
    more = lambda name, column: (F.col(name) + F.coalesce(F.col(column), F.lit(0))).alias(name)
    return found.join(counted, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        more("n_known", "times"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        more("base_score", "gain"),
        more("score", "gain"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents, learnt from six sevenths of them; ``held_out`` marks the rest."""
    held_out = document_fold(7) == 2
    scores = score_texts(spark, read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
