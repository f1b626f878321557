"""Filter interaction audit: what each quality filter removes, in every order of applying them.

Documents that fail a filter are kept as a sorted list of their ids, one list
for each filter, part of the corpus and range of ids.  A merge of the lists
gallops from stretch to stretch of ids and adds up the sizes of their unions and
differences.  Those sizes answer every order at once, so the texts are read once
however many orders there are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import read_table
from courtside.storage import staged

#: A range has two to this power ids; a merge holds the lists of one part and range in memory.
RANGE_BITS = 18


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails, by the filter's letter."""
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def gallop(ids: np.ndarray, start: int, bound: int) -> int:
    """Place of the first id above ``bound`` at or after ``start``: strides double until they pass it."""
    stride = 1
    while start + stride < len(ids) and ids[start + stride] <= bound:
        stride *= 2
    return start + int(np.searchsorted(ids[start : start + stride + 1], bound, side="right"))


def stretches(lists: list[np.ndarray], step: int = 1 << 14) -> Iterator[list[np.ndarray]]:
    """Cuts ascending lists at common ids, so that no piece is longer than ``step``."""
    places = [0] * len(lists)
    while any(at < len(ids) for at, ids in zip(places, lists)):
        bound = min(ids[min(at + step, len(ids)) - 1] for at, ids in zip(places, lists) if at < len(ids))
        ends = [gallop(ids, at, bound) for at, ids in zip(places, lists)]
        yield [ids[at:end] for at, end, ids in zip(places, ends, lists)]
        places = ends


def merged_sizes(failing: list[np.ndarray], marked: list[np.ndarray]) -> np.ndarray:
    """Sizes for every filter and every set of filters applied before it.

    ``found[f, before]`` holds how many ids are in list ``f`` but in none of the
    lists of the bit set ``before``, how many are in any of them or ``f``, and
    how many of the first kind are in each list of ``marked``.
    """
    n = len(failing)
    found = np.zeros((n, 1 << n, 2 + len(marked)), np.int64)
    for pieces in stretches(failing + marked):
        lists, marks = pieces[:n], pieces[n:]
        union = {0: np.empty(0, np.int64)}
        for before in range(1 << n):
            if before:
                last = before.bit_length() - 1
                union[before] = np.union1d(union[before ^ 1 << last], lists[last])
            for f in range(n):
                if not before >> f & 1:
                    new = np.setdiff1d(lists[f], union[before], assume_unique=True)
                    hits = [np.isin(new, mark, assume_unique=True).sum() for mark in marks]
                    found[f, before] += [len(new), len(new) + len(union[before]), *hits]
    return found


def filter_interactions(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """What every filter removes at every step of every order, by part of the corpus.

    The filters are those of ``text_filters`` and ``E``, which a document fails
    if a smaller id anywhere in the table has the same text.  Returns a row for
    each ``part``, ``filter_order`` and ``step`` with the documents of the part
    that are ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail
    it but were gone before), its ``unique_fails`` (they fail no other filter),
    the removed ones that ``labels`` marks as good or toxic (``good_lost``,
    ``toxic_lost``), and ``shapley``, what the filter removes summed over all orders.

    A null text counts as empty, as does a null part.  Ids are whole numbers; a
    null id comes before all others.  Rows of one part with the same id count as
    one document, which fails what any of them fails.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    number = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(-(1 << 63)))
    own = text_filters(text)
    letters = [*own, "E"]
    rows = docs.select(
        number(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(own.values())), F.lit(0)).alias("fails"),
    )
    rows = staged(spark, rows, "filter-failures")
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    marks = labels.groupBy(number(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    judged = (
        rows.drop("digest")
        .join(first, "id", "left")
        .join(marks, "id", "left")
        .select(
            "part",
            F.shiftright("id", RANGE_BITS).alias("range"),
            "id",
            (F.col("fails") + F.when(F.col("first"), 0).otherwise(1 << len(own))).alias("fails"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )

    def sizes(frame: pd.DataFrame) -> pd.DataFrame:
        ids, fails = frame["id"].to_numpy(), frame["fails"].to_numpy()
        failing = [np.unique(ids[fails >> f & 1 == 1]) for f in range(len(letters))]
        marked = [np.unique(ids[frame[name].to_numpy()]) for name in ("good", "toxic")]
        found = merged_sizes(failing, marked)
        f, before = np.array([(f, b) for f in range(len(letters)) for b in range(1 << len(letters)) if not b >> f & 1]).T
        counts = pd.DataFrame(found[f, before], columns=["removed", "gone", "good_lost", "toxic_lost"])
        return counts.assign(part=frame["part"].iloc[0], n=len(np.unique(ids)), filter=f, before=before)

    counts = ["n", "removed", "gone", "good_lost", "toxic_lost"]
    schema = "part string, filter int, before int, " + ", ".join(f"{c} long" for c in counts)
    ranges = judged.groupBy("part", "range").applyInPandas(lambda frame: sizes(frame), schema)
    total = ranges.groupBy("part", "filter", "before").agg(*(F.sum(c).alias(c) for c in counts))

    # One row a step of an order, for each part: 600 with five filters.
    steps = [
        ("".join(letters[f] for f in order), i + 1, f, sum(1 << g for g in order[:i]), (1 << len(order)) - 1 - (1 << f))
        for order in itertools.permutations(range(len(letters)))
        for i, f in enumerate(order)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, filter int, before int, others int")
    orders = steps.groupBy("filter", "before", "others").agg(F.collect_list(F.struct("filter_order", "step")).alias("at"))
    weighed = total.join(F.broadcast(orders), ["filter", "before"])
    each = weighed.groupBy("part", "filter").agg(
        F.max(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.max(F.when(F.col("before") == F.col("others"), F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * F.size("at")).alias("shapley"),
    )
    return weighed.join(each, ["part", "filter"]).select("*", F.inline("at")).select(
        "part",
        "filter_order",
        "step",
        (F.col("n") - F.col("gone")).alias("kept"),
        "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the five filters on all stored documents, by source."""
    return filter_interactions(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
