"""Removal of repeated passages by prefix-free parsing and suffix order.

A rolling hash over the bytes of a text picks triggers, so chosen that every
string of ``length`` bytes holds one and equal strings hold the same one.  The
triggers cut each text into phrases that overlap by one byte less than
``length``, so each string of that length lies inside one phrase.

The distinct phrases are the dictionary, and where they stand is the parse.  Phrases
whose trigger occurs in one document alone are never built.  The others meet by
trigger, in the order of their documents.  The dictionary's suffixes are sorted
up to ``length`` bytes: equal neighbours in that order are the repeated strings,
and the parse tells the first document of each.  A task reads its phrases as a
stream and remembers only the distinct ones of the trigger at hand, so any
number of copies fits.  Texts equal to an earlier one are told by their digest
and take no part: every string of theirs is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.sources.tables import read_table
from courtside.storage import staged

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


#: Most strings that one phrase covers, and most that are sorted at once.
PHRASE_STRINGS, SORTED_STRINGS = 1 << 12, 1 << 20
#: Bits of a trigger's hash left out while looking for shared triggers; a phrase too many does no harm.
CHANCE_BITS = 16


def parse(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text: hash of the trigger, first start and number of starts of the strings it covers."""
    trigger = max(1, length // 2)
    window = length - trigger + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    best = _rolling(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), trigger)
    best ^= best >> np.uint64(29)
    best *= _FACTOR
    reach = 1
    while reach < window:  # smallest hash among the next ``reach`` starts
        step = min(reach, window - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    first = np.flatnonzero(np.r_[True, best[1:] != best[:-1]])
    count = np.diff(np.r_[first, len(best)])
    pieces = -(-count // PHRASE_STRINGS)  # a long run of one trigger, as in a text of one letter, is cut evenly
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + nth * PHRASE_STRINGS
    return best[first].view(np.int64), first, np.diff(np.r_[first, len(best)])


def _rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every ``size`` neighbours, put together from hashes of half the size."""
    if size == 1:
        return values * _FACTOR
    half = _rolling(values, size // 2)
    n = len(values) - size + 1
    power = np.uint64(pow(int(_FACTOR), size // 2, 1 << 64))
    found = half[:n] * power + half[size // 2 : size // 2 + n]
    return found * _FACTOR + values[size - 1 :] * np.uint64(7) if size % 2 else found


def first_documents(phrases: list[bytes], firsts: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in all phrases, one after the other, the first document with that string.

    ``firsts`` has the first document of each phrase.  Sorts the suffixes of all
    phrases by their first ``length`` bytes; equal neighbours are one string.
    """
    sizes = np.array([len(p) - length + 1 for p in phrases])
    text = np.frombuffer(b"".join(phrases), np.uint8)
    starts = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * (length - 1), sizes)
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[starts]).view(f"V{length}").ravel()
    _, equal = np.unique(suffixes.view(f"S{length}") if not (text == 0).any() else suffixes, return_inverse=True)
    least = np.full(equal.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, equal, np.repeat(firsts, sizes))
    return least[equal]


def repeated_runs(phrases: pd.DataFrame, known: int, length: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Runs of repeated strings in ``phrases``, and the distinct phrases of the last trigger.

    ``phrases`` is sorted by trigger and document; the first ``known`` rows
    have been judged before.  A run is ``id`` and its starts ``a`` to ``b``, the last not included.
    """
    code, dictionary = pd.factorize(phrases["phrase"])
    _, row = np.unique(code, return_index=True)
    firsts = first_documents(list(dictionary), phrases["id"].to_numpy()[row], length)
    size = np.array([len(p) - length + 1 for p in dictionary])
    offset = np.cumsum(size) - size

    new = phrases.iloc[known:]
    n = size[code[known:]]
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    repeated = firsts[np.repeat(offset[code[known:]], n) + place] < np.repeat(new["id"].to_numpy(), n)
    first, last = place == 0, np.r_[place[1:] == 0, True]
    a = np.flatnonzero(repeated & (first | ~np.r_[False, repeated[:-1]]))
    b = np.flatnonzero(repeated & (last | ~np.r_[repeated[1:], False]))
    at = np.repeat(np.arange(len(new)), n)[a]
    start = new["start"].to_numpy()[at]
    runs = pd.DataFrame({"id": new["id"].to_numpy()[at], "a": start + place[a], "b": start + place[b] + 1})
    kept = phrases.iloc[row]
    return runs, kept[kept["trigger"] == phrases["trigger"].iloc[-1]]


def small_frames(frames: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]


def with_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``copy``, true where a smaller ``id`` has the same ``data`` and null elsewhere."""
    digests = docs.select("id", F.sha2("data", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"))
    copies = digests.join(firsts, "digest").filter("id > first").select("id", F.lit(True).alias("copy"))
    return docs.join(staged(spark, copies, "text-copies"), "id", "left")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Starts of strings that a document with a smaller id has too: ``id`` and ``spans``, runs of starts ``a`` to ``b``.

    ``docs`` has whole-number ``id``, binary ``data`` and ``copy``; copies get no row.
    """

    def triggers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_frames(frames):
            own = [np.unique(parse(data, length)[0] >> CHANCE_BITS) for data in part["data"]]
            ids = np.repeat(part["id"].to_numpy(), [len(t) for t in own])
            yield pd.DataFrame({"id": ids, "trigger": np.concatenate(own)})

    by_trigger = Window.partitionBy("trigger").orderBy("id")
    elsewhere = F.lag("id").over(by_trigger).isNotNull() | F.lead("id").over(by_trigger).isNotNull()
    found = docs.filter("copy is null").select("id", "data").mapInPandas(triggers, "id long, trigger long").select("id", "trigger", elsewhere.alias("shared"))
    wanted = found.filter("shared").groupBy("id").agg(F.collect_list("trigger").alias("shared"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_frames(frames):
            triggers, starts, phrases, counts = [], [], [], []
            for data, shared in zip(part["data"], part["shared"]):
                trigger, start, n = parse(data, length)
                own = np.isin(trigger >> CHANCE_BITS, shared if shared is not None else [])
                triggers.append(trigger[own])
                starts.append(start[own])
                counts.append(int(own.sum()))
                phrases += [data[a : a + k + length - 1] for a, k in zip(start[own].tolist(), n[own].tolist())]
            ids = np.repeat(part["id"].to_numpy(), counts)
            columns = {"id": ids, "trigger": np.concatenate(triggers), "start": np.concatenate(starts), "phrase": phrases}
            yield pd.DataFrame(columns)

    # The same rows and columns meet the spans later, so that the texts are shuffled once for both joins.
    phrases = docs.join(wanted, "id", "left").mapInPandas(cut, "id long, trigger long, start int, phrase binary")

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = None
        for frame in frames:
            block = frame["phrase"].map(len).cumsum() // SORTED_STRINGS
            for _, part in frame.groupby(block):
                rows = part if known is None else pd.concat([known, part], ignore_index=True)
                runs, known = repeated_runs(rows, len(rows) - len(part), length)
                yield runs

    met = phrases.repartition("trigger").sortWithinPartitions("trigger", "id")
    return met.mapInPandas(judge, "id long, a int, b int").groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def without_repeats(
    spark: SparkSession, docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the bytes that an earlier document has in a string of ``length`` bytes.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``kept``, the remaining bytes.  Matches are judged on the texts
    as given and never cross documents.  Null counts as an empty text; texts
    shorter than ``length`` keep everything.  Ids are unique whole numbers.
    """
    data = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("data"))
    data = with_copies(spark, data)
    spans = repeated_spans(data, length)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, data, copy, spans in zip(frame["id"], frame["data"], frame["copy"], frame["spans"]):
                change = np.zeros(len(data) + 1, np.int64)
                if copy and len(data) >= length:
                    change[[0, -1]] = 1, -1
                for span in spans if spans is not None else ():
                    change[span["a"]] += 1
                    change[span["b"] + length - 1] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(gone) else 0
                rows.append((doc, len(data), int(gone.sum()), runs, kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = data.join(spans, "id", "left").select("id", "data", "copy", "spans")
    return found.mapInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages of 50 bytes that an earlier one has are removed."""
    found = without_repeats(spark, read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
