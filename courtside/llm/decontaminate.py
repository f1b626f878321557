"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

A test item gives one window for every ``window`` consecutive words (an item
with fewer words is one window).  Windows are searched in every document at
once.  A shift table over blocks of two words says how far the search may jump
when the block under its right end occurs in no window, or only further left;
only where the shift is zero does the search look into the bucket of windows
that end with that block and compare all words.

Test items are the stated query set.  They are taken in blocks of at most
``block_bytes`` of text, so that every broadcast table is bounded however
large the benchmark grows; each block is one more pass over the same rows, in
the same stage, and nothing is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import read_table

#: Bytes as they count in a word: A-Z in lower case, other ASCII signs as blanks, bytes from 0x80 on as they are.
WORD_BYTES = bytes(
    b if b >= 0x80 else ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else 0x20
    for b in range(256)
)


def words_of(data: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; null has none."""
    return data.translate(WORD_BYTES).split() if data else []


class WindowSearch:
    """Shift tables and suffix buckets of a set of word windows, one pair for each window length."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        by_length: dict[int, dict[tuple, set]] = {}
        for item_id, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(item_id)
        self.tables = [(length, *self._build(length, found)) for length, found in sorted(by_length.items())]

    @staticmethod
    def _build(length: int, windows: dict[tuple, set]) -> tuple[dict, dict]:
        block = min(2, length)
        shift: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, set]] = {}
        for words, ids in windows.items():
            for end in range(block, length + 1):
                key = words[end - block : end]
                shift[key] = min(shift.get(key, length), length - end)
            buckets.setdefault(words[-block:], {})[words] = ids
        return shift, buckets

    def search(self, words: list[bytes], hit: bytearray, found: set) -> None:
        """Marks the words inside any occurrence in ``hit`` and adds the ids of the items to ``found``."""
        for length, shift, buckets in self.tables:
            block = min(2, length)
            jump = length - block + 1
            last, end = len(words), length
            while end <= last:
                key = tuple(words[end - block : end])
                step = shift.get(key, jump)
                if not step:
                    ids = buckets[key].get(tuple(words[end - length : end]))
                    if ids:
                        hit[end - length : end] = b"\x01" * length
                        found |= ids
                    step = 1
                end += step


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list]:
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).filter(
        F.col(item_col).isNotNull() & F.col(text_col).isNotNull()
    )
    block: list = []
    size = 0
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    yield block


def benchmark_hits(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Benchmark windows found in every document.

    Returns ``id_col``, ``n_words``, ``hit`` (binary, one byte per word: 1
    inside an occurrence) and ``items`` (sorted ids as text of the items with
    an occurring window).  Null and empty texts have no words and no hits;
    items without words or without id match nothing; an empty benchmark leaves
    every document clean.  Repeated documents give one row each.
    """
    found = docs.select(
        F.col(id_col),
        F.col(text_col).cast("binary").alias("data"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in _item_blocks(benchmark, item_col, item_text_col, block_bytes):
        search = spark.sparkContext.broadcast(WindowSearch(block, window))

        def scan(frames: Iterator[pd.DataFrame], search=search) -> Iterator[pd.DataFrame]:
            table = search.value
            for frame in frames:
                counts, hits, items = [], [], []
                for data, hit, known in zip(frame["data"], frame["hit"], frame["items"]):
                    words = words_of(data)
                    marks, ids = bytearray(hit or len(words)), set(known)
                    table.search(words, marks, ids)
                    counts.append(len(words))
                    hits.append(bytes(marks))
                    items.append(sorted(ids))
                yield frame.assign(n_words=counts, hit=hits, items=items)

        found = found.mapInPandas(scan, found.schema)
    return found.drop("data")


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``benchmark_hits`` in figures: words, hit words, items and whether the document is contaminated.

    ``items_sha256`` is the SHA-256 of the sorted item ids, joined by commas.
    """
    hits = benchmark_hits(spark, docs, benchmark, **options)
    n_hit = F.length(F.replace(F.col("hit").cast("string"), F.lit("\x00"), F.lit(""))).cast("long")
    return hits.select(
        hits.columns[0],
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def decontaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    text_col, item_text_col = options.get("text_col", "text"), options.get("item_text_col", "text")
    blocks = _item_blocks(benchmark, options.get("item_col", "item_id"), item_text_col, options.get("block_bytes", 8 << 20))
    for block in blocks:
        search = spark.sparkContext.broadcast(WindowSearch(block, options.get("window", 10)))
        docs = docs.filter(_free_of(search)(F.col(text_col).cast("binary")))
    return docs


def _free_of(search):
    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([not _touched(search.value, data) for data in batch], dtype=bool)

    return clean


def _touched(table: WindowSearch, data: bytes | None) -> bool:
    words = words_of(data)
    found: set = set()
    table.search(words, bytearray(len(words)), found)
    return bool(found)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the stored benchmark, in windows of ten words."""
    return contamination(
        spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
