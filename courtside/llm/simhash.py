"""SimHash near-dedup with anchors from a covering code.

Fingerprints that differ in at most ``max_bits`` bits differ in at most one bit
in some block of the fingerprint.  For each block a Hamming code supplies the
anchors: every block value lies within one bit of an anchor (the covering
radius), so a value that differs in one more bit lies within two bits of the
same anchor.  Each fingerprint is replicated to every anchor within those two
bits and asks for partners only at its nearest one, so no pair is missed and
each anchor compares few fingerprints, whatever the size of the corpus.

Equal fingerprints are compared once, as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtside.operators.graph import connected_components
from courtside.sources.tables import read_table
from courtside.storage import staged

SEED = 42


def fingerprint(data: bytes | None, shingle_words: int = 3) -> int:
    """64 bits, each set if it is set in over half the shingle hashes of a UTF-8 text; 0 without words."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        block = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed 64-bit number) of every whole text."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(data, shingle_words) for data in batch], dtype="int64")

    return docs.select(F.col(id_col), hashed(F.col(text_col).cast("binary")).alias("fingerprint"))


def anchor_blocks(max_bits: int) -> tuple[int, int, int]:
    """Number of blocks, width of a block, and check bits of the Hamming code that fits one."""
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    return blocks, width, (width + 1).bit_length() - 1


def anchors(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within two bits of every fingerprint, a row each; the nearest of each block first.

    Returns the anchors and whether each is the nearest; -1 fills places that a
    codeword, which has no other anchor within two bits, leaves empty.
    """
    blocks, width, checks = anchor_blocks(max_bits)
    length = (1 << checks) - 1
    pairs = [[(i, i ^ s) for i in range(1, length + 1) if i < i ^ s and i != s] for s in range(length + 1)]
    flips = np.zeros((length + 1, length // 2 + 1), np.uint64)
    for s in range(1, length + 1):
        flips[s, 0] = 1 << (s - 1)
        flips[s, 1:] = [(1 << (i - 1)) | (1 << (j - 1)) for i, j in pairs[s]]
    found, nearest = [], []
    for block in range(blocks):
        part = (values.astype(np.uint64) >> np.uint64(block * width)) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(part), np.int64)
        for place in range(length):
            syndrome ^= ((part >> np.uint64(place)) & np.uint64(1)).astype(np.int64) * (place + 1)
        words = (part[:, None] ^ flips[syndrome]).astype(np.int64) * blocks + block
        words[syndrome == 0, 1:] = -1
        found.append(words)
        nearest.append(np.broadcast_to(np.arange(words.shape[1]) == 0, words.shape))
    return np.hstack(found), np.hstack(nearest)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``src``, ``dst`` of representatives whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has distinct ``fingerprint`` values and a ``representative`` of each.
    """

    def replicate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 4096):
                part = frame.iloc[start : start + 4096]
                found, nearest = anchors(part["fingerprint"].to_numpy(), max_bits)
                row, place = np.nonzero(found != -1)
                yield pd.DataFrame(
                    {
                        "anchor": found[row, place],
                        "nearest": nearest[row, place],
                        "fingerprint": part["fingerprint"].to_numpy()[row],
                        "representative": part["representative"].to_numpy()[row],
                    }
                )

    kind = prints.schema["representative"].dataType.simpleString()
    schema = f"anchor long, nearest boolean, fingerprint long, representative {kind}"
    replicas = prints.select("fingerprint", "representative").mapInPandas(replicate, schema)
    asking = replicas.filter("nearest").select(
        "anchor", F.col("fingerprint").alias("own"), F.col("representative").alias("src")
    )
    differing = F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint")))
    return (
        asking.join(replicas.drop("nearest").hint("merge"), "anchor")
        .filter(differing.between(1, max_bits))
        .select("src", F.col("representative").alias("dst"))
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns ``id_col``, ``fingerprint`` and ``component_id``, the smallest id
    that can be reached over links of at most ``max_bits`` differing bits,
    itself included.  Null, empty and blank texts have fingerprint 0 and link
    like any other; an empty table gives no rows; repeated rows stay repeated.
    A group in which no document has an id has no ``component_id``.
    """
    prints = staged(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("representative"))
    links = fingerprint_links(distinct, max_bits)
    ends = distinct.select(F.col("representative").alias("node"))
    labels = connected_components(spark, ends, links)
    # Merge joins, as a broadcast of all fingerprints would pass through the driver.
    groups = distinct.join(labels.hint("merge"), distinct.representative.eqNullSafe(labels.node)).select(
        "fingerprint", F.col("component").alias("component_id")
    )
    return prints.join(groups.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest id of every group, with all its columns; documents without an id all stay."""
    groups = near_duplicates(spark, docs, id_col=id_col, **options)
    first = docs.join(groups.filter(F.col(id_col) == F.col("component_id")).select(id_col), id_col, "left_semi")
    return first.select(docs.columns).union(docs.filter(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    groups = near_duplicates(spark, read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
