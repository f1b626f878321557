"""Embedding near-dedup by lattice hashing.

Every table projects the unit vectors onto eight random directions and decodes
the result to the nearest point of the E8 lattice, its cell.  A vector is
stored at its own cell and looks there and in the neighbouring cells nearest to
it.  Vectors that meet in a cell are compared by cosine in double precision.

With the default five tables and four neighbours, a pair right at a cosine of
0.95 meets with a probability above 0.998, closer pairs with more.  Equal
vectors count as one until the end, and a cell with many vectors is compared
in blocks, each a group of its own.  Every vector of such a cell is sent to a whole
row or column of blocks, so blocks are as large as a task's memory allows and are
compared a few rows at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.graph import connected_components
from courtside.sources.tables import read_table
from courtside.storage import staged

#: The 240 shortest vectors of the lattice: the steps from a cell to its neighbours.
STEPS = np.array(
    [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)
_ODD = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) | 1 for i in range(9)], np.uint64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole points with an even sum."""
    whole = np.rint(points)
    error = points - whole
    row = np.flatnonzero(whole.sum(1) % 2)
    place = np.abs(error[row]).argmax(1)
    whole[row, place] += np.where(error[row, place] >= 0, 1.0, -1.0)
    return whole


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Nearest points of E8: whole points with an even sum, or those moved by a half in every place."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells(unit: np.ndarray, tables: int, neighbours: int, scale: float) -> np.ndarray:
    """Keys of the cells of every vector, by table; its own cell first, then the nearest neighbours.

    ``scale`` is the size of a projected direction against that of a cell; it
    grows with the square root of the vectors' length, as a projection shrinks.
    """
    found = []
    for table in range(tables):
        random = np.random.default_rng([table, unit.shape[1]])
        directions = np.linalg.qr(random.normal(size=(max(8, unit.shape[1]), 8)))[0][: unit.shape[1]]
        points = unit @ directions * (scale * np.sqrt(unit.shape[1]))
        home = nearest_lattice_points(points)
        step = np.argsort(-((points - home) @ STEPS.T), axis=1, kind="stable")[:, :neighbours]
        all_cells = np.concatenate([home[:, None], home[:, None] + STEPS[step]], axis=1)
        key = (2 * all_cells).astype(np.int64).astype(np.uint64) * _ODD[:8]
        found.append((key.sum(-1) + np.uint64(table) * _ODD[8:]).astype(np.int64))
    return np.stack(found, 1)


def embedding_links(
    spark: SparkSession, vectors: DataFrame, threshold: float, tables: int, neighbours: int, scale: float, block_rows: int
) -> DataFrame:
    """Pairs ``lo`` < ``hi`` of ids whose vectors have a cosine of at least ``threshold``, each once.

    ``vectors`` has ``id`` and ``embedding``, finite and not zero.
    """
    id_type = vectors.schema["id"].dataType.simpleString()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, rows in frame.groupby(frame["embedding"].map(len)):
                for start in range(0, len(rows), 2048):
                    part = rows.iloc[start : start + 2048]
                    x = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                    found = cells(_unit(x), tables, neighbours, scale)
                    row, _, nth = np.indices(found.shape).reshape(3, -1)
                    yield pd.DataFrame(
                        {
                            "dims": dims,
                            "cell": found.ravel(),
                            "home": nth == 0,
                            "id": part["id"].to_numpy()[row],
                            "embedding": part["embedding"].to_numpy()[row],
                        }
                    )

    placed = vectors.select("id", "embedding").mapInPandas(
        place, f"dims int, cell long, home boolean, id {id_type}, embedding array<float>"
    )
    per_block = F.greatest(F.lit(1), F.floor(F.lit(block_rows * 64) / F.greatest(F.lit(64), F.col("dims"))))
    blocks = lambda n: F.ceil(n / per_block).cast("int")
    sizes = placed.groupBy("dims", "cell").agg(F.sum(F.col("home").cast("int")).alias("homes"), F.count("*").alias("n"))
    large = sizes.filter(F.col("n") > per_block).select("dims", "cell", blocks(F.col("homes")).alias("h"), blocks(F.col("n")).alias("a"))
    large = staged(spark, large, "large-cells")

    # A large cell is a grid of blocks: stored vectors down, asking vectors across.
    h, a = (F.greatest(F.lit(1), F.coalesce(F.col(c), F.lit(1))) for c in ("h", "a"))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    dealt = placed.join(large, ["dims", "cell"], "left")
    stored = dealt.filter("home").select("*", own(h).alias("i"), F.explode(every(a)).alias("j"), F.lit(True).alias("stored"))
    asking = dealt.select("*", F.explode(every(h)).alias("i"), own(a).alias("j"), F.lit(False).alias("stored"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(frames)
        x = _unit(np.stack(frame["embedding"].to_numpy()).astype(np.float64))
        stored = frame["stored"].to_numpy()
        down, across = frame["id"].to_numpy()[stored], frame["id"].to_numpy()[~stored]
        x, asking = x[stored], x[~stored].T
        for start in range(0, len(x), 256):
            row, column = np.nonzero(x[start : start + 256] @ asking >= threshold)
            a, b = down[start + row], across[column]
            pairs = pd.DataFrame({"lo": np.minimum(a, b), "hi": np.maximum(a, b)})
            yield pairs[pairs["lo"] != pairs["hi"]].drop_duplicates()

    columns = ["dims", "cell", "i", "j", "stored", "id", "embedding"]
    met = stored.select(columns).union(asking.select(columns))
    return met.groupBy("dims", "cell", "i", "j").applyInPandas(compare, f"lo {id_type}, hi {id_type}").distinct()


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    threshold: float = 0.95,
    tables: int = 5,
    neighbours: int = 4,
    scale: float = 0.75,
    block_rows: int = 16384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Links and groups of near-equal vectors.

    Returns ``id_col``, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (smallest id reachable, itself included)
    and ``kept`` (whether that is its own).  Vectors that are null, empty,
    zero, or hold a null or a number that isn't finite link with nothing;
    neither do vectors of different lengths.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(usable, F.col("embedding")))
    distinct = rows.filter("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(spark, distinct.withColumnRenamed("key", "embedding"), "distinct-vectors")

    links = staged(
        spark, embedding_links(spark, distinct, threshold, tables, neighbours, scale, block_rows), "vector-links"
    )
    both = links.select(F.col("lo").alias("id"), F.col("hi").alias("other")).union(links.select("hi", "lo"))
    copies = distinct.select(F.col("id").alias("other"), "copies")
    linked = both.join(copies, "other").groupBy("id").agg(F.sum("copies").alias("linked"))
    groups = connected_components(
        spark, distinct.select(F.col("id").alias("node")), links.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )
    found = (
        distinct.join(linked, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id")
        .select(
            F.col("embedding").alias("key"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("component").alias("component_id"),
        )
    )
    return rows.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(spark, read_table(spark, data_dir, "embeddings"))
