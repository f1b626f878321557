"""Exact k-means over whole-number vectors, with bounds that spare most distances.

Every vector remembers the round in which it was last compared with all
centroids, how far its own centroid was then, and how far the next one.  The
positions of the centroids in all rounds are kept.  In a later round the stored
bounds are loosened by how far each centroid is now from where it was in that
round: the length of its total displacement, which is never more than the sum
of its moves and often far less.  Vectors whose bounds then fail to tell their
centroid apart are compared with all centroids again, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import read_table
from courtside.storage import staged

#: Larger components would take squared distances past a long.
LARGEST = 1 << 27


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows ``x`` to every centroid."""
    small = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20
    if small and x.shape[1] <= 1 << 10:  # every term and sum stays a whole double
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)


def assign(x: np.ndarray, state: dict[str, np.ndarray], history: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Nearest centroid of every row after the last of ``history``; ties go to the smaller number.

    ``state`` holds ``cluster``, ``seen`` (the round of the last full comparison;
    -1 for never), and ``near`` and ``other``, the distances found in it to the
    own centroid and to the nearest other one.
    """
    now, last = history[-1], len(history) - 1
    state = {name: column.copy() for name, column in state.items()}
    open_rows = state["seen"] < 0
    for seen in np.unique(state["seen"][~open_rows]):
        rows = np.flatnonzero(state["seen"] == seen)
        moved = np.sqrt(((now - history[seen]).astype(np.float64) ** 2).sum(1))
        own = state["cluster"][rows]
        far = np.argsort(moved)[-2:]  # the largest displacement among the other centroids
        others = np.where(own == far[-1], moved[far[0]] if len(moved) > 1 else 0.0, moved[far[-1]])
        low, high = state["other"][rows] - others, state["near"][rows] + moved[own]
        open_rows[rows] = high * (1 + 1e-9) + 1e-6 >= low
    rows = np.flatnonzero(open_rows)
    for start in range(0, len(rows), 4096):
        part = rows[start : start + 4096]
        found = squared_distances(x[part], now)
        best = found.argmin(1)
        state["cluster"][part], state["seen"][part] = best, last
        state["near"][part] = np.sqrt(found[np.arange(len(part)), best])
        found[np.arange(len(part)), best] = np.iinfo(np.int64).max
        state["other"][part] = np.sqrt(found.min(1)) if len(now) > 1 else np.inf
    return state


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    k: int,
    rounds: int,
    dims: int,
    scale: int = 256,
    seed: str = "2",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Groups vectors of ``dims`` components around ``k`` centroids by ``rounds`` rounds of k-means.

    A component x counts as the whole number floor(``scale`` * x), so that every
    sum, mean (rounded down) and distance is exact and no result depends on how
    the rows are spread.  The first centroids are the vectors with the smallest
    SHA-256 of ``seed:id``.  After the last round all vectors are assigned once more.

    Returns ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums over the cluster and over all), and
    ``centroid_sha256`` of the centroid's components joined by commas.

    Vectors that are null, have another length, or hold a null, a number that
    isn't finite or one too large for exact distances are left out.  Repeated
    rows count each.  With fewer than ``k`` vectors, each starts a centroid; a
    centroid without vectors stays where it is.  Only centroids and their sums
    reach the driver, ``k`` times ``dims`` numbers a round.
    """
    whole = lambda x: F.floor(x.cast("double") * scale)
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    kept = vectors.filter((F.size(vector_col) == dims) & F.forall(vector_col, fits)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: whole(x).cast("int")).alias("x")
    )
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "x")
    history = [np.array([row.x for row in first.limit(k).collect()], np.int64).reshape(-1, dims)]
    state = kept.select("*", F.lit(0).alias("cluster"), F.lit(-1).alias("seen"), F.lit(0.0).alias("near"), F.lit(0.0).alias("other"))
    k = len(history[0])

    def step(places: list[np.ndarray]):
        shared = spark.sparkContext.broadcast(places)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)
                names = ("cluster", "seen", "near", "other")
                found = assign(x, {n: batch[n].to_numpy(zero_copy_only=False) for n in names}, shared.value)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], *(pa.array(found[n]) for n in names)], schema=batch.schema)

        return run

    for _ in range(rounds if k else 0):
        state = staged(spark, state.mapInArrow(step(history), state.schema), "vector-clusters")
        sums = state.groupBy("cluster").agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(dims))).collect()
        centroids = history[-1].copy()
        for cluster, n, *total in sums:
            centroids[cluster] = [s // n for s in total]
        history.append(centroids)
    if k:
        state = state.mapInArrow(step(history), state.schema)

    own = [(i, c.tolist(), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(history[-1])]
    own = spark.createDataFrame(own, "cluster int, centroid array<long>, centroid_sha256 string")
    gap = lambda a, b: (a - b) * (a - b)
    placed = state.join(F.broadcast(own), "cluster").select(
        "id",
        "cluster",
        F.aggregate(F.zip_with("x", "centroid", gap), F.lit(0).cast("long"), lambda total, x: total + x).alias("distance"),
        "centroid_sha256",
    )
    placed = staged(spark, placed, "placed-vectors")
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    sums = [(cluster, part, sum(row.cluster_inertia for row in sums)) for cluster, part in sums]
    sums = spark.createDataFrame(sums, "cluster int, cluster_inertia long, inertia long")
    return placed.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored embeddings of 64 components around 40 centroids, after five rounds."""
    return cluster_vectors(spark, read_table(spark, data_dir, "embeddings"), k=40, rounds=5, dims=64)
