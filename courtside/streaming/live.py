"""Streaming jobs over point rows as they are delivered.

Each job reads a folder that point files arrive in (``read_points_stream``),
keeps its running state in Spark's checkpointed state store or in its output
table, and writes through the idempotent batch sink of
:mod:`courtside.streaming.sinks`.  A job called again with the same checkpoint
resumes after the last committed batch, and its final table does not depend on
how the input was cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.ids import id_event
from courtside.plans.matches import is_played_point
from courtside.plans.metrics import player_match_stats
from courtside.plans.quality import lag_micros, version_order, whole_seconds
from courtside.schema import METRIC_POINT_COLUMNS, POINT_COLUMNS, POINT_SCHEMA, STATS_SCHEMA
from courtside.streaming import sinks


def read_points_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Point rows of the Parquet files arriving in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(POINT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _dirs(work_dir: str) -> tuple[str, str]:
    return os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "table")


LIVE_SETS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("sets_p1", T.LongType()),
        T.StructField("sets_p2", T.LongType()),
        T.StructField("last_ingested_at", T.TimestampNTZType()),
    ]
)


def live_set_tracker(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Running sets won per side of every match, updated after every batch.

    The per-match counts live in the state store; each batch writes only the
    matches it touched.
    """
    checkpoint, table = _dirs(work_dir)
    counts = stream.groupBy("match_id").agg(
        F.count_if(F.col("SetWinner") == 1).alias("sets_p1"),
        F.count_if(F.col("SetWinner") == 2).alias("sets_p2"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    sinks.run_available(counts, checkpoint, lambda df, bid: sinks.write_batch(df, table, bid))
    return live_sets_result(spark, table)


def live_sets_result(spark: SparkSession, table: str) -> DataFrame:
    current = sinks.latest_per_key(sinks.read_batches(spark, table, LIVE_SETS_SCHEMA), ["match_id"])
    return current.select(
        "match_id",
        "sets_p1",
        "sets_p2",
        F.when(F.col("sets_p1") > F.col("sets_p2"), F.lit(1))
        .when(F.col("sets_p1") < F.col("sets_p2"), F.lit(2))
        .alias("leader"),
        "last_ingested_at",
    )


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("points", T.LongType()),
    ]
)
FRONTIER_SCHEMA = T.StructType([T.StructField("delivered", T.TimestampNTZType())])


def windowed_point_counts(
    spark: SparkSession, stream: DataFrame, work_dir: str, too_late_seconds: int = 7200, minutes: int = 15
) -> DataFrame:
    """Points played per event in fixed windows of play time, leaving out rows delivered too late.

    A row is too late when it reaches the store more than ``too_late_seconds``
    after it was played.  Every batch writes its own counts, and the result adds
    them up, so it is the same however the input was cut or ordered.

    Once rows delivered in order can no longer fall into a window, the window is
    also written, a single time, to the table ``closed`` below ``work_dir``.
    """
    checkpoint, table = _dirs(work_dir)
    frontier, closed = os.path.join(work_dir, "frontier"), closed_windows_dir(work_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.filter(is_played_point() & (lag_micros() <= F.lit(too_late_seconds * 1_000_000)))
        counts = kept.groupBy(id_event("match_id").alias("event"), F.window("recorded_at", f"{minutes} minutes")).agg(
            F.count(F.lit(1)).alias("points")
        )
        rows = counts.select(
            "event", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "points"
        )
        sinks.write_batch(rows, table, batch_id)
        sinks.write_batch(batch.agg(F.max("ingested_at").alias("delivered")), frontier, batch_id)
        upto = F.col(sinks.BATCH) <= batch_id
        newest = sinks.read_batches(spark, frontier, FRONTIER_SCHEMA).filter(upto).agg(F.max("delivered")).first()[0]
        # As text, because a literal Python datetime would be read in the session's time zone.
        reached = F.lit(newest and newest.isoformat()).cast("timestamp_ntz")
        final = F.col("window_end") + F.expr(f"INTERVAL {too_late_seconds} SECOND") <= reached
        ready = sinks.read_batches(spark, table, WINDOW_SCHEMA).filter(upto & final)
        before = sinks.read_batches(spark, closed, WINDOW_SCHEMA).filter(F.col(sinks.BATCH) < batch_id)
        fresh = ready.join(before.select("event", "window_start"), ["event", "window_start"], "left_anti")
        sinks.write_batch(window_totals(fresh), closed, batch_id)

    sinks.run_available(stream, checkpoint, on_batch, output_mode="append")
    return window_totals(sinks.read_batches(spark, table, WINDOW_SCHEMA))


def closed_windows_dir(work_dir: str) -> str:
    """Where ``windowed_point_counts`` writes each window once it is complete."""
    return os.path.join(work_dir, "closed")


def window_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event", "window_start", "window_end").agg(F.sum("points").alias("points"))


LAG_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_lag", T.LongType()),
    ]
)


def ingest_lag_monitor(spark: SparkSession, stream: DataFrame, work_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Rows delivered per hour of delivery, how many were late and the worst delay.

    Every batch writes its own hourly figures, and the result combines them, so
    it is the same however the input was cut or ordered.
    """
    checkpoint, table = _dirs(work_dir)
    lag = lag_micros()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(F.window("ingested_at", "1 hour")["start"].alias("hour")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > F.lit(late_seconds * 1_000_000)).alias("late_rows"),
            F.max(lag).alias("max_lag"),
        )
        sinks.write_batch(hourly, table, batch_id)

    sinks.run_available(stream, checkpoint, on_batch, output_mode="append")
    hours = sinks.read_batches(spark, table, LAG_SCHEMA).groupBy("hour")
    return hours.agg(
        F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        whole_seconds(F.max("max_lag")).alias("max_lag_seconds"),
    )


VERSION_COLUMNS = [c for c in POINT_COLUMNS if c != "ingested_at"]


def distinct_versions(rows: DataFrame) -> DataFrame:
    """Each point version once, at its earliest delivery.

    Copies are few, so rows are shuffled by their point before any are compared.
    """
    return rows.repartition("match_id", "PointNumber").groupBy(*VERSION_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def points_stream_dedup(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Appends each distinct point version once, at its earliest delivery.

    Within a batch, copies collapse to the earliest ``ingested_at``; versions
    already written by earlier batches are removed with an anti-join on the
    output so far.  Earlier output is read only for the matches in the batch.
    """
    checkpoint, table = _dirs(work_dir)
    out_schema = POINT_SCHEMA

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = distinct_versions(batch)
        earlier = sinks.read_batches(spark, table, out_schema).filter(F.col(sinks.BATCH) < batch_id)
        touched = fresh.select("match_id").distinct()
        seen = earlier.join(touched, "match_id", "left_semi").select(*VERSION_COLUMNS)
        new = fresh.join(seen, [fresh[c].eqNullSafe(seen[c]) for c in VERSION_COLUMNS], "left_anti")
        sinks.write_batch(new.select(*POINT_COLUMNS), table, batch_id)

    sinks.run_available(stream, checkpoint, on_batch, output_mode="append")
    return sinks.read_batches(spark, table, out_schema).drop(sinks.BATCH)


def points_upsert(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Merges each batch into a table keyed by (match_id, PointNumber).

    A row replaces the stored one when it was delivered later (ties: played
    later, then the fixed column order of ``version_order``).  After every batch
    the table holds one row for each key.  Only the buckets of matches in the
    batch are read and written, and re-running a batch changes nothing.
    """
    checkpoint, table = _dirs(work_dir)
    key, newest = ["match_id", "PointNumber"], version_order()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.filter(F.col("PointNumber").isNotNull()).select(*POINT_COLUMNS)

        def merge(stored: DataFrame) -> DataFrame:
            # Dealt out by bucket first, the rows are shuffled and sorted once for both the window and the write.
            versions = sinks.deal_to_buckets(stored.select(*POINT_COLUMNS).union(keyed), "match_id", "PointNumber")
            return sinks.latest_per_key(versions, ["bucket", "part", *key], newest)

        sinks.merge_batch(keyed, table, batch_id, POINT_SCHEMA, "match_id", merge)

    sinks.run_available(stream, checkpoint, on_batch, output_mode="append")
    return sinks.read_merged(spark, table, POINT_SCHEMA)


def stats_incremental_refresh(
    spark: SparkSession, stream: DataFrame, matches: DataFrame, work_dir: str, buckets: int = 64
) -> DataFrame:
    """Keeps the player-match table current, recomputing only matches that got new rows.

    Every batch appends its rows to a store of all rows seen, partitioned by a
    hash bucket of the match id, and recomputes the matches it touched from the
    store.  Only the store partitions of the touched buckets are read (at most
    ``buckets`` small integers go to the driver to name them).  The recomputed
    rows replace those of the same matches in a table that holds each player
    and match once.
    """
    checkpoint, table = _dirs(work_dir)
    seen_dir = os.path.join(work_dir, "seen")
    touched_dir = os.path.join(work_dir, "touched")
    seen_schema = T.StructType(
        [f for f in POINT_SCHEMA.fields if f.name in METRIC_POINT_COLUMNS]
        + [T.StructField("bucket", T.IntegerType())]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*METRIC_POINT_COLUMNS).withColumn("bucket", sinks.bucket_of(F.col("match_id"), buckets))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(sinks.batch_path(seen_dir, batch_id))
        sinks.write_batch(batch.select("match_id").distinct(), touched_dir, batch_id)
        ids = spark.read.parquet(sinks.batch_path(touched_dir, batch_id))
        hit = [r[0] for r in ids.select(sinks.bucket_of(F.col("match_id"), buckets)).distinct().collect()]
        store = sinks.read_batches(spark, seen_dir, seen_schema)
        upto = store.filter(F.col("bucket").isin(hit) & (F.col(sinks.BATCH) <= batch_id))
        points = upto.select(*METRIC_POINT_COLUMNS).join(ids, "match_id", "left_semi")
        names = matches.join(ids, "match_id", "left_semi")
        fresh = player_match_stats(points, names)
        merge = lambda stored: stored.join(ids, "match_id", "left_anti").select(*fresh.columns).union(fresh)
        sinks.merge_batch(ids, table, batch_id, STATS_SCHEMA, "match_id", merge, buckets)

    sinks.run_available(stream, checkpoint, on_batch, output_mode="append")
    return sinks.read_merged(spark, table, STATS_SCHEMA)
