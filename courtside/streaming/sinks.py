"""Idempotent, restartable sinks for streaming jobs.

Every micro-batch is written to its own folder ``batch=<id>`` of the output
table with mode ``overwrite``.  When a query is stopped and restarted, Spark
replays the last uncommitted batch from its checkpoint with the same id, so the
replay replaces exactly what the interrupted attempt wrote: each batch lands
once.  Readers reconcile the folders: they add up the batches' counts or take
the latest version per key.  Keyed tables instead merge each batch into the
buckets it touches and hold one row for each key (``merge_batch``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH = "batch"
#: Buckets that a keyed table is cut into.
BUCKETS = 64
#: Stands in every list of current versions, so that the list of an empty table has a row too.
NO_BUCKET = -1
SWITCH_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.IntegerType())])


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a table, with the ``batch`` id column; empty if nothing was written."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_per_key(versions: DataFrame, keys: Iterable[str], order: list | None = None) -> DataFrame:
    """Keeps, per key, the row of the latest batch (or the greatest ``order``)."""
    keys = list(keys)
    ordering = order or [F.col(BATCH).desc()]
    ranked = versions.withColumn("_v", F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering)))
    return ranked.filter(F.col("_v") == 1).drop("_v", BATCH)


def run_available(
    stream: DataFrame,
    checkpoint_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Processes everything the source holds now, batch by batch, then stops.

    Progress is recorded in ``checkpoint_dir``; running again resumes after the
    last committed batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket of a key, from 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def deal_to_buckets(rows: DataFrame, key: str, spread: str, buckets: int = BUCKETS, parts: int = 16) -> DataFrame:
    """Shuffles ``rows`` by ``bucket``, that of ``key``, and ``part``, so that a key with very many rows has many tasks."""
    part = bucket_of(F.col(spread), parts)
    return rows.withColumns({"bucket": bucket_of(F.col(key), buckets), "part": part}).repartition("bucket", "part")


def bucket_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """Which batch wrote the current version of each bucket, as of the last batch (or the last one ``before``)."""
    switches = read_batches(spark, os.path.join(table_dir, "switches"), SWITCH_SCHEMA)
    if before is not None:
        switches = switches.filter(F.col(BATCH) < before)
    newest = switches.agg(F.max(BATCH)).first()[0]
    current = switches.filter((F.col(BATCH) == newest) & (F.col("bucket") != NO_BUCKET)).collect() if newest is not None else []
    return {row.bucket: row.version for row in current}


def read_buckets(spark: SparkSession, table_dir: str, schema: T.StructType, versions: dict[int, int]) -> DataFrame:
    paths = [os.path.join(batch_path(os.path.join(table_dir, "rows"), v), f"bucket={b}") for b, v in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_batch(
    batch: DataFrame,
    table_dir: str,
    batch_id: int,
    schema: T.StructType,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> None:
    """Merges one micro-batch into a keyed table of ``schema``.

    The table is cut into buckets by a hash of ``key``.  Only the buckets that
    the batch touches are read; ``merge`` takes their stored rows and returns
    the new ones, which are written as a new version of these buckets.  The
    table switches to it when the list of current versions is written, last of
    all, so a reader never sees half a batch.  A replayed batch starts from the
    versions before it and ends with the same table.  Superseded versions stay
    on disk until they are cleaned up.

    Rows that ``merge`` returns with a column ``bucket`` already lie together by
    it (``deal_to_buckets``) and are written as they lie.
    """
    spark = batch.sparkSession
    versions = bucket_versions(spark, table_dir, before=batch_id)
    touched = {row[0] for row in batch.select(bucket_of(F.col(key), buckets)).distinct().collect()}
    stored = read_buckets(spark, table_dir, schema, {b: v for b, v in versions.items() if b in touched})
    new = merge(stored)
    if "bucket" in new.columns:
        new = new.select(*schema.names, "bucket")
    else:
        new = new.select(*schema.names, bucket_of(F.col(key), buckets).alias("bucket")).hint("rebalance", "bucket")
    path = batch_path(os.path.join(table_dir, "rows"), batch_id)
    new.write.mode("overwrite").partitionBy("bucket").parquet(path)
    with_bucket = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    written = {row.bucket for row in spark.read.schema(with_bucket).parquet(path).select("bucket").distinct().collect()}
    current = {b: v for b, v in versions.items() if b not in touched} | {b: batch_id for b in written}
    switch = spark.createDataFrame([(NO_BUCKET, batch_id), *sorted(current.items())], SWITCH_SCHEMA)
    write_batch(switch.coalesce(1), os.path.join(table_dir, "switches"), batch_id)


def read_merged(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table, one for each key."""
    return read_buckets(spark, table_dir, schema, bucket_versions(spark, table_dir))
