"""Streaming jobs: many small batches and a stop/restart give the one-batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside import jobs
from courtside.plans import export
from courtside.plans.metrics_sql import PLAYER_MATCH_STATS_SQL
from courtside.streaming import live, live_sql, sinks
from tests.support import assert_same_rows, duck_connection, duck_frame

PARTS = 6


@pytest.fixture(scope="module")
def arrival(spark, sf_small, tmp_path_factory):
    """The small points table cut into delivery-ordered files, plus its matches."""
    root = tmp_path_factory.mktemp("arrival")
    landing = root / "points.parquet"
    points = spark.read.parquet(os.path.join(sf_small, "points.parquet"))
    bounds = points.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    span = (bounds.hi - bounds.lo).total_seconds() + 1
    slot = F.floor(F.timestamp_diff("SECOND", F.lit(bounds.lo), F.col("ingested_at")) / F.lit(span / PARTS))
    with_slot = points.withColumn("_slot", slot)
    spark.read.parquet(os.path.join(sf_small, "matches.parquet")).write.parquet(str(root / "matches.parquet"))
    return root, landing, with_slot


def deliver(with_slot, landing, slots):
    for s in slots:
        with_slot.filter(F.col("_slot") == s).drop("_slot").coalesce(1).write.mode("append").parquet(str(landing))


CASES = {
    "live_set_tracker": live_sql.LIVE_SET_TRACKER_SQL,
    "windowed_point_counts": live_sql.WINDOWED_POINT_COUNTS_SQL,
    "ingest_lag_monitor": live_sql.INGEST_LAG_MONITOR_SQL,
    "points_stream_dedup": live_sql.POINTS_STREAM_DEDUP_SQL,
    "points_upsert": live_sql.POINTS_UPSERT_SQL,
    "stats_incremental_refresh": PLAYER_MATCH_STATS_SQL,
}


def test_small_batches_with_restart_equal_one_batch(spark, arrival, sf_small, tmp_path):
    root, landing, with_slot = arrival
    deliver(with_slot, landing, range(0, 3))
    work = {name: str(tmp_path / name) for name in CASES}
    for name in CASES:
        getattr(jobs, name)(spark, str(root), work_dir=work[name], files_per_batch=1).count()
    # The job stops here; more files arrive and it is started again on the same checkpoint.
    deliver(with_slot, landing, range(3, PARTS))
    duck = duck_connection(sf_small)
    for name, sql in CASES.items():
        final = getattr(jobs, name)(spark, str(root), work_dir=work[name], files_per_batch=1)
        assert_same_rows(final, duck_frame(duck, sql))


def test_rerunning_a_finished_job_changes_nothing(spark, arrival, tmp_path):
    root, landing, with_slot = arrival
    if not landing.exists():
        deliver(with_slot, landing, range(PARTS))
    work = str(tmp_path / "upsert")
    first = sorted(map(tuple, jobs.points_upsert(spark, str(root), work_dir=work).collect()), key=repr)
    again = sorted(map(tuple, jobs.points_upsert(spark, str(root), work_dir=work).collect()), key=repr)
    assert first == again


@pytest.fixture
def far_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_counts_do_not_depend_on_delivery_order_or_time_zone(spark, sf_small, tmp_path, far_time_zone):
    points = spark.read.parquet(os.path.join(sf_small, "points.parquet"))
    # Rows are dealt by match, so every file holds early and late deliveries.
    mixed = points.repartition(4, "match_id")
    mixed.write.parquet(str(tmp_path / "points.parquet"))
    duck = duck_connection(sf_small)
    for name in ("windowed_point_counts", "ingest_lag_monitor"):
        found = getattr(jobs, name)(spark, str(tmp_path), work_dir=str(tmp_path / name), files_per_batch=1)
        assert_same_rows(found, duck_frame(duck, CASES[name]))


def test_each_complete_window_is_written_once(spark, arrival, tmp_path, far_time_zone):
    root, landing, with_slot = arrival
    if not landing.exists():
        deliver(with_slot, landing, range(PARTS))
    work = str(tmp_path / "windows")
    total = jobs.windowed_point_counts(spark, str(root), work_dir=work, files_per_batch=1)
    closed = spark.read.parquet(live.closed_windows_dir(work)).drop("batch")
    assert closed.count() == closed.select("event", "window_start").distinct().count() > 0
    assert closed.exceptAll(total.select(closed.columns)).count() == 0


def test_keyed_table_holds_one_row_per_key_after_every_batch(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    table = str(tmp_path / "keyed")

    def run(batch_id, rows):
        batch = spark.createDataFrame(rows, schema)

        def merge(stored):  # the batch's rows replace those of the same key; a null value deletes the key
            return stored.join(batch.select("k"), "k", "left_anti").select("k", "v").union(batch).filter("v is not null")

        sinks.merge_batch(batch, table, batch_id, schema, "k", merge, buckets=4)
        return {tuple(r) for r in sinks.read_merged(spark, table, schema).collect()}

    assert run(0, [("a", 1), ("b", 1), ("c", 1)]) == {("a", 1), ("b", 1), ("c", 1)}
    second = run(1, [("b", 2), ("d", 2)])
    assert second == {("a", 1), ("b", 2), ("c", 1), ("d", 2)}
    assert run(1, [("b", 2), ("d", 2)]) == second
    assert run(2, [(k, None) for k in "abcd"]) == set()
    assert run(3, [("a", 5)]) == {("a", 5)}


def test_a_season_is_replaced_with_draws_that_became_empty(spark, sf_small, tmp_path):
    stats = jobs.player_match_stats(spark, sf_small).filter("match_id < '2018'").cache()
    out = str(tmp_path / "stats")
    first = export.stats_partitioned_write(spark, stats, out)
    rows = {(r.season, r.draw, r.match_id, r.PointServer) for r in first.collect()}
    season = min(r[0] for r in rows)
    men = stats.filter("substring(match_id, 16, 1) = '1'")
    again = export.stats_partitioned_write(spark, men, out, seasons=[season])
    assert {(r.season, r.draw, r.match_id, r.PointServer) for r in again.collect()} == {r for r in rows if r[0] == season and r[1] == "1"}
    whole = spark.read.parquet(out).select(F.col("season"), F.col("draw").cast("string")).distinct().collect()
    assert {tuple(r) for r in whole} == {r[:2] for r in rows if r[0] != season or r[1] == "1"}
    stats.unpersist()
