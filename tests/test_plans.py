"""Physical plans: pruned scans, pushed filters, no Python in the hot path, group limits."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.plans import quality, steps
from courtside.sources import tables
from courtside.streaming import live, sinks


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_runs_in_the_jvm_and_prunes_columns(spark, sf_small):
    plan = plan_text(jobs.player_match_stats(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("ingested_at" in line or "recorded_at" in line for line in scans)


def test_match_lookup_pushes_the_match_filter_into_the_scan(spark, sf_small):
    plan = plan_text(jobs.match_lookup(spark, sf_small))
    assert "EqualTo(match_id,2019-grassopen-1000000)" in plan


def test_top_k_reports_limit_each_group_before_the_shuffle(spark, sf_small):
    plan = plan_text(jobs.fastest_serves(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_metric_queries_compute_only_what_they_return(spark, sf_small):
    plan = plan_text(jobs.aces(spark, sf_small))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "PointNumber" in line]
    assert scans and not any("Speed_MPH" in line or "RallyCount" in line for line in scans)


def test_reports_on_current_points_read_only_their_columns(spark, sf_small):
    plan = plan_text(jobs.match_duration(spark, sf_small))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "PointNumber" in line]
    names = [re.findall(r"(\w+):", line.split("struct<")[1]) for line in scans]
    assert names and all(set(n) == {"match_id", "PointNumber", "recorded_at", "ingested_at"} for n in names)


def test_point_dedup_keeps_one_row_per_task_before_the_shuffle(spark, sf_small):
    plan = plan_text(jobs.points_current(spark, sf_small))
    assert "WindowGroupLimit" in plan and "row_number(), 1, Partial" in plan


def test_streaks_shuffle_point_rows_once_by_match_and_chunk(spark, sf_small):
    df = jobs.longest_point_streak(spark, sf_small)
    df.collect()
    text = plan_text(df)
    final_tree = text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    shuffled_by = [
        re.search(rf"\({node}\) Exchange\n(?:.*\n)*?Arguments: (.*)", text).group(1)
        for node in re.findall(r"\+- Exchange \((\d+)\)", final_tree)
    ]
    assert len([args for args in shuffled_by if "_chunk" in args]) == 1
    assert "ReusedExchange" in final_tree


def test_flagship_shuffles_points_once_as_keys_and_one_integer(spark, sf_small):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_text(jobs.player_match_stats(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    by_point = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((?:.*PointNumber.*)\)", plan)
    assert [re.sub(r"#\d+L?", "", columns) for columns in by_point] == ["match_id, PointNumber, other, bit_or"]
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "PointServer" in line]
    assert len(scans) == 2


def test_season_totals_scan_only_the_metrics_they_add_up(spark, sf_small):
    plan = plan_text(jobs.player_season_summary(spark, sf_small))
    assert "ServeWidth" not in plan and "hashpartitioning(match_id#" in plan and "PointNumber, other" not in plan


def joins_and_shuffles(df) -> list[str]:
    """Operators of the plan from its result down to its scans."""
    tree = plan_text(df).split("\n\n")[0]
    return re.findall(r"(BroadcastHashJoin|SortMergeJoin|HashAggregate|Exchange|Scan parquet)\b", tree)


@pytest.fixture
def without_broadcasts(spark):
    """Plans as for tables that are too large to broadcast, on shuffles that keep all their partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_points_of_one_match_meet_its_winner_in_many_tasks(spark, sf_small, without_broadcasts):
    joined = steps.join_back(spark, sf_small).withColumn("task", F.spark_partition_id())
    tasks = joined.groupBy("match_id").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] > 1


def test_current_points_of_one_match_are_spread_over_tasks(spark, sf_small, without_broadcasts):
    current = quality.current_played_points(tables.points(spark, sf_small), tables.matches(spark, sf_small), "PointWinner")
    tasks = current.withColumn("task", F.spark_partition_id()).groupBy("match_id").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] > 1


def test_match_lookup_leaves_the_points_where_they_were_read(spark, sf_small, without_broadcasts):
    found = joins_and_shuffles(jobs.match_lookup(spark, sf_small))
    assert found[:2] == ["BroadcastHashJoin", "Scan parquet"]


def test_upserted_versions_are_shuffled_once(spark, sf_small):
    dealt = sinks.deal_to_buckets(tables.points(spark, sf_small), "match_id", "PointNumber")
    newest = sinks.latest_per_key(dealt, ["bucket", "part", "match_id", "PointNumber"], quality.version_order())
    assert joins_and_shuffles(newest) == ["Exchange", "Scan parquet"]


def test_distinct_rows_are_compared_after_the_shuffle_only(spark, sf_small):
    found = joins_and_shuffles(steps.distinct_rows(spark, sf_small))
    assert found == ["HashAggregate", "HashAggregate", "Exchange", "Scan parquet"]


def test_point_versions_are_compared_after_the_shuffle_only(spark, sf_small):
    found = joins_and_shuffles(live.distinct_versions(tables.points(spark, sf_small)))
    assert found == ["HashAggregate", "HashAggregate", "Exchange", "Scan parquet"]
