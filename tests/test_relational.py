"""Relational building blocks against the plain window or query they replace."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions import nulls
from courtside.operators import relational
from courtside.plans import steps
from tests.support import spark_rows

SERVE_SCHEMA = "match_id string, PointNumber string, PointServer int, ServeNumber int, Speed_MPH double"


def test_group_aggregate_equals_the_whole_partition_window(spark):
    rows = [
        ("m1", "1", 1, 1, 120.0),
        ("m1", "2", 1, 1, 0.0),  # 0 means not measured
        ("m1", "3", 1, 2, 95.5),
        ("m1", "3", 1, 2, 95.5),  # repeated row
        ("m1", "4", 2, 1, None),
        ("m2", "1", None, 1, 101.0),  # null key: its own group
        ("m2", "2", None, 1, 99.0),
        ("m2", "3", 2, 0, 0.0),
    ]
    df = spark.createDataFrame(rows, SERVE_SCHEMA)
    keys = ["match_id", "PointServer", "ServeNumber"]
    speed = nulls.null_if("Speed_MPH", 0.0)
    got = relational.with_group_aggregate(df, keys, F.avg(speed).alias("avg_serve_speed"))
    want = df.withColumn("avg_serve_speed", F.avg(speed).over(Window.partitionBy(*keys)))
    assert got.columns == want.columns
    assert spark_rows(got) == spark_rows(want)


def test_group_mean_step_equals_the_window_on_the_tables(spark, sf_small):
    got = steps.group_mean(spark, sf_small)
    clean = steps._clean(spark, sf_small).select(*got.columns[:-1])
    group = Window.partitionBy("match_id", "PointServer", "ServeNumber")
    want = clean.withColumn("avg_serve_speed", F.avg(nulls.null_if("Speed_MPH", 0.0)).over(group))
    assert spark_rows(got) == spark_rows(want)
