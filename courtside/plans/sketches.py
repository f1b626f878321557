"""Approximate summaries: quantiles, distinct counts and heavy matches.

These use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), whose partial states combine before the shuffle,
so a group holding a large share of all rows costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.ids import draw_digit
from courtside.functions.nulls import ratio
from courtside.plans.matches import is_clean_point, unique_matches
from courtside.plans.quality import lag_micros, whole_seconds

# percentile_approx accuracy: rank error at most n / accuracy, i.e. 0.1% of n.
QUANTILE_ACCURACY = 1000


def approx_serve_speed_quantiles(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of measured serve speed per season, draw and serve number.

    Each returned value is a speed that occurs in its group.
    """
    serves = points.filter(
        is_clean_point() & F.col("ServeNumber").isin(1, 2) & (F.col("Speed_MPH") > 0)
    ).select("match_id", "ServeNumber", "Speed_MPH")
    seasons = unique_matches(matches.select("match_id", "season"))
    joined = serves.join(seasons, "match_id", "inner").withColumn("draw", draw_digit("match_id"))
    return joined.groupBy("season", "draw", "ServeNumber").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Speed_MPH", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "season", "draw", "ServeNumber", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_ingest_lag_quantiles(points: DataFrame) -> DataFrame:
    """Typical (median) and worst-percentile delivery delay of point rows per day of play."""
    lagged = points.select(
        F.to_date("recorded_at").alias("day"), whole_seconds(lag_micros()).alias("lag")
    )
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", F.array(F.lit(0.5), F.lit(0.99)), QUANTILE_ACCURACY).alias("_q"),
        F.max("lag").alias("max_lag"),
    ).select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "max_lag")


def approx_distinct_opponents(matches: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Approximate number of different opponents per registered player, and exact matches played."""
    pairs = unique_matches(matches.select("match_id", "player1_id", "player2_id")).filter(
        F.col("player1_id").isNotNull()
        & F.col("player2_id").isNotNull()
        & (F.col("player1_id") != F.col("player2_id"))
    )
    sides = pairs.select(
        "match_id",
        F.inline(
            F.array(
                F.struct(F.col("player1_id").alias("player_id"), F.col("player2_id").alias("opponent")),
                F.struct(F.col("player2_id").alias("player_id"), F.col("player1_id").alias("opponent")),
            )
        ),
    )
    return sides.groupBy("player_id").agg(
        F.greatest(F.lit(1).cast("long"), F.approx_count_distinct("opponent", relative_error)).alias("opponents"),
        F.count(F.lit(1)).alias("matches"),
    )


def heavy_matches(points: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Matches holding more than ``min_share`` of all point rows.

    Rows are counted per match with a map-side combine, so the heaviest match
    is summed in parallel before the shuffle; the total is a scalar subquery.
    """
    per_match = points.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
    total = points.select(F.count(F.lit(1))).scalar()
    shared = per_match.withColumn("share", ratio(F.col("rows"), total))
    return shared.filter(F.col("share") > min_share)
