"""Serving and returning reports per registered player and season.

Both follow the report pattern: count per match and serving side first (the
partial aggregation combines a match's rows inside each task, so a match with
a huge log never loads one task), join those per-side rows to the matches
table at match grain, then add up per player and season.  Points are the
current versions of the played points of known matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.nulls import ratio
from courtside.plans.matches import unique_matches
from courtside.plans.quality import current_played_points

# Shots within which the server's point counts as won "on the serve plus one":
# the serve, the return and the server's next shot.
SERVE_PLUS_ONE_SHOTS = 3


def _per_player_season(
    per_side: DataFrame, matches: DataFrame, sums: list[str], side: str = "PointServer"
) -> DataFrame:
    """Adds per-(match, side) counts up per registered player and season; ``side`` names the side column."""
    dims = unique_matches(matches.select("match_id", "season", "player1_id", "player2_id"))
    player = F.when(F.col(side) == 1, F.col("player1_id")).when(F.col(side) == 2, F.col("player2_id"))
    return (
        per_side.join(dims, "match_id", "inner")
        .select("season", player.alias("player_id"), *sums)
        .filter(F.col("player_id").isNotNull())
        .groupBy("season", "player_id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def _served(points: DataFrame, matches: DataFrame, *columns: str) -> DataFrame:
    return current_played_points(points, matches, "PointServer", "PointWinner", *columns).filter(F.col("PointServer").isin(1, 2))


def _server_won() -> Column:
    return F.col("PointWinner") == F.col("PointServer")


def serve_plus_one_rate(points: DataFrame, matches: DataFrame, shots: int = SERVE_PLUS_ONE_SHOTS) -> DataFrame:
    """Share of service points with a measured rally that the server won within ``shots`` shots.

    A rally count of 0 or null means the rally was not measured (courts
    without tracking log 0 throughout), so those points are left out.
    """
    rally = F.col("RallyCount")
    per_side = (
        _served(points, matches, "RallyCount")
        .filter(rally >= 1)
        .groupBy("match_id", "PointServer")
        .agg(
            F.count(F.lit(1)).alias("service_points"),
            F.count_if(_server_won() & (rally <= shots)).alias("won_within_three"),
        )
    )
    totals = _per_player_season(per_side, matches, ["service_points", "won_within_three"])
    return totals.withColumn("rate", ratio(F.col("won_within_three"), F.col("service_points")))


def pressure_points(points: DataFrame, matches: DataFrame) -> DataFrame:
    """The server's win rate on break points faced, against the rate on the other service points.

    A point is a break point faced when the returner's break-point flag is 1.
    Points whose returner flag is null are unknown and counted in neither
    group.  ``pressure_gap`` is the saved rate minus the other rate.
    """
    returner_flag = F.when(F.col("PointServer") == 1, F.col("P2BreakPoint")).otherwise(F.col("P1BreakPoint"))
    faced = returner_flag == 1
    other = returner_flag == 0
    per_side = (
        _served(points, matches, "P1BreakPoint", "P2BreakPoint")
        .groupBy("match_id", "PointServer")
        .agg(
            F.count_if(faced).alias("break_points_faced"),
            F.count_if(faced & _server_won()).alias("break_points_saved"),
            F.count_if(other).alias("other_points"),
            F.count_if(other & _server_won()).alias("other_won"),
        )
    )
    sums = ["break_points_faced", "break_points_saved", "other_points", "other_won"]
    totals = _per_player_season(per_side, matches, sums)
    saved = ratio(F.col("break_points_saved"), F.col("break_points_faced"))
    held = ratio(F.col("other_won"), F.col("other_points"))
    return totals.withColumns({"saved_rate": saved, "other_won_rate": held, "pressure_gap": saved - held})


def return_points_won_rate(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of the opponent's service points each player won while receiving, per season.

    The receiver is the side that is not serving.  The overall rate counts
    every service point of the opponent; the first- and second-serve rates
    count only points played on that serve (serve number 0 is in neither).
    """
    receiver_won = F.col("PointWinner") == 3 - F.col("PointServer")
    first = F.col("ServeNumber") == 1
    second = F.col("ServeNumber") == 2
    per_side = (
        _served(points, matches, "ServeNumber")
        .groupBy("match_id", (3 - F.col("PointServer")).alias("receiver"))
        .agg(
            F.count(F.lit(1)).alias("return_points"),
            F.count_if(receiver_won).alias("return_points_won"),
            F.count_if(first).alias("first_serve_returns"),
            F.count_if(first & receiver_won).alias("first_serve_returns_won"),
            F.count_if(second).alias("second_serve_returns"),
            F.count_if(second & receiver_won).alias("second_serve_returns_won"),
        )
    )
    sums = [
        "return_points",
        "return_points_won",
        "first_serve_returns",
        "first_serve_returns_won",
        "second_serve_returns",
        "second_serve_returns_won",
    ]
    totals = _per_player_season(per_side, matches, sums, side="receiver")
    return totals.withColumns(
        {
            "rate": ratio(F.col("return_points_won"), F.col("return_points")),
            "first_serve_rate": ratio(F.col("first_serve_returns_won"), F.col("first_serve_returns")),
            "second_serve_rate": ratio(F.col("second_serve_returns_won"), F.col("second_serve_returns")),
        }
    )
