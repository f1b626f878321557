"""What players brought to their matches: opponents' ranking on the day, and the load of the last weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.ids import draw_digit
from courtside.plans.matches import unique_matches
from courtside.plans.quality import current_played_points, micros_between, whole_seconds
from courtside.plans.reports import decided_matches

MICROS = 1_000_000


def list_in_force(days: DataFrame, rankings: DataFrame) -> DataFrame:
    """For every ``day``, the date ``ranked_on`` of the latest ranking list published by then (null before the first).

    The window runs over distinct calendar days, some thousands even for
    decades of matches, and not over matches or ranked players.
    """
    published = rankings.select(F.col("ranked_on").alias("day"), "ranked_on").distinct()
    asked = days.select("day", F.lit(None).cast("date").alias("ranked_on")).distinct()
    latest = F.max("ranked_on").over(Window.orderBy("day"))
    return published.unionByName(asked).select("day", latest.alias("ranked_on")).distinct()


def season_opponent_strength(points: DataFrame, matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per season and player: matches, wins, and how highly ranked the opponents were on the day.

    Counts decided matches of the men's and women's draws between two
    registered players.  A player missing from the list in force is unranked.
    Lists published after a match never change its values.
    """
    seasons = unique_matches(matches.select("match_id", "season"))
    decided = decided_matches(points, matches).filter(draw_digit("match_id").isin("1", "2")).join(seasons, "match_id")
    decided = decided.withColumn("day", F.to_date("scheduled_at"))
    side = lambda s: F.struct(F.lit(s).alias("side"), F.col(f"player{s}_id").alias("player_id"))
    sides = decided.join(list_in_force(decided.select("day"), rankings), "day").select(
        "match_id", "season", "MatchWinner", "ranked_on", F.inline(F.array(side(1), side(2)))
    )
    ranks = rankings.groupBy("player_id", "ranked_on").agg(F.min("rank").alias("rank"))
    one = lambda s, name: F.max(F.when(F.col("side") == s, F.col(name)))
    paired = sides.join(ranks, ["player_id", "ranked_on"], "left").groupBy("match_id", "season", "MatchWinner").agg(
        *(one(s, name).alias(f"{name}_{s}") for s in (1, 2) for name in ("player_id", "rank"))
    )
    view = lambda s: F.struct(
        F.col(f"player_id_{s}").alias("player_id"),
        F.col(f"rank_{s}").alias("own"),
        F.col(f"rank_{3 - s}").alias("opponent"),
        (F.col("MatchWinner") == s).alias("won"),
    )
    rows = paired.select("season", F.inline(F.array(view(1), view(2))))
    return rows.groupBy("season", "player_id").agg(
        F.count("*").alias("matches"),
        F.count_if("won").alias("wins"),
        F.count("opponent").alias("ranked_opponents"),
        F.avg("opponent").alias("avg_opponent_rank"),
        F.min(F.when(F.col("won"), F.col("opponent"))).alias("best_win"),
        F.count_if(F.col("won") & (F.col("opponent") < F.col("own"))).alias("upsets"),
    )


def player_workload(points: DataFrame, matches: DataFrame, days: int = 14) -> DataFrame:
    """Before every match of every registered player: matches, points and metres of the last ``days`` days, and rest.

    Only earlier matches with points count, so later ones never change a row.
    Points are added up by match before any window runs; a window then holds one
    short row for each match of one player.
    """
    metres = lambda s: F.sum(F.nullif(F.col(f"P{s}DistanceRun"), F.lit(0.0))).alias(f"metres_{s}")
    current = current_played_points(points, matches, "P1DistanceRun", "P2DistanceRun")
    load = current.groupBy("match_id").agg(F.count("*").alias("points"), metres(1), metres(2))
    known = unique_matches(matches.select("match_id", "scheduled_at", "player1_id", "player2_id"))
    known = known.filter(~F.col("player1_id").eqNullSafe(F.col("player2_id"))).join(load, "match_id", "left")
    side = lambda s: F.struct(F.col(f"player{s}_id").alias("player_id"), F.col(f"metres_{s}").alias("metres"))
    since = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("scheduled_at"))
    rows = known.select("match_id", since.alias("t"), "points", F.inline(F.array(side(1), side(2))))
    rows = rows.filter("player_id is not null")

    by_time = Window.partitionBy("player_id").orderBy("t")
    recent = by_time.rangeBetween(-days * 86_400 * MICROS, -1)
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("points") > 0, F.col("t"))).over(earlier)
    return rows.select(
        "player_id",
        "match_id",
        F.count("points").over(recent).alias("recent_matches"),
        F.coalesce(F.sum("points").over(recent), F.lit(0)).alias("recent_points"),
        F.sum("metres").over(recent).alias("recent_metres"),
        whole_seconds(F.col("t") - last).alias("rest_seconds"),
    )

