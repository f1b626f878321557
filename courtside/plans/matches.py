"""Match-grain building blocks: deduplicated matches, cleaned points and winners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.relational import spread_join
from courtside.schema import ALL_MARKER_POINT_NUMBERS, MARKER_POINT_NUMBERS, METRIC_POINT_COLUMNS


def unique_matches(matches: DataFrame) -> DataFrame:
    """One row per ``match_id``.

    Rows that share a ``match_id`` are exact copies, so removing duplicate rows
    of the projected columns leaves one row per match.  ``distinct`` plans as a
    code-generated hash aggregate with a map-side combine.
    """
    return matches.distinct()


def is_clean_point(point_number: Column | str = "PointNumber") -> Column:
    """True for a real point: not null and not one of the ``0X``/``0Y`` marker rows.

    A plain ``0`` is kept, as the metrics have always counted it.
    """
    pn = F.col(point_number) if isinstance(point_number, str) else point_number
    return pn.isNotNull() & ~pn.isin(*MARKER_POINT_NUMBERS)


def is_played_point(point_number: Column | str = "PointNumber") -> Column:
    """True for a point that was played: not null and none of ``0X``, ``0Y`` or ``0``."""
    pn = F.col(point_number) if isinstance(point_number, str) else point_number
    return pn.isNotNull() & ~pn.isin(*ALL_MARKER_POINT_NUMBERS)


def clean_points(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Point rows of known matches without marker rows, with the two player names.

    Repeated point rows stay repeated.  The marker filter runs before the join
    so that it is pushed into the Parquet scan.
    """
    names = unique_matches(matches.select("match_id", "player1", "player2"))
    kept = points.select(*METRIC_POINT_COLUMNS).filter(is_clean_point())
    return spread_join(kept, names, ["match_id"], "PointNumber")


def set_counts(points: DataFrame) -> DataFrame:
    """Sets won per side per match, counted over every row (markers and repeats too).

    A null ``SetWinner`` counts as no set.  Partial aggregation combines rows
    before the shuffle, so a match with a huge point log does not load one task.
    """
    return points.groupBy("match_id").agg(
        F.count_if(F.col("SetWinner") == 1).alias("sets_p1"),
        F.count_if(F.col("SetWinner") == 2).alias("sets_p2"),
    )


def winner_columns(sets_p1: Column, sets_p2: Column, player1: Column, player2: Column) -> dict[str, Column]:
    """``MatchWinner`` (a tie in sets goes to player 1) and the winner's stored name."""
    winner = F.when(sets_p1 >= sets_p2, F.lit(1)).otherwise(F.lit(2))
    return {
        "MatchWinner": winner,
        "wonby": F.when(winner == 1, player1).otherwise(player2),
    }


def match_winner(points: DataFrame, matches: DataFrame) -> DataFrame:
    """The player who won more sets, for every match with a matches row and a completed set."""
    names = unique_matches(matches.select("match_id", "player1", "player2"))
    sets = set_counts(points.select("match_id", "SetWinner")).filter(
        (F.col("sets_p1") + F.col("sets_p2")) > 0
    )
    won = winner_columns(F.col("sets_p1"), F.col("sets_p2"), F.col("player1"), F.col("player2"))
    return sets.join(names, "match_id", "inner").select(
        "match_id",
        "sets_p1",
        "sets_p2",
        won["MatchWinner"].alias("MatchWinner"),
        won["wonby"].alias("wonby"),
    )
