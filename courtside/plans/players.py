"""Joining scorers' matches to the player register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.ids import draw_digit
from courtside.functions.names import name_form, tidy_name
from courtside.plans.matches import unique_matches


def unambiguous_names(players: DataFrame, tidy: bool = True) -> DataFrame:
    """Register names by comparison form, keeping only forms that name exactly one player.

    With ``tidy`` the register name is tidied before lower-casing, as match
    names are; without it only its case is ignored.
    """
    form = name_form("full_name") if tidy else F.lower(F.col("full_name"))
    return (
        players.select("player_id", "full_name", form.alias("form"))
        .groupBy("form")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("player_id").alias("player_id"),
            F.min("full_name").alias("full_name"),
        )
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def matches_clean(matches: DataFrame, players: DataFrame) -> DataFrame:
    """One tidy row per match with register spellings of the names and the draw digit.

    A display name is tidied; if exactly one register name equals it ignoring
    case, that register name replaces it.
    """
    register = unambiguous_names(players, tidy=False).select("form", "full_name")
    base = unique_matches(matches).select(
        "match_id",
        "season",
        "event",
        draw_digit("match_id").alias("draw"),
        tidy_name("player1").alias("player1"),
        tidy_name("player2").alias("player2"),
        "player1_id",
        "player2_id",
        "status",
        "scheduled_at",
    )
    for side in ("player1", "player2"):
        lookup = register.select(F.col("form").alias(f"_{side}_form"), F.col("full_name").alias(f"_{side}_reg"))
        base = base.join(lookup, F.lower(F.col(side)) == F.col(f"_{side}_form"), "left").withColumn(
            side, F.coalesce(F.col(f"_{side}_reg"), F.col(side))
        )
    return base.select(
        "match_id", "season", "event", "draw", "player1", "player2", "player1_id", "player2_id", "status", "scheduled_at"
    )


def player_resolution(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Each match side's player id: the stored one, else the register's by unambiguous name."""
    register = unambiguous_names(players).select("form", F.col("player_id").alias("_by_name"))
    sides = unique_matches(matches.select("match_id", "player1", "player2", "player1_id", "player2_id")).select(
        "match_id",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("player1").alias("name"), F.col("player1_id").alias("stored")),
                F.struct(F.lit(2).alias("side"), F.col("player2").alias("name"), F.col("player2_id").alias("stored")),
            )
        ),
    )
    joined = sides.join(register, name_form("name") == F.col("form"), "left")
    return joined.select(
        "match_id",
        "side",
        "name",
        F.coalesce(F.col("stored"), F.col("_by_name")).alias("player_id"),
        F.when(F.col("stored").isNotNull(), F.lit("stored"))
        .when(F.col("_by_name").isNotNull(), F.lit("name"))
        .otherwise(F.lit("none"))
        .alias("method"),
    )
