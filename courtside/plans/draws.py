"""Knockout draws: brackets rebuilt from draw sheets and unordered results."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import storage


def drawn_players(entries: DataFrame) -> DataFrame:
    """``draw_id``, ``position``, ``player_id`` of every entered player; byes and repeats left out."""
    entered = entries.filter((F.col("position") > 0) & F.col("player_id").isNotNull())
    return entered.groupBy("draw_id", "position").agg(F.min("player_id").alias("player_id"))


def double_entries(players: DataFrame) -> DataFrame:
    """Draws that enter a player at more than one position, one row for each such player."""
    return players.groupBy("draw_id", "player_id").agg(F.count("*").alias("positions")).filter(F.col("positions") > 1)


def known_results(results: DataFrame) -> DataFrame:
    """One row per pair that met: ``low`` and ``high`` id and the winner, null if both were reported to win."""
    met = results.filter(F.col("winner_id") != F.col("loser_id"))
    pair = [F.least("winner_id", "loser_id").alias("low"), F.greatest("winner_id", "loser_id").alias("high")]
    first, last = F.min("winner_id"), F.max("winner_id")
    return met.groupBy("draw_id", *pair).agg(F.when(first == last, first).alias("beat_the_other"))


def knockout_brackets(spark: SparkSession, entries: DataFrame, results: DataFrame, out_dir: str) -> DataFrame:
    """Every match of every draw: round, number within the round, the two players and the winner.

    Neighbouring blocks of positions meet round by round.  A half without
    players is a bye for the other.  The winner is unknown (null) if the result
    is missing or reported both ways, and so is then a player of the next round.
    Each round joins the survivors so far to the results once and is written,
    so later rounds never repeat earlier ones.

    Set aside below ``out_dir``: draws that enter a player twice
    (``double_entries``), and results between players who never met in the
    rebuilt draw (``stray_results``).
    """
    players = storage.staged(spark, drawn_players(entries), "drawn-players")
    twice = os.path.join(out_dir, "double_entries")
    storage.write_parquet(double_entries(players), twice)
    sound = players.join(spark.read.parquet(twice).select("draw_id").distinct(), "draw_id", "left_anti")
    outcomes = storage.staged(spark, known_results(results), "draw-results")

    blocks = sound.select("draw_id", F.col("position").cast("long").alias("block"), F.col("player_id").alias("survivor"))
    last = players.agg(F.max("position")).first()[0] or 1
    rounds = []
    for number in range(1, (last - 1).bit_length() + 1):
        half = lambda upper: F.col("block") % 2 == (0 if upper else 1)
        paired = blocks.groupBy("draw_id", F.ceil(F.col("block") / 2).alias("block")).agg(
            (F.count("*") == 2).alias("played"),
            F.max(F.when(half(False), F.col("survivor"))).alias("player_a"),
            F.max(F.when(half(True), F.col("survivor"))).alias("player_b"),
        )
        pair = paired.withColumns({"low": F.least("player_a", "player_b"), "high": F.greatest("player_a", "player_b")})
        met = F.col("player_a").isNotNull() & F.col("player_b").isNotNull()
        winner = F.when(F.col("played"), F.when(met, F.col("beat_the_other"))).otherwise(F.coalesce("player_a", "player_b"))
        done = pair.join(outcomes, ["draw_id", "low", "high"], "left").select(
            "draw_id", F.lit(number).alias("round"), "block", "played", "player_a", "player_b", winner.alias("survivor")
        )
        rounds.append(storage.staged(spark, done, f"draw-round-{number}"))
        blocks = rounds[-1].select("draw_id", "block", "survivor")
    if not rounds:
        schema = "draw_id long, round int, match_no long, player_a long, player_b long, winner_id long"
        return spark.createDataFrame([], schema)
    found = reduce(DataFrame.union, rounds).filter("played").select(
        "draw_id", "round", F.col("block").alias("match_no"), "player_a", "player_b", F.col("survivor").alias("winner_id")
    )
    fits = found.select("draw_id", F.least("player_a", "player_b").alias("low"), F.greatest("player_a", "player_b").alias("high"))
    stray = outcomes.join(fits, ["draw_id", "low", "high"], "left_anti")
    storage.write_parquet(stray, os.path.join(out_dir, "stray_results"))
    return found
