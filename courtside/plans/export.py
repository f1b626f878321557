"""Exports of the player-match table: by draw, by season partition, and the CSV season export."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside import storage
from courtside.functions.ids import draw_digit, id_season
from courtside.plans.matches import unique_matches, winner_columns
from courtside.plans.metrics import player_match_stats
from courtside.schema import (
    DEFAULT_EXPORT_DRAW,
    DEFAULT_EXPORT_SEASONS,
    METRIC_POINT_COLUMNS,
    POINT_COLUMNS,
    STATS_COLUMNS,
    STATS_SCHEMA,
)
from courtside.sources import csv_files, landing

DRAWS = ("1", "2")


def with_draw(stats: DataFrame) -> DataFrame:
    """Player-match rows of the men's (``1``) and women's (``2``) draws, with a ``draw`` column."""
    return stats.withColumn("draw", draw_digit("match_id")).filter(F.col("draw").isin(*DRAWS))


def draw_split(spark: SparkSession, stats: DataFrame, out_dir: str) -> DataFrame:
    """Writes one output folder per draw (``draw=1``, ``draw=2``) and returns the rows written."""
    storage.write_parquet(with_draw(stats), out_dir, partition_by=["draw"])
    schema = T.StructType(STATS_SCHEMA.fields + [T.StructField("draw", T.StringType())])
    return spark.read.schema(schema).parquet(out_dir).select(*STATS_COLUMNS, "draw")


def stats_partitioned_write(
    spark: SparkSession, stats: DataFrame, out_dir: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Writes the player-match table partitioned by season and draw.

    With ``seasons`` each of them is replaced as a whole, also a draw that has no
    rows any more, and other seasons keep their contents.  Without, the whole
    table is replaced.  The season filter is on the match id, so Catalyst
    applies it before the metrics are computed.
    """
    rows = stats.withColumn("season", id_season("match_id")).withColumn("draw", draw_digit("match_id"))
    schema = T.StructType(
        STATS_SCHEMA.fields + [T.StructField("season", T.IntegerType()), T.StructField("draw", T.StringType())]
    )
    if seasons is None:
        storage.write_parquet(rows, out_dir, partition_by=["season", "draw"])
        return spark.read.schema(schema).parquet(out_dir).select(*STATS_COLUMNS, "season", "draw")
    seasons = list(seasons)
    rows = storage.staged(spark, rows.filter(F.col("season").isin(*seasons)), "stats-of-seasons")
    for season in seasons:
        one = rows.filter(F.col("season") == season).drop("season")
        storage.write_parquet(one, os.path.join(out_dir, f"season={season}"), partition_by=["draw"])
    written = spark.read.schema(schema).parquet(out_dir).filter(F.col("season").isin(*seasons))
    return written.select(*STATS_COLUMNS, "season", "draw")


def season_export_rows(
    lines: DataFrame,
    seasons: Iterable[int] = DEFAULT_EXPORT_SEASONS,
    draw: str = DEFAULT_EXPORT_DRAW,
    staging_dir: str | None = None,
) -> DataFrame:
    """Player-match rows computed from the raw CSV drop, for the chosen seasons and draw.

    Matches are chosen by the season folder of their matches file and the draw
    digit of their id; a match listed twice counts once.  Malformed lines are
    left out (see :func:`courtside.sources.landing.parse_files`).

    The metrics read their points twice.  With ``staging_dir`` the parsed points
    of the chosen matches are written there once as Parquet and read back, so the
    CSV lines are split and typed once and each later read takes only the columns
    it needs.
    """
    seasons = list(seasons)
    parsed_points, _ = landing.parse_points(lines)
    parsed_matches, _ = landing.parse_matches(lines)
    chosen = parsed_matches.filter(
        F.col("season").isin(*seasons) & (draw_digit("match_id") == draw) & F.col("match_id").isNotNull()
    ).select("match_id", "player1", "player2")
    points = parsed_points.select(*METRIC_POINT_COLUMNS).filter(draw_digit("match_id") == draw)
    points = points.join(chosen.select("match_id").distinct(), "match_id", "left_semi")
    if staging_dir is not None:
        storage.write_parquet(points, staging_dir)
        points = points.sparkSession.read.parquet(staging_dir)
    return player_match_stats(points, chosen)


def season_export(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    seasons: Iterable[int] = DEFAULT_EXPORT_SEASONS,
    draw: str = DEFAULT_EXPORT_DRAW,
    single_file: bool = False,
    staging_dir: str | None = None,
) -> DataFrame:
    """The whole export: raw CSV lines in, one headed CSV (``NA`` for missing) out.

    The parsed points are staged in ``staging_dir`` (by default a new folder
    below the session's shared checkpoint folder), which also cuts the lineage
    between parsing and the metrics.  Overwrites ``out_dir`` and returns the
    rows parsed back from it by column name.
    """
    staging = staging_dir or storage.new_output_dir(spark, "season_export_points")
    rows = season_export_rows(lines, seasons, draw, staging)
    csv_files.write_csv(rows, out_dir, single_file=single_file)
    return csv_files.read_csv(spark, out_dir, STATS_SCHEMA)


def match_lookup(points: DataFrame, matches: DataFrame, match_id: str = "2019-grassopen-1000000") -> DataFrame:
    """Every logged row of one match, markers and repeats included, with names and the winner.

    The match filter is pushed into both Parquet scans, so only that match's
    row groups are read.  The winner is a single row that goes to every task, so
    the points of a huge match stay where they were read.  No rows if the match
    has no matches row or no completed set.
    """
    rows = points.filter(F.col("match_id") == match_id)
    names = unique_matches(matches.filter(F.col("match_id") == match_id).select("match_id", "player1", "player2"))
    sets = rows.groupBy("match_id").agg(
        F.count_if(F.col("SetWinner") == 1).alias("sets_p1"),
        F.count_if(F.col("SetWinner") == 2).alias("sets_p2"),
    ).filter((F.col("sets_p1") + F.col("sets_p2")) > 0)
    won = winner_columns(F.col("sets_p1"), F.col("sets_p2"), F.col("player1"), F.col("player2"))
    winner = sets.join(names, "match_id", "inner").select(
        "match_id", "player1", "player2", won["MatchWinner"].alias("MatchWinner"), won["wonby"].alias("wonby")
    )
    return rows.join(F.broadcast(winner), "match_id", "inner").select(*POINT_COLUMNS, "player1", "player2", "MatchWinner", "wonby")
