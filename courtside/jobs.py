"""Entry points that read a data folder's tables and run one job.

Every function takes the Spark session and the folder that holds the
``points``, ``matches``, ``players`` and ``landing_lines`` Parquet tables, plus
the job's own parameters, and returns a lazy DataFrame (or, for jobs that
write, the DataFrame read back from what they wrote).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import storage
from courtside.plans import draws, export, form, metrics, models, momentum, players, quality, reports, scores, serving, sketches, styles
from courtside.plans import matches as match_plans
from courtside.schema import DEFAULT_EXPORT_DRAW, DEFAULT_EXPORT_SEASONS, POINT_SCHEMA, STATS_SCHEMA
from courtside.sources import csv_files, landing, tables
from courtside.streaming import live


def _metric_job(*columns: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return metrics.side_metrics(tables.points(spark, data_dir), tables.matches(spark, data_dir), columns)

    return job


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match and player with 30 metrics, the match winner and the player's name."""
    return metrics.player_match_stats(tables.points(spark, data_dir), tables.matches(spark, data_dir))


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows of known matches without marker rows, with both player names."""
    return match_plans.clean_points(tables.points(spark, data_dir), tables.matches(spark, data_dir))


def match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's winner: the side with more sets (ties to player 1), with the name."""
    return match_plans.match_winner(tables.points(spark, data_dir), tables.matches(spark, data_dir))


serve_speed = _metric_job("avg_first_serve_speed", "avg_second_serve_speed")
serve_speed.__doc__ = "Mean measured first- and second-serve speed per player per match."
aces = _metric_job("aces")
aces.__doc__ = "Aces served per player per match (both players' flags credited to the server)."
double_faults = _metric_job("dfs")
double_faults.__doc__ = "Double faults served per player per match."
unforced_errors = _metric_job("unforced_errors")
unforced_errors.__doc__ = "Unforced errors per player over the whole match."
net_point_rate = _metric_job("net_perc")
net_point_rate.__doc__ = "Share of net points won per player per match."
break_point_rate = _metric_job("bp_perc")
break_point_rate.__doc__ = "Share of break points converted per player per match."
first_serve_rate = _metric_job("first_serve_perc")
first_serve_rate.__doc__ = "Share of a player's service points played on a first serve."
first_serve_won_rate = _metric_job("first_serve_won_perc")
first_serve_won_rate.__doc__ = "Share of first-serve points won on serve."
second_serve_won_rate = _metric_job("second_serve_won_perc")
second_serve_won_rate.__doc__ = "Share of second-serve points won on serve."
winners = _metric_job("winners")
winners.__doc__ = "Winning shots per player per match."
backhand_winners = _metric_job("winners_bh")
backhand_winners.__doc__ = "Backhand winners per player per match."
forehand_winners = _metric_job("winners_fh")
forehand_winners.__doc__ = "Forehand winners per player per match."
distance_run = _metric_job("avg_dist_run")
distance_run.__doc__ = "Mean measured distance run per point per player per match."
rally_length = _metric_job(
    "p1_serve_avg_rally_length",
    "p1_return_avg_rally_length",
    "p2_serve_avg_rally_length",
    "p2_return_avg_rally_length",
)
rally_length.__doc__ = "Mean rally length on serve and on return, in four side-specific columns."
first_serve_direction = _metric_job(
    "perc_first_body", "perc_first_body_center", "perc_first_body_wide", "perc_first_tee", "perc_first_wide"
)
first_serve_direction.__doc__ = "Share of first serves aimed at each of five directions."
second_serve_direction = _metric_job(
    "perc_second_body", "perc_second_body_center", "perc_second_body_wide", "perc_second_tee", "perc_second_wide"
)
second_serve_direction.__doc__ = "Share of second serves aimed at each of five directions."
serve_depth_rate = _metric_job("perc_ctl")
serve_depth_rate.__doc__ = "Share of service points with serve depth close to the line."
deep_return_rate = _metric_job("perc_deep")
deep_return_rate.__doc__ = "Share of the opponent's service points returned deep."


def player_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player of each match side and the match winner, at player-match grain."""
    return metrics.player_labels(tables.points(spark, data_dir), tables.matches(spark, data_dir))


def _points_matches(spark: SparkSession, data_dir: str):
    return tables.points(spark, data_dir), tables.matches(spark, data_dir)


def points_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every logged point (latest delivery wins)."""
    return quality.points_current(tables.points(spark, data_dir))


def point_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point numbers logged for more than one different point within a match."""
    return quality.point_number_conflicts(tables.points(spark, data_dir))


def late_points(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Per match: how many point rows arrived late and the worst delay."""
    return quality.late_points(tables.points(spark, data_dir), limit_seconds)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with points but no record, and records without points."""
    return quality.match_coverage(*_points_matches(spark, data_dir))


def retirement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose recorded status disagrees with the sets in the point log."""
    return quality.retirement_check(*_points_matches(spark, data_dir))


def matches_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tidy row per match with register spellings of the player names."""
    return players.matches_clean(tables.matches(spark, data_dir), tables.players(spark, data_dir))


def player_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match side's player id, filled from the register by name where missing."""
    return players.player_resolution(tables.matches(spark, data_dir), tables.players(spark, data_dir))


def match_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each match in points and elapsed time."""
    return reports.match_duration(*_points_matches(spark, data_dir))


def set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and set: points, games and the set winner."""
    return reports.set_scores(*_points_matches(spark, data_dir))


def serve_hold_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of service games each player held in each match."""
    return reports.serve_hold_rate(*_points_matches(spark, data_dir))


def fastest_serves(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The fastest measured serves of each season and draw."""
    return reports.fastest_serves(*_points_matches(spark, data_dir), top=top)


def break_point_leaders(spark: SparkSession, data_dir: str, top: int = 10, min_chances: int = 20) -> DataFrame:
    """Top players per season by break-point conversion."""
    return reports.break_point_leaders(*_points_matches(spark, data_dir), top=top, min_chances=min_chances)


def serve_direction_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career mix of first-serve directions per registered player."""
    return reports.serve_direction_by_player(*_points_matches(spark, data_dir))


def score_state_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the server wins from each game score, per draw."""
    return reports.score_state_win_rate(*_points_matches(spark, data_dir))


def court_tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each court's play per season has ball-tracking data."""
    return reports.court_tracking_coverage(*_points_matches(spark, data_dir))


def event_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and style summary per season, event and draw."""
    return reports.event_season_summary(*_points_matches(spark, data_dir))


def serve_width_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of serve directions per season, draw and serve number."""
    return reports.serve_width_share_by_season(*_points_matches(spark, data_dir))


def rally_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rally-length distribution per season and draw in fixed buckets."""
    return reports.rally_length_histogram(*_points_matches(spark, data_dir))


def match_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match totals of the 16 point flags."""
    return reports.match_flag_totals(*_points_matches(spark, data_dir))


def points_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned point and side with that side's own flags."""
    return reports.points_by_side(*_points_matches(spark, data_dir))


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per registered player."""
    return reports.player_season_summary(*_points_matches(spark, data_dir))


def player_season_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ranked within each season and draw by matches won."""
    return reports.player_season_rankings(*_points_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win-loss record of every pair of registered players who met."""
    return reports.head_to_head(*_points_matches(spark, data_dir))


def serve_plus_one_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of measured service points each player won within three shots, per season."""
    return serving.serve_plus_one_rate(*_points_matches(spark, data_dir))


def pressure_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's win rate on break points faced against other service points, per season."""
    return serving.pressure_points(*_points_matches(spark, data_dir))


def return_points_won_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of return points each player won, overall and per serve number, per season."""
    return serving.return_points_won_rate(*_points_matches(spark, data_dir))


def rally_length_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of player 1's mean serve rally length in the default men's export."""
    return reports.rally_length_frequency(*_points_matches(spark, data_dir))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or storage.new_output_dir(spark, name)


def player_match_stats_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Computes the player-match table, writes it as Parquet and returns the written table."""
    path = _out(spark, out_dir, "player_match_stats")
    storage.write_parquet(player_match_stats(spark, data_dir), path)
    return spark.read.parquet(path)


def points_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows failing each domain rule; failing rows are quarantined, passing rows kept."""
    return quality.validate_points(spark, *_points_matches(spark, data_dir), _out(spark, out_dir, "points_checked"))


def points_current_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the current point versions as a table clustered by match and point number."""
    path = _out(spark, out_dir, "points_current")
    current = quality.points_current(tables.points(spark, data_dir))
    storage.write_parquet(current.sortWithinPartitions("match_id", "PointNumber"), path)
    return spark.read.parquet(path)


def _landing_parse(spark: SparkSession, data_dir: str, out_dir: str | None, name: str, suffix: str, fields):
    path = _out(spark, out_dir, name)
    checked = landing.check_lines(tables.landing_lines(spark, data_dir), suffix, fields).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine"))
    )
    storage.write_parquet(checked, path, partition_by=["status"])
    return spark.read.parquet(path)


def landing_points_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses the raw points CSV lines by header name, in one pass.

    Writes the parsed rows (``status=parsed``) and the quarantined lines with
    their reason (``status=quarantine``) and returns the parsed points.
    """
    written = _landing_parse(spark, data_dir, out_dir, "landing_points", "-points.csv", landing.POINT_FIELDS)
    columns = ["file", "line_no", "season", *[n for n, _ in landing.POINT_FIELDS]]
    return written.filter(F.col("status") == "parsed").select(*columns)


def landing_matches_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses the raw matches CSV lines by header name, in one pass.

    Writes the parsed rows and the quarantined lines as for the points, and
    returns the parsed matches.
    """
    written = _landing_parse(spark, data_dir, out_dir, "landing_matches", "-matches.csv", landing.MATCH_FIELDS)
    columns = ["file", "line_no", "season", *[n for n, _ in landing.MATCH_FIELDS]]
    return written.filter(F.col("status") == "parsed").select(*columns)


def season_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons=DEFAULT_EXPORT_SEASONS,
    draw: str = DEFAULT_EXPORT_DRAW,
) -> DataFrame:
    """Raw season CSV drop in, one headed CSV of player-match metrics out."""
    path = _out(spark, out_dir, "season_export")
    return export.season_export(spark, tables.landing_lines(spark, data_dir), path, seasons, draw)


def draw_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Player-match rows written as one output per draw (men's and women's)."""
    return export.draw_split(spark, player_match_stats(spark, data_dir), _out(spark, out_dir, "draw_split"))


def stats_partitioned_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seasons=None
) -> DataFrame:
    """Player-match table partitioned by season and draw, replacing only the requested seasons."""
    path = _out(spark, out_dir, "stats_by_season")
    return export.stats_partitioned_write(spark, player_match_stats(spark, data_dir), path, seasons)


def match_lookup(spark: SparkSession, data_dir: str, match_id: str = "2019-grassopen-1000000") -> DataFrame:
    """All joined point rows of one match, markers and winner included."""
    return export.match_lookup(*_points_matches(spark, data_dir), match_id=match_id)


def _stream_points(spark: SparkSession, data_dir: str, files_per_batch: int | None):
    return tables.table_stream(spark, data_dir, "points", POINT_SCHEMA, files_per_batch)


def live_set_tracker(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running sets won per side of every match as point files arrive."""
    work = _out(spark, work_dir, "live_set_tracker")
    return live.live_set_tracker(spark, _stream_points(spark, data_dir, files_per_batch), work)


def windowed_point_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Points per event in 15-minute windows of play time, leaving out rows delivered too late."""
    work = _out(spark, work_dir, "windowed_point_counts")
    return live.windowed_point_counts(spark, _stream_points(spark, data_dir, files_per_batch), work)


def ingest_lag_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly count of delivered point rows, late rows and the worst delay."""
    work = _out(spark, work_dir, "ingest_lag_monitor")
    return live.ingest_lag_monitor(spark, _stream_points(spark, data_dir, files_per_batch), work)


def points_stream_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each distinct point version once, at its earliest delivery."""
    work = _out(spark, work_dir, "points_stream_dedup")
    return live.points_stream_dedup(spark, _stream_points(spark, data_dir, files_per_batch), work)


def points_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Arriving point rows merged into a table keyed by match and point number."""
    work = _out(spark, work_dir, "points_upsert")
    return live.points_upsert(spark, _stream_points(spark, data_dir, files_per_batch), work)


def stats_incremental_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The player-match table kept current as point files arrive."""
    work = _out(spark, work_dir, "stats_incremental_refresh")
    stream = _stream_points(spark, data_dir, files_per_batch)
    return live.stats_incremental_refresh(spark, stream, tables.matches(spark, data_dir), work)


def approx_serve_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate serve-speed quantiles per season, draw and serve number."""
    return sketches.approx_serve_speed_quantiles(*_points_matches(spark, data_dir))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-delay quantiles per day of play."""
    return sketches.approx_ingest_lag_quantiles(tables.points(spark, data_dir))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of different opponents per registered player."""
    return sketches.approx_distinct_opponents(tables.matches(spark, data_dir))


def heavy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches holding an outsized share of all point rows."""
    return sketches.heavy_matches(tables.points(spark, data_dir))


def longest_point_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive points won by each player in each match."""
    return reports.longest_point_streak(*_points_matches(spark, data_dir))


def player_form_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's win rate over their last five matches, after every match."""
    return reports.player_form_rolling(*_points_matches(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools of players connected by chains of matches."""
    return models.player_pools(spark, tables.matches(spark, data_dir))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ranked by the quality of the players they beat."""
    return models.player_pagerank(spark, *_points_matches(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Elo ratings updated match by match in schedule order."""
    return models.elo_ratings(spark, *_points_matches(spark, data_dir), _out(spark, work_dir, "elo_slices"))


def serve_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of first serve and serve speed on the server winning the point."""
    return models.serve_win_model(spark, *_points_matches(spark, data_dir))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match-winner predictions from players' earlier serve and return statistics."""
    return models.match_outcome_model(spark, *_points_matches(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the player-match table as a headed CSV (``NA`` for missing) and reads it back by name."""
    path = _out(spark, out_dir, "player_match_stats_csv")
    csv_files.write_csv(player_match_stats(spark, data_dir), path)
    return csv_files.read_csv(spark, path, STATS_SCHEMA)


def knockout_brackets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every knockout draw round by round; double entries and stray results are set aside below ``out_dir``."""
    entries, results = (tables.read_table(spark, data_dir, name) for name in ("draw_entries", "draw_results"))
    return draws.knockout_brackets(spark, entries, results, _out(spark, out_dir, "knockout_brackets"))


def season_opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's season weighed by the opponents' ranking on the day."""
    return form.season_opponent_strength(*_points_matches(spark, data_dir), tables.read_table(spark, data_dir, "rankings"))


def player_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, points, metres and rest of every player before every match."""
    return form.player_workload(*_points_matches(spark, data_dir))


def match_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every match as the sport writes it."""
    return scores.match_scorelines(*_points_matches(spark, data_dir), tables.read_table(spark, data_dir, "tiebreaks"))


def tiebreak_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-breaks played and won per registered player."""
    return scores.tiebreak_record(*_points_matches(spark, data_dir), tables.read_table(spark, data_dir, "tiebreaks"))


def live_win_probability(spark: SparkSession, data_dir: str, first_season: int = 2022) -> DataFrame:
    """Chance that player 1 wins, before every point of the later seasons."""
    return momentum.live_win_probability(*_points_matches(spark, data_dir), first_season)


def player_style_groups(spark: SparkSession, data_dir: str, groups: int = 4) -> DataFrame:
    """Players of each draw grouped by playing style."""
    return styles.player_style_groups(spark, *_points_matches(spark, data_dir), groups)
