"""Season, event, court and player reports built on the point log.

Pattern used throughout: aggregate points per match first (partial aggregation
combines rows before the shuffle, so a match with a huge log never loads one
task), then join the much smaller per-match rows to the matches table, then
aggregate to the report's grain.  Windows only run after aggregation, over
groups whose size is bounded by the number of players or categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.ids import draw_digit, id_season
from courtside.functions.nulls import ratio
from courtside.operators import sequence
from courtside.operators.relational import spread_join
from courtside.plans.matches import is_clean_point, match_winner, unique_matches
from courtside.plans.metrics import player_match_rows
from courtside.plans.quality import current_played_points, micros_between, whole_seconds
from courtside.schema import FLAG_COLUMNS, SERVE_WIDTH_CODES


def _known_clean_points(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Cleaned rows of matches that have a matches row, joined at point grain."""
    known = unique_matches(matches.select("match_id"))
    return spread_join(points.filter(is_clean_point()), known, ["match_id"], "PointNumber", "left_semi")


def _match_dims(matches: DataFrame, *columns: str) -> DataFrame:
    return unique_matches(matches.select("match_id", *columns))


def match_duration(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Points played and elapsed time of each match, from the current point versions."""
    current = current_played_points(points, matches, "recorded_at")
    return (
        current.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
        )
        .withColumn(
            "duration_seconds",
            whole_seconds(micros_between(F.col("first_at"), F.col("last_at"))),
        )
    )


def set_scores(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match and set: points, games and the set winner when the points agree on one."""
    current = current_played_points(points, matches, "SetNo", "GameNo", "SetWinner")
    won = F.nullif(F.col("SetWinner"), F.lit(0))
    return current.groupBy("match_id", "SetNo").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("GameNo").alias("games"),
        F.when(F.min(won) == F.max(won), F.min(won)).alias("set_winner"),
    )


def numbered_points(points: DataFrame, matches: DataFrame, *columns: str) -> DataFrame:
    """Key and ``columns`` of the current played points whose number is whole, with it as ``point_no``."""
    current = current_played_points(points, matches, *columns)
    return current.filter(F.col("PointNumber").rlike(r"^[0-9]+$")).withColumn(
        "point_no", F.col("PointNumber").cast("long")
    )


def serve_hold_rate(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of service games each side held.

    A game's server and winner are read from its highest-numbered point;
    ``max_by`` keeps that per game in a mergeable aggregate.
    """
    games = (
        numbered_points(points, matches, "SetNo", "GameNo", "PointServer", "PointWinner")
        .groupBy("match_id", "SetNo", "GameNo")
        .agg(
            F.max_by("PointServer", "point_no").alias("server"),
            F.max_by("PointWinner", "point_no").alias("last_winner"),
        )
        .filter(F.col("server").isin(1, 2))
    )
    return (
        games.groupBy("match_id", F.col("server").alias("side"))
        .agg(
            F.count(F.lit(1)).alias("service_games"),
            F.count_if(F.col("last_winner") == F.col("server")).alias("held"),
        )
        .withColumn("hold_rate", ratio(F.col("held"), F.col("service_games")))
    )


def fastest_serves(points: DataFrame, matches: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` fastest measured serves of each season and draw.

    Each match's own top serves are picked first (a superset of the answer),
    so only a handful of rows per match reach the join with matches.
    """
    order = [F.col("Speed_MPH").desc(), F.col("match_id").asc(), F.col("PointNumber").asc()]
    measured = current_played_points(points, matches, "PointServer", "ServeNumber", "Speed_MPH").filter(F.col("Speed_MPH") > 0)
    per_match = (
        measured.select("match_id", "PointNumber", "PointServer", "ServeNumber", "Speed_MPH")
        .withColumn("_r", F.row_number().over(Window.partitionBy("match_id").orderBy(*order)))
        .filter(F.col("_r") <= top)
    )
    dims = _match_dims(matches, "season", "player1", "player2")
    joined = per_match.join(dims, "match_id", "inner").withColumn("draw", draw_digit("match_id"))
    ranked = joined.withColumn("rank", F.row_number().over(Window.partitionBy("season", "draw").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select(
        "season",
        "draw",
        "rank",
        "match_id",
        "PointNumber",
        "ServeNumber",
        "Speed_MPH",
        F.when(F.col("PointServer") == 1, F.col("player1"))
        .when(F.col("PointServer") == 2, F.col("player2"))
        .alias("server_name"),
    )


def _side_rows(df: DataFrame, keys: list[str], per_side: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Unpivots side-paired columns into one row per side (``side`` 1 or 2)."""
    structs = [
        F.struct(F.lit(s).alias("side"), *[pair[s - 1].alias(name) for name, pair in per_side.items()])
        for s in (1, 2)
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def break_point_leaders(points: DataFrame, matches: DataFrame, top: int = 10, min_chances: int = 20) -> DataFrame:
    """Top players per season by break-point conversion, among those with enough chances."""
    flags = [(s, flag) for s in (1, 2) for flag in ("BreakPoint", "BreakPointWon")]
    current = current_played_points(points, matches, *[f"P{s}{flag}" for s, flag in flags])
    per_match = current.groupBy("match_id").agg(*[F.sum(f"P{s}{flag}").alias(f"{flag}_{s}") for s, flag in flags])
    dims = _match_dims(matches, "season", "player1_id", "player2_id")
    sided = _side_rows(
        per_match.join(dims, "match_id", "inner"),
        ["season"],
        {
            "player_id": (F.col("player1_id"), F.col("player2_id")),
            "had": (F.col("BreakPoint_1"), F.col("BreakPoint_2")),
            "won": (F.col("BreakPointWon_1"), F.col("BreakPointWon_2")),
        },
    ).filter(F.col("player_id").isNotNull())
    totals = (
        sided.groupBy("season", "player_id")
        .agg(F.sum("had").alias("had"), F.sum("won").alias("won"))
        .filter(F.col("had") >= min_chances)
        .withColumn("rate", ratio(F.col("won"), F.col("had")))
    )
    order = Window.partitionBy("season").orderBy(F.col("rate").desc(), F.col("won").desc(), F.col("player_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("season", "rank", "player_id", "had", "won", "rate")
    )


def serve_direction_by_player(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Career mix of first-serve directions of each registered player."""
    current = current_played_points(points, matches, "PointServer", "ServeNumber", "ServeWidth").filter(
        (F.col("ServeNumber") == 1) & F.col("ServeWidth").isin(*SERVE_WIDTH_CODES) & F.col("PointServer").isin(1, 2)
    )
    per_match = current.groupBy("match_id", "PointServer", "ServeWidth").agg(F.count(F.lit(1)).alias("n"))
    dims = _match_dims(matches, "player1_id", "player2_id")
    joined = per_match.join(dims, "match_id", "inner").select(
        F.when(F.col("PointServer") == 1, F.col("player1_id")).otherwise(F.col("player2_id")).alias("player_id"),
        F.col("ServeWidth").alias("width"),
        "n",
    )
    counts = joined.filter(F.col("player_id").isNotNull()).groupBy("player_id", "width").agg(F.sum("n").alias("serves"))
    return counts.withColumn(
        "share", ratio(F.col("serves"), F.sum("serves").over(Window.partitionBy("player_id")))
    )


def score_state_win_rate(points: DataFrame, matches: DataFrame) -> DataFrame:
    """How often the server wins the point from each game score, per draw."""
    current = current_played_points(points, matches, "PointServer", "PointWinner", "P1Score", "P2Score").filter(
        F.col("PointServer").isin(1, 2) & F.col("PointWinner").isin(1, 2)
    )
    server_first = F.col("PointServer") == 1
    return (
        current.select(
            draw_digit("match_id").alias("draw"),
            F.when(server_first, F.col("P1Score")).otherwise(F.col("P2Score")).alias("server_score"),
            F.when(server_first, F.col("P2Score")).otherwise(F.col("P1Score")).alias("returner_score"),
            (F.col("PointWinner") == F.col("PointServer")).alias("_won"),
        )
        .groupBy("draw", "server_score", "returner_score")
        .agg(F.count(F.lit(1)).alias("points"), F.count_if("_won").alias("server_won"))
        .withColumn("rate", ratio(F.col("server_won"), F.col("points")))
    )


def court_tracking_coverage(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of each court's points per season that carry ball-tracking data."""
    per_match = (
        points.filter(is_clean_point())
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.count_if(F.col("ServeWidth").isNotNull() & (F.col("ServeWidth") != "")).alias("tracked"),
            F.count_if(F.col("Speed_MPH") > 0).alias("measured_speed"),
        )
    )
    dims = _match_dims(matches, "season", "court")
    return (
        per_match.join(dims, "match_id", "inner")
        .groupBy("season", "court")
        .agg(F.sum("points").alias("points"), F.sum("tracked").alias("tracked"), F.sum("measured_speed").alias("measured_speed"))
        .withColumn("tracked_share", ratio(F.col("tracked"), F.col("points")))
    )


def event_season_summary(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, points, mean rally length and ace points per season, event and draw."""
    per_match = (
        points.filter(is_clean_point())
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("RallyCount").alias("rally_sum"),
            F.count("RallyCount").alias("rally_cnt"),
            F.count_if((F.col("P1Ace") == 1) | (F.col("P2Ace") == 1)).alias("ace_points"),
        )
    )
    dims = _match_dims(matches, "season", "event").withColumn("draw", draw_digit("match_id"))
    return (
        dims.join(per_match, "match_id", "left")
        .groupBy("season", "event", "draw")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("points"),
            ratio(F.sum("rally_sum"), F.sum("rally_cnt")).alias("avg_rally"),
            F.coalesce(F.sum("ace_points"), F.lit(0).cast("long")).alias("aces"),
        )
    )


def serve_width_share_by_season(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Spread of serve directions per season, draw and serve number; missing is a category."""
    per_match = (
        points.filter(is_clean_point() & F.col("ServeNumber").isin(1, 2))
        .groupBy("match_id", "ServeNumber", "ServeWidth")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dims = _match_dims(matches, "season").withColumn("draw", draw_digit("match_id"))
    counts = (
        per_match.join(dims, "match_id", "inner")
        .groupBy("season", "draw", "ServeNumber", F.col("ServeWidth").alias("width"))
        .agg(F.sum("n").alias("serves"))
    )
    group = Window.partitionBy("season", "draw", "ServeNumber")
    return counts.withColumn("share", ratio(F.col("serves"), F.sum("serves").over(group)))


def rally_bucket(rally: Column) -> Column:
    """Fixed rally-length buckets: ``0``, ``1-4``, ``5-8`` and ``9+``."""
    return (
        F.when(rally == 0, F.lit("0"))
        .when(rally <= 4, F.lit("1-4"))
        .when(rally <= 8, F.lit("5-8"))
        .otherwise(F.lit("9+"))
    )


def rally_length_histogram(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Distribution of rally lengths per season and draw in fixed buckets."""
    per_match = (
        points.filter(is_clean_point() & F.col("RallyCount").isNotNull())
        .groupBy("match_id", rally_bucket(F.col("RallyCount")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dims = _match_dims(matches, "season").withColumn("draw", draw_digit("match_id"))
    counts = (
        per_match.join(dims, "match_id", "inner")
        .groupBy("season", "draw", "bucket")
        .agg(F.sum("n").alias("points"))
    )
    return counts.withColumn(
        "share", ratio(F.col("points"), F.sum("points").over(Window.partitionBy("season", "draw")))
    )


def match_flag_totals(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match, the total of each of the 16 point flags; one missing flag makes its total unknown."""
    totals = [
        F.when(F.count_if(F.col(c).isNull()) == 0, F.sum(c)).alias(c) for c in FLAG_COLUMNS
    ]
    per_match = points.filter(is_clean_point()).groupBy("match_id").agg(F.count(F.lit(1)).alias("points"), *totals)
    known = unique_matches(matches.select("match_id"))
    return per_match.join(known, "match_id", "left_semi")


def points_by_side(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Long form of the cleaned points: one row per point and side with that side's own flags."""
    own = {
        "ace": "Ace",
        "double_fault": "DoubleFault",
        "unforced_error": "UnfErr",
        "winner": "Winner",
        "net_point": "NetPoint",
        "net_point_won": "NetPointWon",
        "break_point": "BreakPoint",
        "break_point_won": "BreakPointWon",
        "distance_run": "DistanceRun",
    }
    cleaned = _known_clean_points(points, matches)
    per_side = {
        "is_server": (F.col("PointServer") == 1, F.col("PointServer") == 2),
        "won": (F.col("PointWinner") == 1, F.col("PointWinner") == 2),
    }
    for name, flag in own.items():
        per_side[name] = (F.col(f"P1{flag}"), F.col(f"P2{flag}"))
    return _side_rows(cleaned, ["match_id", "PointNumber"], per_side)


def stats_with_winner(points: DataFrame, matches: DataFrame, metrics=None) -> DataFrame:
    """Player-match rows with the side's stored player id, the season, the draw and whether the side won.

    Only ``metrics`` are computed, if given.
    """
    return (
        player_match_rows(points, matches, keep=["MatchWinner", "player_id"], metrics=metrics)
        .withColumn("season", id_season("match_id"))
        .withColumn("draw", draw_digit("match_id"))
        .withColumn("won", F.col("MatchWinner") == F.col("PointServer"))
    )


def player_season_summary(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Season totals per registered player from the player-match table."""
    used = ["aces", "dfs", "winners", "unforced_errors", "avg_first_serve_speed"]
    rows = stats_with_winner(points, matches, used).filter(F.col("player_id").isNotNull())
    return rows.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("won").alias("wins"),
        F.sum("aces").alias("aces"),
        F.sum("dfs").alias("dfs"),
        F.sum("winners").alias("winners"),
        F.sum("unforced_errors").alias("unforced_errors"),
        F.avg("avg_first_serve_speed").alias("avg_first_serve_speed"),
    )


def player_season_rankings(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Players ranked within each season and draw by matches won (ties share the lowest position)."""
    rows = stats_with_winner(points, matches, metrics=()).filter(F.col("player_id").isNotNull())
    totals = rows.groupBy("season", "draw", "player_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("won").alias("wins")
    )
    order = Window.partitionBy("season", "draw").orderBy(F.col("wins").desc())
    return totals.withColumn("position", F.rank().over(order)).select(
        "season", "draw", "player_id", "matches", "wins", "position"
    )


def decided_matches(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches with a winner and two different stored player ids, with ``winner_id`` and ``loser_id``."""
    winners = match_winner(points, matches).select("match_id", "MatchWinner")
    dims = _match_dims(matches, "player1_id", "player2_id", "scheduled_at")
    joined = winners.join(dims, "match_id", "inner").filter(
        F.col("player1_id").isNotNull()
        & F.col("player2_id").isNotNull()
        & (F.col("player1_id") != F.col("player2_id"))
    )
    first_won = F.col("MatchWinner") == 1
    return joined.select(
        "match_id",
        "scheduled_at",
        "player1_id",
        "player2_id",
        "MatchWinner",
        F.when(first_won, F.col("player1_id")).otherwise(F.col("player2_id")).alias("winner_id"),
        F.when(first_won, F.col("player2_id")).otherwise(F.col("player1_id")).alias("loser_id"),
    )


def head_to_head(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Win-loss record of every pair of registered players who met."""
    decided = decided_matches(points, matches).select(
        F.least("player1_id", "player2_id").alias("player_a"),
        F.greatest("player1_id", "player2_id").alias("player_b"),
        "winner_id",
    )
    return decided.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner_id") == F.col("player_a")).alias("wins_a"),
        F.count_if(F.col("winner_id") == F.col("player_b")).alias("wins_b"),
    )


def rally_length_frequency(
    points: DataFrame, matches: DataFrame, seasons=(2016, 2017, 2018, 2019, 2021, 2022), draw: str = "1"
) -> DataFrame:
    """Frequency of player 1's mean serve rally length in an export of chosen seasons and draw."""
    stats = player_match_rows(points, matches, metrics=["p1_serve_avg_rally_length"])
    chosen = stats.filter(
        (draw_digit("match_id") == draw)
        & id_season("match_id").isin(*seasons)
        & F.col("p1_serve_avg_rally_length").isNotNull()
    )
    return (
        chosen.groupBy("p1_serve_avg_rally_length")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("p1_serve_avg_rally_length")
    )


# Point numbers per chunk when numbering a match's points (bounds each window).
POINTS_PER_CHUNK = 1 << 16


def longest_point_streak(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Longest run of consecutive points won by each side of each match.

    Points are ordered by their number; runs are found per chunk of point
    numbers and joined up across chunk edges (see
    :func:`courtside.operators.sequence.runs`), so a very long match is spread
    over many tasks.  Ties between equally long runs go to the earliest.
    """
    numbered = numbered_points(points, matches, "PointWinner")
    order = [F.col("point_no"), F.col("PointNumber")]
    chunk = F.floor(F.col("point_no") / POINTS_PER_CHUNK)
    streaks = sequence.runs(numbered, ["match_id"], "PointWinner", order, chunk, "PointNumber").filter(
        F.col("PointWinner").isin(1, 2)
    )
    earliest_longest = F.struct(F.col("length"), -F.col("chunk"), -F.col("run_no"))
    return streaks.groupBy("match_id", F.col("PointWinner").alias("side")).agg(
        F.max("length").cast("int").alias("longest"),
        F.max_by("PointNumber", earliest_longest).alias("starts_at"),
    )


def player_form_rolling(points: DataFrame, matches: DataFrame, last: int = 5) -> DataFrame:
    """Each player's win rate over their last ``last`` matches, after every match.

    A player's matches are numbered in schedule order per week (bounded
    chunks), and the trailing window is an equi-join on those numbers.
    """
    decided = match_winner(points, matches).select("match_id", "MatchWinner")
    dims = _match_dims(matches, "player1_id", "player2_id", "scheduled_at")
    sides = _side_rows(
        decided.join(dims, "match_id", "inner"),
        ["match_id", "scheduled_at", "MatchWinner"],
        {"player_id": (F.col("player1_id"), F.col("player2_id"))},
    ).filter(F.col("player_id").isNotNull())
    played = sides.select(
        "player_id", "match_id", "scheduled_at", (F.col("MatchWinner") == F.col("side")).alias("won")
    ).withColumn("_win", F.col("won").cast("int"))
    placed = sequence.positions(
        played,
        ["player_id"],
        [F.col("scheduled_at"), F.col("match_id")],
        F.date_trunc("week", F.col("scheduled_at")),
    )
    rolled = sequence.trailing_sum(placed, ["player_id"], "pos", "_win", last)
    return rolled.select(
        "player_id",
        "match_id",
        "scheduled_at",
        "won",
        F.col("_win_sum").cast("int").alias("last5_wins"),
        F.col("_win_rows").cast("int").alias("last5_matches"),
        ratio(F.col("_win_sum"), F.col("_win_rows")).alias("form"),
    )
