"""Column names, types and category lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Marker rows that head each match's point log and hold no point.
MARKER_POINT_NUMBERS = ("0X", "0Y")
# Markers including the plain '0' that some matches carry instead of '0Y'.
ALL_MARKER_POINT_NUMBERS = ("0X", "0Y", "0")

# Per-player point flags: every one exists as P1<name> and P2<name>.
FLAG_NAMES = (
    "Ace",
    "DoubleFault",
    "UnfErr",
    "Winner",
    "NetPoint",
    "NetPointWon",
    "BreakPoint",
    "BreakPointWon",
)

# Serve directions in output column order, with the column-name suffix of each.
SERVE_WIDTHS = (
    ("B", "body"),
    ("BC", "body_center"),
    ("BW", "body_wide"),
    ("C", "tee"),
    ("W", "wide"),
)
SERVE_WIDTH_CODES = tuple(code for code, _ in SERVE_WIDTHS)

# The 30 point columns the match metrics read, in their documented order.
METRIC_POINT_FIELDS = [
    ("match_id", T.StringType()),
    ("PointNumber", T.StringType()),
    ("SetWinner", T.IntegerType()),
    ("PointServer", T.IntegerType()),
    ("PointWinner", T.IntegerType()),
    ("ServeNumber", T.IntegerType()),
    ("Speed_MPH", T.DoubleType()),
    ("RallyCount", T.IntegerType()),
    ("ServeWidth", T.StringType()),
    ("ServeDepth", T.StringType()),
    ("ReturnDepth", T.StringType()),
    ("WinnerShotType", T.StringType()),
    ("P1DistanceRun", T.DoubleType()),
    ("P2DistanceRun", T.DoubleType()),
    ("P1Ace", T.IntegerType()),
    ("P2Ace", T.IntegerType()),
    ("P1DoubleFault", T.IntegerType()),
    ("P2DoubleFault", T.IntegerType()),
    ("P1UnfErr", T.IntegerType()),
    ("P2UnfErr", T.IntegerType()),
    ("P1Winner", T.IntegerType()),
    ("P2Winner", T.IntegerType()),
    ("P1NetPoint", T.IntegerType()),
    ("P2NetPoint", T.IntegerType()),
    ("P1NetPointWon", T.IntegerType()),
    ("P2NetPointWon", T.IntegerType()),
    ("P1BreakPoint", T.IntegerType()),
    ("P2BreakPoint", T.IntegerType()),
    ("P1BreakPointWon", T.IntegerType()),
    ("P2BreakPointWon", T.IntegerType()),
]
METRIC_POINT_COLUMNS = [name for name, _ in METRIC_POINT_FIELDS]

# The remaining point columns: game position, score and the two timestamps.
EXTRA_POINT_FIELDS = [
    ("SetNo", T.IntegerType()),
    ("GameNo", T.IntegerType()),
    ("P1Score", T.StringType()),
    ("P2Score", T.StringType()),
    ("recorded_at", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
]
POINT_FIELDS = METRIC_POINT_FIELDS + EXTRA_POINT_FIELDS
POINT_COLUMNS = [name for name, _ in POINT_FIELDS]
POINT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POINT_FIELDS])

# The 16 per-player flag columns, P1 before P2 for each flag.
FLAG_COLUMNS = [f"P{side}{flag}" for flag in FLAG_NAMES for side in (1, 2)]

MATCH_FIELDS = [
    ("match_id", T.StringType()),
    ("season", T.IntegerType()),
    ("event", T.StringType()),
    ("match_num", T.IntegerType()),
    ("round", T.StringType()),
    ("court", T.StringType()),
    ("player1", T.StringType()),
    ("player2", T.StringType()),
    ("player1_id", T.LongType()),
    ("player2_id", T.LongType()),
    ("status", T.StringType()),
    ("scheduled_at", T.TimestampNTZType()),
]
MATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MATCH_FIELDS])

# Output of the player-match table, in column order.
STATS_FIELDS = [
    ("match_id", T.StringType()),
    ("PointServer", T.IntegerType()),
    ("avg_first_serve_speed", T.DoubleType()),
    ("avg_second_serve_speed", T.DoubleType()),
    ("aces", T.LongType()),
    ("dfs", T.LongType()),
    ("unforced_errors", T.LongType()),
    ("net_perc", T.DoubleType()),
    ("bp_perc", T.DoubleType()),
    ("first_serve_perc", T.DoubleType()),
    ("first_serve_won_perc", T.DoubleType()),
    ("second_serve_won_perc", T.DoubleType()),
    ("winners", T.LongType()),
    ("winners_bh", T.LongType()),
    ("winners_fh", T.LongType()),
    ("avg_dist_run", T.DoubleType()),
    ("p1_serve_avg_rally_length", T.DoubleType()),
    ("p1_return_avg_rally_length", T.DoubleType()),
    ("p2_serve_avg_rally_length", T.DoubleType()),
    ("p2_return_avg_rally_length", T.DoubleType()),
    ("perc_first_body", T.DoubleType()),
    ("perc_first_body_center", T.DoubleType()),
    ("perc_first_body_wide", T.DoubleType()),
    ("perc_first_tee", T.DoubleType()),
    ("perc_first_wide", T.DoubleType()),
    ("perc_second_body", T.DoubleType()),
    ("perc_second_body_center", T.DoubleType()),
    ("perc_second_body_wide", T.DoubleType()),
    ("perc_second_tee", T.DoubleType()),
    ("perc_second_wide", T.DoubleType()),
    ("perc_ctl", T.DoubleType()),
    ("perc_deep", T.DoubleType()),
    ("wonby", T.StringType()),
    ("player", T.StringType()),
]
STATS_COLUMNS = [name for name, _ in STATS_FIELDS]
STATS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATS_FIELDS])
METRIC_COLUMNS = STATS_COLUMNS[2:32]
RALLY_COLUMNS = [
    "p1_serve_avg_rally_length",
    "p1_return_avg_rally_length",
    "p2_serve_avg_rally_length",
    "p2_return_avg_rally_length",
]
FIRST_DIRECTION_COLUMNS = [f"perc_first_{suffix}" for _, suffix in SERVE_WIDTHS]
SECOND_DIRECTION_COLUMNS = [f"perc_second_{suffix}" for _, suffix in SERVE_WIDTHS]

# Seasons and draw written by the season export when none are given.
DEFAULT_EXPORT_SEASONS = (2016, 2017, 2018, 2019, 2021, 2022)
DEFAULT_EXPORT_DRAW = "1"
