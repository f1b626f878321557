"""Pipeline steps on small hand-made tables with expected rows written by hand."""

import pytest

from courtside import jobs
from courtside.plans import metrics, steps
from courtside.schema import METRIC_COLUMNS, METRIC_POINT_COLUMNS, RALLY_COLUMNS
from tests.support import spark_rows

#: Values that matter to a test replace these in a made-up point.
POINT = {
    "match_id": "2019-grassopen-1001", "SetNo": 1, "GameNo": 1, "SetWinner": 0, "PointServer": 1, "PointWinner": 1,
    "ServeNumber": 1, "Speed_MPH": 100.0, "RallyCount": 3, "ServeWidth": "W", "P1Ace": 0, "P2Ace": 0,
    "P1DistanceRun": 5.0, "P2DistanceRun": 6.0,
}


def write_tables(spark, like, folder, points):
    """Writes one match, Ann against Bea, with ``points``; the columns are those of the tables in ``like``."""
    matches = [{"match_id": POINT["match_id"], "season": 2019, "player1": "Ann", "player2": "Bea", "status": "complete"}]
    rows = [{**POINT, "PointNumber": str(i), **p} for i, p in enumerate(points, 1)]
    for name, found in (("points", rows), ("matches", matches)):
        schema = spark.read.parquet(f"{like}/{name}.parquet").schema
        frame = [tuple(row.get(f.name) for f in schema) for row in found]
        spark.createDataFrame(frame, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def tables(spark, sf_small, tmp_path):
    return lambda points: write_tables(spark, sf_small, tmp_path, points)


def test_only_side_codes_one_and_two_have_a_name(spark, tables):
    folder = tables([{"PointServer": 0}, {"PointServer": 1}, {"PointServer": 2}, {"PointServer": 2}])
    assert {(r.PointServer, r.player) for r in steps.if_else(spark, folder).collect()} == {(0, None), (1, "Ann"), (2, "Bea")}


def test_direction_shares_are_those_of_first_serves(spark, tables):
    second = [{"ServeNumber": 2, "ServeWidth": "B"}] * 3
    folder = tables([{"ServeWidth": "W"}, {"ServeWidth": "W"}, {"ServeWidth": "W"}, {"ServeWidth": "B"}, *second])
    (row,) = steps.max_skip_null(spark, folder).collect()
    assert (row.W, row.B, row.C) == (0.75, 0.25, None)


def test_zero_is_not_measured_in_every_numeric_column(spark, tables):
    folder = tables([{"P1DistanceRun": 0.0}, {"Speed_MPH": 0.0}])
    rows = sorted(steps.null_if_all_columns(spark, folder).select("PointNumber", "P1DistanceRun", "P2DistanceRun", "Speed_MPH").collect())
    assert [tuple(r) for r in rows] == [("1", None, 6.0, 100.0), ("2", 5.0, 6.0, None)]


def test_a_missing_ace_flag_makes_the_total_unknown(spark, tables):
    folder = tables([{"P1Ace": 1}, {}, {"PointServer": 2, "P2Ace": 1}, {"PointServer": 2, "P1Ace": None}])
    found = {r.PointServer: (r.aces, r.aces_per_point) for r in steps.arithmetic(spark, folder).collect()}
    assert found == {1: (1, 0.5), 2: (None, None)}


def test_left_join_all_folds_every_metric(spark, sf_small):
    points, matches = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("points", "matches"))
    folded = steps.left_join_all(spark, sf_small)
    assert sorted(folded.columns[2:]) == sorted(METRIC_COLUMNS)
    assert spark_rows(folded, folded.columns) == spark_rows(metrics.side_metrics(points, matches, folded.columns[2:]))


M, OTHER = POINT["match_id"], "2019-grassopen-2002"
FLAGS = {f"P{s}{flag}": 0 for s in (1, 2) for flag in ("Ace", "DoubleFault", "UnfErr", "Winner", "NetPoint", "NetPointWon", "BreakPoint", "BreakPointWon")}
FIRST = {"PointNumber": "1", "P1Ace": 1, "P1NetPoint": 1, "P1NetPointWon": 1}
#: A made-up log: a marker row, a repeated point, gaps, server code 0, a row without a number, a match without a matches row.
LOG = [
    {"PointNumber": "0X", "PointServer": 0, "ServeNumber": 0, "PointWinner": 0, "Speed_MPH": 0.0, "RallyCount": 0, "ServeWidth": None},
    FIRST,
    FIRST,
    {"PointNumber": "2", "ServeNumber": 2, "PointWinner": 2, "Speed_MPH": 0.0, "RallyCount": None, "ServeWidth": None, "P1UnfErr": 1, "P1NetPoint": 1, "WinnerShotType": "B"},
    {"PointNumber": "3", "PointServer": 2, "PointWinner": 2, "Speed_MPH": 90.0, "RallyCount": 5, "ServeWidth": "B", "SetWinner": 2, "P2Ace": 1, "P2UnfErr": None, "P1DistanceRun": 0.0},
    {"PointNumber": "4", "PointServer": 0, "Speed_MPH": 80.0, "RallyCount": 0, "ServeWidth": "C", "SetWinner": 2},
    {"PointNumber": "5", "PointWinner": 2, "ServeWidth": None},
    {"PointNumber": None, "Speed_MPH": 70.0, "SetWinner": 1},
    {"match_id": OTHER, "PointNumber": "1", "Speed_MPH": 60.0, "SetWinner": 1},
]
NUMBERS = ["0X", "1", "1", "2", "3", "4", "5", None]
SPEEDS = [None, 100.0, 100.0, None, 90.0, 80.0, 100.0, 70.0]

#: Step, columns to look at, and the rows they hold.
EXPECTED = {
    "select_columns": ("match_id PointNumber", [(M, n) for n in NUMBERS] + [(OTHER, "1")]),
    "drop_columns": ("match_id PointServer aces", [(M, 1, 2), (M, 2, 1)]),
    "rename_columns": ("PointServer avg_first_serve_speed avg_second_serve_speed", [(1, 100.0, None), (2, 90.0, None)]),
    "derive_columns": ("PointNumber season draw speed", [(n, 2019, "1", v) for n, v in zip(NUMBERS, SPEEDS)] + [("1", 2019, "2", 60.0)]),
    "conditional_update": ("match_id SetWinner n", [(M, 0, 0.0), (M, 1, 1.0), (M, 2, 2.0), (OTHER, 1, 1.0)]),
    "filter_rows": ("PointNumber", [("2",)]),
    "filter_groups": ("PointServer aces", [(1, 2), (2, 1)]),
    "inner_join": ("PointNumber player1 player2", [(n, "Ann", "Bea") for n in NUMBERS]),
    "composite_join": ("PointServer serve total first_serve_perc", [(0, 1, 1, 1.0), (1, 2, 3, 2 / 3), (2, 1, 1, 1.0)]),
    "join_back": ("PointNumber MatchWinner wonby", [(n, 2, "Bea") for n in NUMBERS]),
    "strict_sum": ("p1_unforced p2_unforced", [(1, None)]),
    "mean_skip_null": ("p1_avg_dist p2_avg_dist", [(5.0, 6.0)]),
    "strict_mean": ("PointServer avg_rally", [(0, 0.0), (1, None), (2, 5.0)]),
    "count_distinct": ("PointServer ServeNumber points", [(0, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1)]),
    "string_max": ("match_id player1 player2", [(M, "Ann", "Bea")]),
    "ratio_of_sums": ("p1_net_perc p2_net_perc", [(2 / 3, None)]),
    "distinct_ratio": ("PointServer first_serve_perc first_serve_won_perc", [(1, 2 / 3, 0.5), (2, 1.0, 1.0)]),
    "distinct_rows": ("match_id PointNumber", [(M, n) for n in dict.fromkeys(NUMBERS)] + [(OTHER, "1")]),
    "frequency_table": ("RallyCount n", [(0, 1), (3, 3), (5, 1)]),
    "row_number": ("SetWinner n row_number", [(2, 2, 1), (1, 1, 2)]),
    "group_mean": ("PointNumber avg_serve_speed", [("1", 100.0), ("1", 100.0), ("2", None), ("3", 90.0), ("4", 80.0), ("5", 100.0)]),
    "share_of_group": ("PointServer ServeNumber ServeWidth share", [(1, 1, "W", 0.5), (1, 1, None, 0.5), (1, 2, None, 1.0), (2, 1, "B", 1.0)]),
    "sort_desc": ("SetWinner n", [(2, 2), (1, 1)]),
    "top_per_group": ("match_id MatchWinner", [(M, 2)]),
    "union_fill": (" ".join(["PointServer", *RALLY_COLUMNS]), [(1, None, 5.0, None, None), (2, None, None, 5.0, None)]),
    "stack_frames": ("match_id PointServer season", [(M, 1, 2019), (M, 2, 2019)]),
    "unpivot_sides": ("PointServer unforced_errors", [(1, 1), (2, None)]),
    "pivot_values": ("PointServer 1 2", [(1, 100.0, None), (2, 90.0, None)]),
    "pivot_shares": ("PointServer perc_first_wide perc_first_body perc_first_tee", [(1, 0.5, None, None), (2, None, 1.0, None)]),
    "null_if": ("PointNumber Speed_MPH", [*zip(NUMBERS, SPEEDS), ("1", 60.0)]),
    "null_where": ("PointServer avg_rally", [(0, None), (1, None), (2, 5.0)]),
    "recode": ("PointServer unforced_errors", [("1", 1), ("2", None)]),
    "cast_numeric": ("PointServer unforced_errors", [(1.0, 1), (2.0, None)]),
    "mask_when_all_null": ("PointServer p1_return_avg_rally_length", [(1, 5.0), (2, None)]),
    "substring": ("match_id draw", [(M, "1")]),
}
IN_ORDER = {"frequency_table", "sort_desc"}


@pytest.fixture(scope="module")
def log(spark, sf_small, tmp_path_factory):
    return write_tables(spark, sf_small, tmp_path_factory.mktemp("log"), [{"WinnerShotType": "0", **FLAGS, **p} for p in LOG])


@pytest.mark.parametrize("name", EXPECTED)
def test_step_on_a_small_log(spark, log, name):
    columns, rows = EXPECTED[name]
    found = [tuple(r) for r in getattr(steps, name)(spark, log).select(*(f"`{c}`" for c in columns.split())).collect()]
    order = (lambda rows: rows) if name in IN_ORDER else (lambda rows: sorted(rows, key=repr))
    assert order(found) == order(rows)


def test_steps_keep_only_their_columns(spark, log):
    assert steps.select_columns(spark, log).columns == METRIC_POINT_COLUMNS
    assert steps.drop_columns(spark, log).columns == ["match_id", "PointServer", *METRIC_COLUMNS]


def test_rally_lengths_are_blank_where_directions_are_not_tracked(spark, tables):
    folder = tables([{"ServeWidth": None}, {"ServeWidth": None, "PointServer": 2}, {"PointServer": 2, "ServeWidth": "W"}])
    rows = {r.PointServer: r for r in steps.mask_when_all_null(spark, folder).collect()}
    assert rows[1].p1_serve_avg_rally_length is None and rows[2].p2_serve_avg_rally_length == 3.0


def test_one_match_is_looked_up_with_markers_and_repeats(spark, log):
    found = jobs.match_lookup(spark, log, match_id=M).select("PointNumber", "player1", "MatchWinner", "wonby").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(n, "Ann", 2, "Bea") for n in NUMBERS], key=repr)
    assert jobs.match_lookup(spark, log, match_id=OTHER).count() == 0


def test_draws_are_written_apart(spark, log, tmp_path):
    written = jobs.draw_split(spark, log, str(tmp_path / "draws"))
    assert sorted(tuple(r) for r in written.select("match_id", "PointServer", "draw").collect()) == [(M, 1, "1"), (M, 2, "1")]
    assert [p.name for p in (tmp_path / "draws").iterdir() if p.is_dir()] == ["draw=1"]
