"""Hand-worked player-match table on a tiny invented tournament, plus one-change edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans import matches as match_plans
from courtside.plans import metrics
from courtside.schema import METRIC_POINT_FIELDS, STATS_FIELDS

PREFIX = "2021-grassopen-"
FLAGS = [name for name, _ in METRIC_POINT_FIELDS[14:]]

# Invented points: id, point, set winner, server, point winner, serve number,
# mph, rally, width, depth, return depth, shot type, run 1, run 2, flags set to 1.
POINTS = [
    ("1101", "0X", 0, 0, 0, 0, 0, 0, None, None, None, "0", 0, 0, ""),
    ("1101", "0Y", 0, 1, 0, 0, 0, 0, None, None, None, "0", 0, 0, ""),
    ("1101", "1", 0, 1, 1, 1, 120, 1, "C", "CTL", None, "F", 1, 2, "P1Ace P1Winner"),
    ("1101", "2", 0, 1, 2, 1, 110, 4, "W", "NCTL", "D", "B", 10, 12, "P2Winner P1NetPoint"),
    ("1101", "3", 0, 1, 1, 2, 90, 3, "B", "NCTL", "ND", "0", 7, 8, "P2UnfErr P1NetPoint P1NetPointWon"),
    ("1101", "4", 0, 1, 2, 0, 0, 0, None, None, None, "0", 0, 0, "P1DoubleFault P1UnfErr"),
    ("1101", "5", 1, 1, 1, 1, 0, 2, None, None, "D", "0", 6, 0, "P2BreakPoint"),
    ("1101", "6", 0, 2, 2, 1, 100, 5, "BW", "CTL", "D", "0", 20, 18, "P1UnfErr"),
    ("1101", "7", 2, 2, 2, 1, 104, 1, "BC", "CTL", None, "0", 0, 0, "P2Ace P2Winner"),
    ("1101", "8", 0, 2, 1, 2, 80, 6, "W", "NCTL", "ND", "F", 16, 20, "P1Winner P1BreakPoint P1BreakPointWon"),
    ("1101", "9", 2, 2, 2, 1, 108, 4, "BW", "NCTL", "ND", "0", 10, 6, ""),
    ("2101", "1", 2, 1, 2, 1, 0, 3, None, None, None, "0", 0, 0, "P1UnfErr"),
    ("2101", "2", 1, 2, 1, 1, 0, 5, None, None, None, "0", 0, 0, "P1Winner"),
    ("1102", "1", 0, 1, 1, 1, 115, 1, "C", "CTL", None, "0", 0, 0, "P1Ace"),
    ("1199", "1", 1, 1, 1, 1, 115, 1, "C", "CTL", None, "0", 0, 0, "P1Ace"),
]
# Invented matches: 1102 has no completed set, 1103 has no points, 1199 has no record.
MATCHES = [
    ("1101", "Alder", "Birch"),
    ("2101", "Cedar", "Dogwood"),
    ("1102", "Elm", "Fir"),
    ("1103", "Gum", "Hazel"),
]

POINT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in METRIC_POINT_FIELDS])


def point_rows(rows):
    out = []
    for rid, pn, sw, ps, pw, sn, mph, rally, width, depth, ret, shot, run1, run2, flags in rows:
        on = set(flags.split())
        out.append(
            (PREFIX + rid, pn, sw, ps, pw, sn, None if mph is None else float(mph), rally, width, depth, ret, shot,
             None if run1 is None else float(run1), None if run2 is None else float(run2))
            + tuple(1 if f in on else 0 for f in FLAGS)
        )
    return out


def frames(spark, rows=POINTS, matches=MATCHES):
    points = spark.createDataFrame(point_rows(rows), POINT_SCHEMA)
    m = spark.createDataFrame([(PREFIX + i, a, b) for i, a, b in matches], "match_id string, player1 string, player2 string")
    return points, m


def stats_by_player(spark, rows=POINTS, matches=MATCHES):
    points, m = frames(spark, rows, matches)
    return {r["player"]: r for r in metrics.player_match_stats(points, m).collect()}


EXPECTED = {
    "Alder": dict(
        PointServer=1, avg_first_serve_speed=115, avg_second_serve_speed=90, aces=1, dfs=1, unforced_errors=2,
        net_perc=1 / 2, bp_perc=1, first_serve_perc=3 / 5, first_serve_won_perc=2 / 3, second_serve_won_perc=1,
        winners=2, winners_bh=0, winners_fh=2, avg_dist_run=10, p1_serve_avg_rally_length=2,
        p1_return_avg_rally_length=4, p2_serve_avg_rally_length=None, p2_return_avg_rally_length=None,
        perc_first_body=None, perc_first_body_center=None, perc_first_body_wide=None, perc_first_tee=1 / 3,
        perc_first_wide=1 / 3, perc_second_body=1, perc_second_body_center=None, perc_second_body_wide=None,
        perc_second_tee=None, perc_second_wide=None, perc_ctl=1 / 5, perc_deep=1 / 4, wonby="Birch",
    ),
    "Birch": dict(
        PointServer=2, avg_first_serve_speed=104, avg_second_serve_speed=80, aces=1, dfs=0, unforced_errors=1,
        net_perc=None, bp_perc=0, first_serve_perc=3 / 4, first_serve_won_perc=1, second_serve_won_perc=None,
        winners=2, winners_bh=1, winners_fh=0, avg_dist_run=11, p1_serve_avg_rally_length=None,
        p1_return_avg_rally_length=None, p2_serve_avg_rally_length=4, p2_return_avg_rally_length=2,
        perc_first_body=None, perc_first_body_center=1 / 3, perc_first_body_wide=2 / 3, perc_first_tee=None,
        perc_first_wide=None, perc_second_body=None, perc_second_body_center=None, perc_second_body_wide=None,
        perc_second_tee=None, perc_second_wide=1, perc_ctl=1 / 2, perc_deep=2 / 5, wonby="Birch",
    ),
    "Cedar": dict(
        PointServer=1, avg_first_serve_speed=None, avg_second_serve_speed=None, aces=0, dfs=0, unforced_errors=1,
        net_perc=None, bp_perc=None, first_serve_perc=1, first_serve_won_perc=None, second_serve_won_perc=None,
        winners=1, winners_bh=None, winners_fh=None, avg_dist_run=None, perc_ctl=None, perc_deep=None,
        p1_serve_avg_rally_length=None, p1_return_avg_rally_length=None, wonby="Cedar",
    ),
    "Dogwood": dict(
        PointServer=2, avg_first_serve_speed=None, aces=0, dfs=0, unforced_errors=0, first_serve_perc=1,
        winners=0, winners_bh=None, p2_serve_avg_rally_length=None, wonby="Cedar",
    ),
}


def assert_close(got, want, label):
    if want is None:
        assert got is None, f"{label}: expected null, got {got}"
    else:
        assert got is not None and got == pytest.approx(want), f"{label}: {got} != {want}"


def test_golden_player_match_stats(spark):
    rows = stats_by_player(spark)
    assert set(rows) == {"Alder", "Birch", "Cedar", "Dogwood"}
    for player, cells in EXPECTED.items():
        for column, want in cells.items():
            assert_close(rows[player][column], want, f"{player}.{column}")


def test_output_columns_and_types(spark):
    points, m = frames(spark)
    df = metrics.player_match_stats(points, m)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(n, t) for n, t in STATS_FIELDS]


def replace_point(rows, rid, point, **changes):
    names = ["id", "pn", "sw", "ps", "pw", "sn", "mph", "rally", "width", "depth", "ret", "shot", "run1", "run2", "flags"]
    out = []
    for r in rows:
        if r[0] == rid and r[1] == point:
            d = dict(zip(names, r))
            d.update(changes)
            r = tuple(d[n] for n in names)
        out.append(r)
    return out


def test_null_flag_makes_its_sum_unknown(spark):
    points, m = frames(spark)
    first_point = (F.col("match_id") == PREFIX + "1101") & (F.col("PointNumber") == "1")
    points = points.withColumn("P2Ace", F.when(~first_point, F.col("P2Ace")))
    rows = {r["player"]: r for r in metrics.player_match_stats(points, m).collect()}
    assert rows["Alder"]["aces"] is None
    assert rows["Birch"]["aces"] == 1


def test_null_rally_count_blanks_that_mean(spark):
    rows = stats_by_player(spark, replace_point(POINTS, "1101", "2", rally=None))
    assert rows["Alder"]["p1_serve_avg_rally_length"] is None
    assert rows["Birch"]["p2_return_avg_rally_length"] is None
    assert rows["Alder"]["p1_return_avg_rally_length"] == pytest.approx(4)


def test_repeated_point_number_counts_once_in_rates(spark):
    repeat = ("1101", "1", 0, 1, 1, 1, 120, 1, "W", "CTL", None, "F", 1, 2, "P1Ace P1Winner")
    rows = stats_by_player(spark, POINTS + [repeat])
    alder = rows["Alder"]
    assert alder["aces"] == 2
    assert alder["first_serve_perc"] == pytest.approx(3 / 5)
    assert alder["perc_first_wide"] == pytest.approx(1 / 2)
    assert alder["perc_first_tee"] == pytest.approx(1 / 4)


def test_marker_with_set_gives_a_winner(spark):
    marker = ("1102", "0X", 2, 0, 0, 0, 0, 0, None, None, None, "0", 0, 0, "")
    rows = stats_by_player(spark, POINTS + [marker])
    assert rows["Elm"]["wonby"] == "Fir"
    assert len(rows) == 5


def test_plain_zero_point_stays(spark):
    changed = replace_point(POINTS, "1101", "0X", pn="0", flags="P1UnfErr", ret="D")
    rows = stats_by_player(spark, changed)
    assert len(rows) == 4
    assert rows["Alder"]["unforced_errors"] == 3
    assert rows["Alder"]["perc_deep"] == pytest.approx(1 / 4)


def test_half_rally_mean_is_kept(spark):
    changed = POINTS
    for pn, rally in (("6", 1), ("7", 1), ("8", 0), ("9", 0)):
        changed = replace_point(changed, "1101", pn, rally=rally)
    rows = stats_by_player(spark, changed)
    assert rows["Birch"]["p2_serve_avg_rally_length"] == pytest.approx(0.5)


def test_absent_width_is_a_null_column(spark):
    rows = stats_by_player(spark, replace_point(POINTS, "1101", "3", width="W"))
    assert all(r["perc_second_body"] is None for r in rows.values())


def test_null_set_winner_counts_as_no_set(spark):
    rows = stats_by_player(spark, replace_point(POINTS, "1101", "1", sw=None))
    assert rows["Alder"]["wonby"] == "Birch"


def test_repeated_match_row_counts_once(spark):
    rows = stats_by_player(spark, POINTS, MATCHES + [("1101", "Alder", "Birch")])
    assert rows["Alder"]["aces"] == 1
    assert len(rows) == 4


def test_match_winner_ties_go_to_player_one(spark):
    points, m = frames(spark)
    won = {r["match_id"][-4:]: r for r in match_plans.match_winner(points, m).collect()}
    assert won["2101"]["MatchWinner"] == 1 and won["2101"]["wonby"] == "Cedar"
    assert won["1101"]["MatchWinner"] == 2
    assert "1102" not in won and "1199" not in won


def test_row_order_does_not_matter(spark):
    points, m = frames(spark)
    base = sorted(map(tuple, metrics.player_match_stats(points, m).collect()))
    shuffled = points.repartition(5).orderBy(points.PointNumber.desc())
    again = sorted(map(tuple, metrics.player_match_stats(shuffled, m.repartition(3)).collect()))
    assert base == again


def test_directions_sum_to_at_most_one(spark):
    rows = stats_by_player(spark)
    for r in rows.values():
        total = sum(r[c] or 0 for c in ("perc_first_body", "perc_first_body_center", "perc_first_body_wide",
                                        "perc_first_tee", "perc_first_wide"))
        assert total <= 1 + 1e-12


def test_rows_are_unique_per_match_and_side(spark):
    points, m = frames(spark)
    df = metrics.player_match_stats(points, m)
    assert df.count() == df.select("match_id", "PointServer").distinct().count()
