"""Each query against independent step-by-step SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from courtside import jobs
from courtside.plans import form_sql, metrics_sql, players_sql, quality_sql, reports_sql, serving_sql
from tests.support import assert_same_rows, duck_connection, duck_frame

CHECKED = {
    "player_match_stats": metrics_sql.PLAYER_MATCH_STATS_SQL,
    "clean_points": metrics_sql.CLEAN_POINTS_SQL,
    "match_winner": metrics_sql.MATCH_WINNER_SQL,
    "player_labels": metrics_sql.PLAYER_LABELS_SQL,
    "serve_speed": metrics_sql.SERVE_SPEED_SQL,
    "aces": metrics_sql.ACES_SQL,
    "double_faults": metrics_sql.DOUBLE_FAULTS_SQL,
    "unforced_errors": metrics_sql.UNFORCED_ERRORS_SQL,
    "net_point_rate": metrics_sql.NET_POINT_RATE_SQL,
    "break_point_rate": metrics_sql.BREAK_POINT_RATE_SQL,
    "first_serve_rate": metrics_sql.FIRST_SERVE_RATE_SQL,
    "first_serve_won_rate": metrics_sql.FIRST_SERVE_WON_RATE_SQL,
    "second_serve_won_rate": metrics_sql.SECOND_SERVE_WON_RATE_SQL,
    "winners": metrics_sql.WINNERS_SQL,
    "backhand_winners": metrics_sql.BACKHAND_WINNERS_SQL,
    "forehand_winners": metrics_sql.FOREHAND_WINNERS_SQL,
    "distance_run": metrics_sql.DISTANCE_RUN_SQL,
    "rally_length": metrics_sql.RALLY_LENGTH_SQL,
    "first_serve_direction": metrics_sql.FIRST_SERVE_DIRECTION_SQL,
    "second_serve_direction": metrics_sql.SECOND_SERVE_DIRECTION_SQL,
    "serve_depth_rate": metrics_sql.SERVE_DEPTH_RATE_SQL,
    "deep_return_rate": metrics_sql.DEEP_RETURN_RATE_SQL,
    "points_current": quality_sql.POINTS_CURRENT_SQL,
    "point_number_conflicts": quality_sql.POINT_NUMBER_CONFLICTS_SQL,
    "late_points": quality_sql.LATE_POINTS_SQL,
    "match_coverage": quality_sql.MATCH_COVERAGE_SQL,
    "retirement_check": quality_sql.RETIREMENT_CHECK_SQL,
    "points_validation": quality_sql.POINTS_VALIDATION_SQL,
    "matches_clean": players_sql.MATCHES_CLEAN_SQL,
    "player_resolution": players_sql.PLAYER_RESOLUTION_SQL,
    "match_duration": reports_sql.MATCH_DURATION_SQL,
    "set_scores": reports_sql.SET_SCORES_SQL,
    "serve_hold_rate": reports_sql.SERVE_HOLD_RATE_SQL,
    "fastest_serves": reports_sql.FASTEST_SERVES_SQL,
    "break_point_leaders": reports_sql.BREAK_POINT_LEADERS_SQL,
    "serve_direction_by_player": reports_sql.SERVE_DIRECTION_BY_PLAYER_SQL,
    "score_state_win_rate": reports_sql.SCORE_STATE_WIN_RATE_SQL,
    "court_tracking_coverage": reports_sql.COURT_TRACKING_COVERAGE_SQL,
    "event_season_summary": reports_sql.EVENT_SEASON_SUMMARY_SQL,
    "serve_width_share_by_season": reports_sql.SERVE_WIDTH_SHARE_BY_SEASON_SQL,
    "rally_length_histogram": reports_sql.RALLY_LENGTH_HISTOGRAM_SQL,
    "match_flag_totals": reports_sql.MATCH_FLAG_TOTALS_SQL,
    "points_by_side": reports_sql.POINTS_BY_SIDE_SQL,
    "player_season_summary": reports_sql.PLAYER_SEASON_SUMMARY_SQL,
    "player_season_rankings": reports_sql.PLAYER_SEASON_RANKINGS_SQL,
    "head_to_head": reports_sql.HEAD_TO_HEAD_SQL,
    "rally_length_frequency": reports_sql.RALLY_LENGTH_FREQUENCY_SQL,
    "longest_point_streak": reports_sql.LONGEST_POINT_STREAK_SQL,
    "player_form_rolling": reports_sql.PLAYER_FORM_ROLLING_SQL,
    "serve_plus_one_rate": serving_sql.SERVE_PLUS_ONE_RATE_SQL,
    "pressure_points": serving_sql.PRESSURE_POINTS_SQL,
    "return_points_won_rate": serving_sql.RETURN_POINTS_WON_RATE_SQL,
    "season_opponent_strength": form_sql.SEASON_OPPONENT_STRENGTH_SQL,
    "player_workload": form_sql.PLAYER_WORKLOAD_SQL,
    "match_scorelines": form_sql.MATCH_SCORELINES_SQL,
    "tiebreak_record": form_sql.TIEBREAK_RECORD_SQL,
}


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the scale folders")
    return odd


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


def _run(spark, name, data_dir, tmp_path):
    job = getattr(jobs, name)
    if name == "points_validation":
        return job(spark, data_dir, out_dir=str(tmp_path / "checked"))
    return job(spark, data_dir)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql(spark, sf_small, duck, name, tmp_path):
    assert_same_rows(_run(spark, name, sf_small, tmp_path), duck_frame(duck, CHECKED[name]))


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name, tmp_path):
    assert_same_rows(_run(spark, name, odd_dir, tmp_path), duck_frame(odd_duck, CHECKED[name]))
