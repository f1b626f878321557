"""Reference SQL for the serving reports, for DuckDB checks, written point by point."""

from courtside.plans.reports_sql import report_steps_sql


def served_sql(*columns: str) -> str:
    """Current played points of known matches, each with its server's registered id and the season ("served")."""
    return report_steps_sql("PointServer", "PointWinner", *columns) + """,
served AS (
    SELECT m.season,
           CASE cp.PointServer WHEN 1 THEN m.player1_id WHEN 2 THEN m.player2_id END AS player_id,
           cp.PointWinner = cp.PointServer AS server_won,
           CASE cp.PointServer WHEN 1 THEN m.player2_id WHEN 2 THEN m.player1_id END AS receiver_id,
           cp.PointWinner = 3 - cp.PointServer AS receiver_won,
           cp.ServeNumber,
           cp.RallyCount,
           CASE cp.PointServer WHEN 1 THEN cp.P2BreakPoint ELSE cp.P1BreakPoint END AS returner_bp
    FROM cp JOIN m USING (match_id)
    WHERE cp.PointServer IN (1, 2)
)
"""


SERVE_PLUS_ONE_RATE_SQL = served_sql("RallyCount") + """
SELECT season, player_id,
       count(*) AS service_points,
       count(*) FILTER (WHERE server_won AND RallyCount <= 3) AS won_within_three,
       CAST(count(*) FILTER (WHERE server_won AND RallyCount <= 3) AS DOUBLE) / count(*) AS rate
FROM served
WHERE player_id IS NOT NULL AND RallyCount >= 1
GROUP BY season, player_id
"""

PRESSURE_POINTS_SQL = served_sql("P1BreakPoint", "P2BreakPoint") + """,
totals AS (
    SELECT season, player_id,
           count(*) FILTER (WHERE returner_bp = 1) AS break_points_faced,
           count(*) FILTER (WHERE returner_bp = 1 AND server_won) AS break_points_saved,
           count(*) FILTER (WHERE returner_bp = 0) AS other_points,
           count(*) FILTER (WHERE returner_bp = 0 AND server_won) AS other_won
    FROM served WHERE player_id IS NOT NULL
    GROUP BY season, player_id
)
SELECT *,
       CAST(break_points_saved AS DOUBLE) / nullif(break_points_faced, 0) AS saved_rate,
       CAST(other_won AS DOUBLE) / nullif(other_points, 0) AS other_won_rate,
       CAST(break_points_saved AS DOUBLE) / nullif(break_points_faced, 0)
           - CAST(other_won AS DOUBLE) / nullif(other_points, 0) AS pressure_gap
FROM totals
"""

RETURN_POINTS_WON_RATE_SQL = served_sql("ServeNumber") + """,
totals AS (
    SELECT season, receiver_id AS player_id,
           count(*) AS return_points,
           count(*) FILTER (WHERE receiver_won) AS return_points_won,
           count(*) FILTER (WHERE ServeNumber = 1) AS first_serve_returns,
           count(*) FILTER (WHERE ServeNumber = 1 AND receiver_won) AS first_serve_returns_won,
           count(*) FILTER (WHERE ServeNumber = 2) AS second_serve_returns,
           count(*) FILTER (WHERE ServeNumber = 2 AND receiver_won) AS second_serve_returns_won
    FROM served WHERE receiver_id IS NOT NULL
    GROUP BY season, receiver_id
)
SELECT *,
       CAST(return_points_won AS DOUBLE) / nullif(return_points, 0) AS rate,
       CAST(first_serve_returns_won AS DOUBLE) / nullif(first_serve_returns, 0) AS first_serve_rate,
       CAST(second_serve_returns_won AS DOUBLE) / nullif(second_serve_returns, 0) AS second_serve_rate
FROM totals
"""
