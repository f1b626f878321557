"""Reference SQL for opponents' strength, workload, scorelines and tie-breaks, for DuckDB checks."""

from courtside.plans.metrics_sql import MATCH_WINNER_SQL
from courtside.plans.reports_sql import report_steps_sql


def sides_sql(*columns: str) -> str:
    """One row per side with a stored id, in matches between two different ids ("side")."""
    return report_steps_sql(*columns) + f""",
winners AS ({MATCH_WINNER_SQL}),
side AS (
    SELECT match_id, season, scheduled_at, s, CASE s WHEN 1 THEN player1_id ELSE player2_id END AS player_id,
           CASE s WHEN 1 THEN player2_id ELSE player1_id END AS other_id
    FROM m, (VALUES (1), (2)) v(s) WHERE player1_id IS DISTINCT FROM player2_id
)
"""


SEASON_OPPONENT_STRENGTH_SQL = sides_sql() + """,
ranks AS (SELECT DISTINCT * FROM rankings),
decided AS (
    SELECT side.*, MatchWinner = s AS won,
           (SELECT max(ranked_on) FROM rankings WHERE ranked_on <= CAST(scheduled_at AS DATE)) AS list
    FROM side JOIN winners USING (match_id)
    WHERE player_id IS NOT NULL AND other_id IS NOT NULL AND substr(match_id, 16, 1) IN ('1', '2')
)
SELECT season, d.player_id, count(*) AS matches, count(*) FILTER (won) AS wins, count(b.rank) AS ranked_opponents,
       avg(b.rank) AS avg_opponent_rank, min(b.rank) FILTER (won) AS best_win,
       count(*) FILTER (won AND b.rank < a.rank) AS upsets
FROM decided d LEFT JOIN ranks a ON a.player_id = d.player_id AND a.ranked_on = list
LEFT JOIN ranks b ON b.player_id = d.other_id AND b.ranked_on = list
GROUP BY season, d.player_id
"""

PLAYER_WORKLOAD_SQL = sides_sql("P1DistanceRun", "P2DistanceRun") + """,
load AS (
    SELECT match_id, s, player_id, scheduled_at AS t, count(*) AS points,
           sum(nullif(CASE s WHEN 1 THEN P1DistanceRun ELSE P2DistanceRun END, 0)) AS metres
    FROM side JOIN cp USING (match_id) WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT a.player_id, a.match_id, count(r.match_id) AS recent_matches, CAST(coalesce(sum(r.points), 0) AS BIGINT) AS recent_points,
       sum(r.metres) AS recent_metres,
       (SELECT CAST(trunc((epoch_us(a.scheduled_at) - epoch_us(max(e.t))) / 1000000.0) AS BIGINT)
        FROM load e WHERE e.player_id = a.player_id AND e.t < a.scheduled_at) AS rest_seconds
FROM side a LEFT JOIN load r
  ON r.player_id = a.player_id AND r.t < a.scheduled_at AND r.t >= a.scheduled_at - INTERVAL 14 DAY
WHERE a.player_id IS NOT NULL GROUP BY a.player_id, a.match_id, a.scheduled_at
"""

MATCH_SCORELINES_SQL = sides_sql("PointWinner", "SetNo", "GameNo") + """,
numbered AS (SELECT * FROM cp WHERE regexp_full_match(PointNumber, '[0-9]+')),
games AS (
    SELECT match_id, SetNo, GameNo, arg_max(PointWinner, CAST(PointNumber AS BIGINT)) AS won,
           count(*) FILTER (PointWinner = 1) AS p1, count(*) FILTER (PointWinner = 2) AS p2
    FROM numbered GROUP BY ALL
),
shown AS (
    SELECT match_id, SetNo, coalesce(MatchWinner, 1) AS lead, count(*) FILTER (won = 1) AS g1, count(*) FILTER (won = 2) AS g2,
           max(GameNo) AS final
    FROM games LEFT JOIN winners USING (match_id) GROUP BY match_id, SetNo, lead
),
written AS (
    SELECT shown.*, CASE lead WHEN 1 THEN g1 || '-' || g2 ELSE g2 || '-' || g1 END || CASE
        WHEN won IN (1, 2) AND (match_id, SetNo, final) IN (SELECT (match_id, SetNo, GameNo) FROM tiebreaks)
        THEN '(' || CASE won WHEN 1 THEN p2 ELSE p1 END || ')' ELSE '' END AS text
    FROM shown JOIN games USING (match_id, SetNo) WHERE GameNo = final
)
SELECT match_id, string_agg(text, ' ' ORDER BY SetNo) AS score, CAST(sum(g1) AS BIGINT) AS games_p1, CAST(sum(g2) AS BIGINT) AS games_p2
FROM written GROUP BY match_id
"""

TIEBREAK_RECORD_SQL = sides_sql("SetWinner", "PointWinner", "SetNo", "GameNo") + """,
breaks AS (
    SELECT match_id, SetNo, GameNo, s, player_id, count(*) AS points, count(*) FILTER (PointWinner = s) AS won,
           count(*) FILTER (SetWinner = s) > 0 AND count(*) FILTER (SetWinner NOT IN (0, s)) = 0 AS took
    FROM (SELECT DISTINCT * FROM tiebreaks) JOIN cp USING (match_id, SetNo, GameNo) JOIN side USING (match_id)
    WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT player_id, count(*) AS tiebreaks, CAST(sum(points) AS BIGINT) AS points, CAST(sum(won) AS BIGINT) AS points_won,
       count(*) FILTER (took) AS sets_won, sum(won) / sum(points) AS point_rate
FROM breaks GROUP BY player_id
"""
