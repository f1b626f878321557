"""Reference SQL for the season, event, court and player reports, for DuckDB checks."""

from courtside.plans.metrics_sql import MATCH_WINNER_SQL, PLAYER_MATCH_STATS_SQL


def report_steps_sql(*columns: str) -> str:
    """Current versions of played points of known matches ("cp"), cleaned points ("d") and one row per match ("m").

    Versions tied on both times are ordered by ``columns``, the point columns that the report reads.
    """
    order = ", ".join(["ingested_at DESC, recorded_at DESC", *[f"{c} ASC NULLS LAST" for c in columns]])
    return f"""
WITH m AS (SELECT DISTINCT * FROM matches),
cur AS (
    SELECT * FROM points WHERE PointNumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, PointNumber ORDER BY {order}) = 1
),
cp AS (
    SELECT * FROM cur
    WHERE match_id IN (SELECT match_id FROM m) AND PointNumber NOT IN ('0X', '0Y', '0')
),
d AS (
    SELECT * FROM points
    WHERE match_id IN (SELECT match_id FROM m)
      AND PointNumber IS NOT NULL AND PointNumber NOT IN ('0X', '0Y')
)
"""


MATCH_DURATION_SQL = report_steps_sql() + """
SELECT match_id, count(*) AS points, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       CAST(trunc((epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 1000000.0) AS BIGINT)
           AS duration_seconds
FROM cp GROUP BY match_id
"""

SET_SCORES_SQL = report_steps_sql("SetWinner", "SetNo", "GameNo") + """
SELECT match_id, SetNo, count(*) AS points, max(GameNo) AS games,
       CASE WHEN count(DISTINCT nullif(SetWinner, 0)) = 1 THEN max(nullif(SetWinner, 0)) END AS set_winner
FROM cp GROUP BY match_id, SetNo
"""

SERVE_HOLD_RATE_SQL = report_steps_sql("PointServer", "PointWinner", "SetNo", "GameNo") + """,
last_points AS (
    SELECT match_id, SetNo, GameNo, PointServer, PointWinner FROM cp
    WHERE regexp_full_match(PointNumber, '[0-9]+')
    QUALIFY row_number() OVER (
        PARTITION BY match_id, SetNo, GameNo ORDER BY CAST(PointNumber AS BIGINT) DESC) = 1
)
SELECT match_id, PointServer AS side, count(*) AS service_games,
       count(*) FILTER (WHERE PointWinner = PointServer) AS held,
       CAST(count(*) FILTER (WHERE PointWinner = PointServer) AS DOUBLE) / count(*) AS hold_rate
FROM last_points WHERE PointServer IN (1, 2)
GROUP BY match_id, PointServer
"""

FASTEST_SERVES_SQL = report_steps_sql("PointServer", "ServeNumber", "Speed_MPH") + """
SELECT season, draw, rank, match_id, PointNumber, ServeNumber, Speed_MPH, server_name FROM (
    SELECT m.season, substr(cp.match_id, 16, 1) AS draw,
           CAST(row_number() OVER (
               PARTITION BY m.season, substr(cp.match_id, 16, 1)
               ORDER BY cp.Speed_MPH DESC, cp.match_id, cp.PointNumber) AS INTEGER) AS rank,
           cp.match_id, cp.PointNumber, cp.ServeNumber, cp.Speed_MPH,
           CASE cp.PointServer WHEN 1 THEN m.player1 WHEN 2 THEN m.player2 END AS server_name
    FROM cp JOIN m USING (match_id)
    WHERE cp.Speed_MPH > 0
) WHERE rank <= 5
"""

BREAK_POINT_LEADERS_SQL = report_steps_sql("P1BreakPoint", "P2BreakPoint", "P1BreakPointWon", "P2BreakPointWon") + """,
long AS (
    SELECT m.season, m.player1_id AS player_id, cp.P1BreakPoint AS had, cp.P1BreakPointWon AS won
    FROM cp JOIN m USING (match_id)
    UNION ALL
    SELECT m.season, m.player2_id, cp.P2BreakPoint, cp.P2BreakPointWon
    FROM cp JOIN m USING (match_id)
),
totals AS (
    SELECT season, player_id, CAST(sum(had) AS BIGINT) AS had, CAST(sum(won) AS BIGINT) AS won
    FROM long WHERE player_id IS NOT NULL
    GROUP BY season, player_id HAVING sum(had) >= 20
)
SELECT season, rank, player_id, had, won, rate FROM (
    SELECT *, CAST(won AS DOUBLE) / had AS rate,
           CAST(row_number() OVER (
               PARTITION BY season ORDER BY CAST(won AS DOUBLE) / had DESC, won DESC, player_id) AS INTEGER) AS rank
    FROM totals
) WHERE rank <= 10
"""

SERVE_DIRECTION_BY_PLAYER_SQL = report_steps_sql("PointServer", "ServeNumber", "ServeWidth") + """,
serves AS (
    SELECT CASE cp.PointServer WHEN 1 THEN m.player1_id WHEN 2 THEN m.player2_id END AS player_id,
           cp.ServeWidth AS width
    FROM cp JOIN m USING (match_id)
    WHERE cp.ServeNumber = 1 AND cp.ServeWidth IN ('B', 'BC', 'BW', 'C', 'W')
)
SELECT player_id, width, count(*) AS serves,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY player_id) AS share
FROM serves WHERE player_id IS NOT NULL
GROUP BY player_id, width
"""

SCORE_STATE_WIN_RATE_SQL = report_steps_sql("PointServer", "PointWinner", "P1Score", "P2Score") + """
SELECT substr(match_id, 16, 1) AS draw,
       CASE WHEN PointServer = 1 THEN P1Score ELSE P2Score END AS server_score,
       CASE WHEN PointServer = 1 THEN P2Score ELSE P1Score END AS returner_score,
       count(*) AS points,
       count(*) FILTER (WHERE PointWinner = PointServer) AS server_won,
       CAST(count(*) FILTER (WHERE PointWinner = PointServer) AS DOUBLE) / count(*) AS rate
FROM cp WHERE PointServer IN (1, 2) AND PointWinner IN (1, 2)
GROUP BY 1, 2, 3
"""

COURT_TRACKING_COVERAGE_SQL = report_steps_sql() + """
SELECT m.season, m.court, count(*) AS points,
       count(*) FILTER (WHERE d.ServeWidth IS NOT NULL AND d.ServeWidth <> '') AS tracked,
       count(*) FILTER (WHERE d.Speed_MPH > 0) AS measured_speed,
       CAST(count(*) FILTER (WHERE d.ServeWidth IS NOT NULL AND d.ServeWidth <> '') AS DOUBLE) / count(*)
           AS tracked_share
FROM d JOIN m USING (match_id)
GROUP BY m.season, m.court
"""

EVENT_SEASON_SUMMARY_SQL = report_steps_sql() + """
SELECT m.season, m.event, substr(m.match_id, 16, 1) AS draw,
       count(DISTINCT m.match_id) AS matches,
       count(d.match_id) AS points,
       avg(d.RallyCount) AS avg_rally,
       count(*) FILTER (WHERE d.P1Ace = 1 OR d.P2Ace = 1) AS aces
FROM m LEFT JOIN d USING (match_id)
GROUP BY 1, 2, 3
"""

SERVE_WIDTH_SHARE_BY_SEASON_SQL = report_steps_sql() + """
SELECT m.season, substr(d.match_id, 16, 1) AS draw, d.ServeNumber, d.ServeWidth AS width,
       count(*) AS serves,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (
           PARTITION BY m.season, substr(d.match_id, 16, 1), d.ServeNumber) AS share
FROM d JOIN m USING (match_id)
WHERE d.ServeNumber IN (1, 2)
GROUP BY 1, 2, 3, 4
"""

RALLY_LENGTH_HISTOGRAM_SQL = report_steps_sql() + """
SELECT m.season, substr(d.match_id, 16, 1) AS draw,
       CASE WHEN d.RallyCount = 0 THEN '0' WHEN d.RallyCount <= 4 THEN '1-4'
            WHEN d.RallyCount <= 8 THEN '5-8' ELSE '9+' END AS bucket,
       count(*) AS points,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY m.season, substr(d.match_id, 16, 1)) AS share
FROM d JOIN m USING (match_id)
WHERE d.RallyCount IS NOT NULL
GROUP BY 1, 2, 3
"""


def _strict_total(flag: str) -> str:
    return f"CAST(CASE WHEN count(*) FILTER (WHERE {flag} IS NULL) = 0 THEN sum({flag}) END AS BIGINT) AS {flag}"


_FLAGS = [
    f"P{s}{flag}"
    for flag in ("Ace", "DoubleFault", "UnfErr", "Winner", "NetPoint", "NetPointWon", "BreakPoint", "BreakPointWon")
    for s in (1, 2)
]

MATCH_FLAG_TOTALS_SQL = report_steps_sql() + f"""
SELECT match_id, count(*) AS points, {", ".join(_strict_total(f) for f in _FLAGS)}
FROM d GROUP BY match_id
"""

POINTS_BY_SIDE_SQL = report_steps_sql() + """
SELECT match_id, PointNumber, 1 AS side, PointServer = 1 AS is_server, PointWinner = 1 AS won,
       P1Ace AS ace, P1DoubleFault AS double_fault, P1UnfErr AS unforced_error, P1Winner AS winner,
       P1NetPoint AS net_point, P1NetPointWon AS net_point_won, P1BreakPoint AS break_point,
       P1BreakPointWon AS break_point_won, P1DistanceRun AS distance_run
FROM d
UNION ALL
SELECT match_id, PointNumber, 2, PointServer = 2, PointWinner = 2, P2Ace, P2DoubleFault, P2UnfErr, P2Winner,
       P2NetPoint, P2NetPointWon, P2BreakPoint, P2BreakPointWon, P2DistanceRun
FROM d
"""

_STATS_WITH_IDS = f"""
WITH stats AS ({PLAYER_MATCH_STATS_SQL}),
winners AS ({MATCH_WINNER_SQL}),
ids AS (SELECT DISTINCT match_id, player1_id, player2_id FROM matches),
rows AS (
    SELECT s.*, CASE WHEN s.PointServer = 1 THEN i.player1_id ELSE i.player2_id END AS player_id,
           CAST(substr(s.match_id, 1, 4) AS INTEGER) AS season, substr(s.match_id, 16, 1) AS draw,
           w.MatchWinner = s.PointServer AS won
    FROM stats s JOIN winners w USING (match_id) JOIN ids i USING (match_id)
)
"""

PLAYER_SEASON_SUMMARY_SQL = _STATS_WITH_IDS + """
SELECT player_id, season, count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
       CAST(sum(aces) AS BIGINT) AS aces, CAST(sum(dfs) AS BIGINT) AS dfs,
       CAST(sum(winners) AS BIGINT) AS winners, CAST(sum(unforced_errors) AS BIGINT) AS unforced_errors,
       avg(avg_first_serve_speed) AS avg_first_serve_speed
FROM rows WHERE player_id IS NOT NULL
GROUP BY player_id, season
"""

PLAYER_SEASON_RANKINGS_SQL = _STATS_WITH_IDS + """
SELECT season, draw, player_id, count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
       CAST(rank() OVER (PARTITION BY season, draw ORDER BY count(*) FILTER (WHERE won) DESC) AS INTEGER)
           AS position
FROM rows WHERE player_id IS NOT NULL
GROUP BY season, draw, player_id
"""

HEAD_TO_HEAD_SQL = f"""
WITH winners AS ({MATCH_WINNER_SQL}),
ids AS (SELECT DISTINCT match_id, player1_id, player2_id FROM matches),
decided AS (
    SELECT least(player1_id, player2_id) AS a, greatest(player1_id, player2_id) AS b,
           CASE WHEN MatchWinner = 1 THEN player1_id ELSE player2_id END AS winner_id
    FROM winners JOIN ids USING (match_id)
    WHERE player1_id IS NOT NULL AND player2_id IS NOT NULL AND player1_id <> player2_id
)
SELECT a AS player_a, b AS player_b, count(*) AS matches,
       count(*) FILTER (WHERE winner_id = a) AS wins_a, count(*) FILTER (WHERE winner_id = b) AS wins_b
FROM decided GROUP BY a, b
"""

RALLY_LENGTH_FREQUENCY_SQL = f"""
WITH stats AS ({PLAYER_MATCH_STATS_SQL})
SELECT p1_serve_avg_rally_length, count(*) AS n
FROM stats
WHERE substr(match_id, 16, 1) = '1'
  AND CAST(substr(match_id, 1, 4) AS INTEGER) IN (2016, 2017, 2018, 2019, 2021, 2022)
  AND p1_serve_avg_rally_length IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

# Gaps-and-islands over current whole-numbered points, with plain windows.
LONGEST_POINT_STREAK_SQL = report_steps_sql("PointWinner") + """,
np AS (
    SELECT match_id, PointNumber, PointWinner, CAST(PointNumber AS BIGINT) AS pn FROM cp
    WHERE regexp_full_match(PointNumber, '[0-9]+')
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY pn, PointNumber)
              - row_number() OVER (PARTITION BY match_id, PointWinner ORDER BY pn, PointNumber) AS grp,
           row_number() OVER (PARTITION BY match_id ORDER BY pn, PointNumber) AS pos
    FROM np
),
streaks AS (
    SELECT match_id, PointWinner, grp, count(*) AS length, min(pos) AS first_pos, arg_min(PointNumber, pos) AS starts_at
    FROM ordered GROUP BY 1, 2, 3
)
SELECT match_id, side, longest, starts_at FROM (
    SELECT match_id, CAST(PointWinner AS INTEGER) AS side, CAST(length AS INTEGER) AS longest, starts_at,
           row_number() OVER (PARTITION BY match_id, PointWinner ORDER BY length DESC, first_pos) AS r
    FROM streaks WHERE PointWinner IN (1, 2)
) WHERE r = 1
"""

PLAYER_FORM_ROLLING_SQL = f"""
WITH winners AS ({MATCH_WINNER_SQL}),
m AS (SELECT DISTINCT match_id, player1_id, player2_id, scheduled_at FROM matches),
played AS (
    SELECT m.player1_id AS player_id, w.match_id, m.scheduled_at, w.MatchWinner = 1 AS won
    FROM winners w JOIN m USING (match_id) WHERE m.player1_id IS NOT NULL
    UNION ALL
    SELECT m.player2_id, w.match_id, m.scheduled_at, w.MatchWinner = 2
    FROM winners w JOIN m USING (match_id) WHERE m.player2_id IS NOT NULL
)
SELECT player_id, match_id, scheduled_at, won,
       CAST(sum(CAST(won AS INTEGER)) OVER w AS INTEGER) AS last5_wins,
       CAST(count(*) OVER w AS INTEGER) AS last5_matches,
       sum(CAST(won AS INTEGER)) OVER w / count(*) OVER w AS form
FROM played
WINDOW w AS (PARTITION BY player_id ORDER BY scheduled_at, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
