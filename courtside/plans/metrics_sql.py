"""Reference SQL for the player-match metrics, for checking the Spark plans.

Written step by step (filter, group, join, divide) in plain SQL that DuckDB runs
over the ``points`` and ``matches`` tables, independently of the single
aggregation the Spark plan uses.  Each constant yields the same columns as the
Spark query of the same name.
"""

# Shared steps: cleaned points, match winners, the (match, side) rows and one
# table per metric family.
METRIC_STEPS_SQL = """
WITH m AS (
    SELECT DISTINCT match_id, player1, player2 FROM matches
),
d AS (
    SELECT p.* FROM points p
    WHERE p.match_id IN (SELECT match_id FROM m)
      AND p.PointNumber IS NOT NULL AND p.PointNumber NOT IN ('0X', '0Y')
),
sets AS (
    SELECT match_id,
           count(*) FILTER (WHERE SetWinner = 1) AS sets_p1,
           count(*) FILTER (WHERE SetWinner = 2) AS sets_p2
    FROM points WHERE match_id IN (SELECT match_id FROM m)
    GROUP BY match_id
),
winner AS (
    SELECT s.match_id, s.sets_p1, s.sets_p2,
           CASE WHEN s.sets_p1 >= s.sets_p2 THEN 1 ELSE 2 END AS MatchWinner,
           CASE WHEN s.sets_p1 >= s.sets_p2 THEN m.player1 ELSE m.player2 END AS wonby
    FROM sets s JOIN m USING (match_id)
    WHERE s.sets_p1 + s.sets_p2 > 0
),
keys AS (
    SELECT DISTINCT match_id, PointServer AS side FROM d
    WHERE PointServer IN (1, 2) AND ServeNumber IN (1, 2)
),
serve_speed AS (
    SELECT match_id, PointServer AS side,
           avg(CASE WHEN ServeNumber = 1 THEN nullif(Speed_MPH, 0) END) AS avg_first_serve_speed,
           avg(CASE WHEN ServeNumber = 2 THEN nullif(Speed_MPH, 0) END) AS avg_second_serve_speed
    FROM d GROUP BY 1, 2
),
served_flags AS (
    SELECT match_id, PointServer AS side,
           CASE WHEN count(*) FILTER (WHERE P1Ace IS NULL OR P2Ace IS NULL) = 0
                THEN sum(P1Ace) + sum(P2Ace) END AS aces,
           CASE WHEN count(*) FILTER (WHERE P1DoubleFault IS NULL OR P2DoubleFault IS NULL) = 0
                THEN sum(P1DoubleFault) + sum(P2DoubleFault) END AS dfs
    FROM d GROUP BY 1, 2
),
long AS (
    SELECT match_id, 1 AS side, P1UnfErr AS unf, P1NetPoint AS np, P1NetPointWon AS npw,
           P1BreakPoint AS bp, P1BreakPointWon AS bpw, P1Winner AS win, P1DistanceRun AS dist,
           WinnerShotType AS wst
    FROM d
    UNION ALL
    SELECT match_id, 2, P2UnfErr, P2NetPoint, P2NetPointWon, P2BreakPoint, P2BreakPointWon,
           P2Winner, P2DistanceRun, WinnerShotType
    FROM d
),
own AS (
    SELECT match_id, side,
           CASE WHEN count(*) FILTER (WHERE unf IS NULL) = 0 THEN sum(unf) END AS unforced_errors,
           CASE WHEN count(*) FILTER (WHERE np IS NULL OR npw IS NULL) = 0 AND sum(np) <> 0
                THEN CAST(sum(npw) AS DOUBLE) / CAST(sum(np) AS DOUBLE) END AS net_perc,
           CASE WHEN count(*) FILTER (WHERE bp IS NULL OR bpw IS NULL) = 0 AND sum(bp) <> 0
                THEN CAST(sum(bpw) AS DOUBLE) / CAST(sum(bp) AS DOUBLE) END AS bp_perc,
           CASE WHEN count(*) FILTER (WHERE win IS NULL) = 0 THEN sum(win) END AS winners,
           avg(nullif(dist, 0)) AS avg_dist_run
    FROM long GROUP BY 1, 2
),
bh AS (
    SELECT match_id, side,
           CASE WHEN count(*) FILTER (WHERE win IS NULL) = 0 THEN sum(win) END AS winners_bh
    FROM long WHERE wst = 'B' GROUP BY 1, 2
),
fh AS (
    SELECT match_id, side,
           CASE WHEN count(*) FILTER (WHERE win IS NULL) = 0 THEN sum(win) END AS winners_fh
    FROM long WHERE wst = 'F' GROUP BY 1, 2
),
total AS (
    SELECT match_id, PointServer AS side, count(DISTINCT PointNumber) AS total FROM d GROUP BY 1, 2
),
by_serve AS (
    SELECT match_id, PointServer AS side, ServeNumber, count(DISTINCT PointNumber) AS played
    FROM d GROUP BY 1, 2, 3
),
won_by_serve AS (
    SELECT match_id, PointServer AS side, ServeNumber, count(DISTINCT PointNumber) AS won
    FROM d WHERE PointWinner = PointServer GROUP BY 1, 2, 3
),
first_serve AS (
    SELECT t.match_id, t.side, CAST(b.played AS DOUBLE) / t.total AS first_serve_perc
    FROM total t JOIN by_serve b ON b.match_id = t.match_id AND b.side = t.side AND b.ServeNumber = 1
),
serve_won AS (
    SELECT b.match_id, b.side,
           max(CASE WHEN b.ServeNumber = 1 THEN CAST(w.won AS DOUBLE) / b.played END) AS first_serve_won_perc,
           max(CASE WHEN b.ServeNumber = 2 THEN CAST(w.won AS DOUBLE) / b.played END) AS second_serve_won_perc
    FROM by_serve b JOIN won_by_serve w USING (match_id, side, ServeNumber)
    GROUP BY 1, 2
),
rally_by_server AS (
    SELECT match_id, PointServer AS server,
           CASE WHEN count(*) FILTER (WHERE RallyCount IS NULL) = 0 THEN avg(RallyCount) END AS r
    FROM d WHERE PointServer IN (1, 2) GROUP BY 1, 2
),
rally_pair AS (
    SELECT a.match_id,
           CASE WHEN a.r >= 0.5 THEN a.r END AS r1,
           CASE WHEN b.r >= 0.5 THEN b.r END AS r2
    FROM rally_by_server a JOIN rally_by_server b
      ON a.match_id = b.match_id AND a.server = 1 AND b.server = 2
),
rally AS (
    SELECT match_id, 1 AS side, r1 AS p1_serve_avg_rally_length, r2 AS p1_return_avg_rally_length,
           CAST(NULL AS DOUBLE) AS p2_serve_avg_rally_length, CAST(NULL AS DOUBLE) AS p2_return_avg_rally_length
    FROM rally_pair
    UNION ALL
    SELECT match_id, 2, NULL, NULL, r2, r1 FROM rally_pair
),
width_counts AS (
    SELECT match_id, PointServer AS side, ServeNumber, ServeWidth, count(DISTINCT PointNumber) AS c
    FROM d WHERE PointServer IN (1, 2) AND ServeNumber IN (1, 2)
    GROUP BY 1, 2, 3, 4
),
width_shares AS (
    SELECT *, CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY match_id, side, ServeNumber) AS share
    FROM width_counts
),
directions AS (
    SELECT match_id, side,
           max(CASE WHEN ServeNumber = 1 AND ServeWidth = 'B' THEN share END) AS perc_first_body,
           max(CASE WHEN ServeNumber = 1 AND ServeWidth = 'BC' THEN share END) AS perc_first_body_center,
           max(CASE WHEN ServeNumber = 1 AND ServeWidth = 'BW' THEN share END) AS perc_first_body_wide,
           max(CASE WHEN ServeNumber = 1 AND ServeWidth = 'C' THEN share END) AS perc_first_tee,
           max(CASE WHEN ServeNumber = 1 AND ServeWidth = 'W' THEN share END) AS perc_first_wide,
           max(CASE WHEN ServeNumber = 2 AND ServeWidth = 'B' THEN share END) AS perc_second_body,
           max(CASE WHEN ServeNumber = 2 AND ServeWidth = 'BC' THEN share END) AS perc_second_body_center,
           max(CASE WHEN ServeNumber = 2 AND ServeWidth = 'BW' THEN share END) AS perc_second_body_wide,
           max(CASE WHEN ServeNumber = 2 AND ServeWidth = 'C' THEN share END) AS perc_second_tee,
           max(CASE WHEN ServeNumber = 2 AND ServeWidth = 'W' THEN share END) AS perc_second_wide
    FROM width_shares GROUP BY 1, 2
),
depth_counts AS (
    SELECT match_id, PointServer AS side, ServeDepth, count(DISTINCT PointNumber) AS c
    FROM d GROUP BY 1, 2, 3
),
serve_depth AS (
    SELECT match_id, side, share AS perc_ctl FROM (
        SELECT *, CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY match_id, side) AS share FROM depth_counts
    ) WHERE ServeDepth = 'CTL'
),
return_counts AS (
    SELECT match_id, PointServer AS server, ReturnDepth, count(DISTINCT PointNumber) AS c
    FROM d WHERE PointServer IN (1, 2) GROUP BY 1, 2, 3
),
deep_return AS (
    SELECT match_id, 3 - server AS side, share AS perc_deep FROM (
        SELECT *, CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY match_id, server) AS share FROM return_counts
    ) WHERE ReturnDepth = 'D'
)
"""

# The full player-match table: every metric, the winner and the side's name.
PLAYER_MATCH_STATS_SQL = (
    METRIC_STEPS_SQL
    + """
SELECT k.match_id, CAST(k.side AS INTEGER) AS PointServer,
       ss.avg_first_serve_speed, ss.avg_second_serve_speed,
       CAST(sf.aces AS BIGINT) AS aces, CAST(sf.dfs AS BIGINT) AS dfs,
       CAST(o.unforced_errors AS BIGINT) AS unforced_errors, o.net_perc, o.bp_perc,
       fs.first_serve_perc, sw.first_serve_won_perc, sw.second_serve_won_perc,
       CAST(o.winners AS BIGINT) AS winners, CAST(bh.winners_bh AS BIGINT) AS winners_bh,
       CAST(fh.winners_fh AS BIGINT) AS winners_fh, o.avg_dist_run,
       CASE WHEN coalesce(dr.perc_first_body, dr.perc_first_body_center, dr.perc_first_body_wide,
                          dr.perc_first_tee, dr.perc_first_wide) IS NOT NULL
            THEN r.p1_serve_avg_rally_length END AS p1_serve_avg_rally_length,
       CASE WHEN coalesce(dr.perc_first_body, dr.perc_first_body_center, dr.perc_first_body_wide,
                          dr.perc_first_tee, dr.perc_first_wide) IS NOT NULL
            THEN r.p1_return_avg_rally_length END AS p1_return_avg_rally_length,
       CASE WHEN coalesce(dr.perc_first_body, dr.perc_first_body_center, dr.perc_first_body_wide,
                          dr.perc_first_tee, dr.perc_first_wide) IS NOT NULL
            THEN r.p2_serve_avg_rally_length END AS p2_serve_avg_rally_length,
       CASE WHEN coalesce(dr.perc_first_body, dr.perc_first_body_center, dr.perc_first_body_wide,
                          dr.perc_first_tee, dr.perc_first_wide) IS NOT NULL
            THEN r.p2_return_avg_rally_length END AS p2_return_avg_rally_length,
       dr.perc_first_body, dr.perc_first_body_center, dr.perc_first_body_wide, dr.perc_first_tee,
       dr.perc_first_wide, dr.perc_second_body, dr.perc_second_body_center, dr.perc_second_body_wide,
       dr.perc_second_tee, dr.perc_second_wide,
       sd.perc_ctl, dp.perc_deep,
       w.wonby,
       CASE WHEN k.side = 1 THEN m.player1 ELSE m.player2 END AS player
FROM keys k
JOIN winner w USING (match_id)
JOIN m USING (match_id)
LEFT JOIN serve_speed ss ON ss.match_id = k.match_id AND ss.side = k.side
LEFT JOIN served_flags sf ON sf.match_id = k.match_id AND sf.side = k.side
LEFT JOIN own o ON o.match_id = k.match_id AND o.side = k.side
LEFT JOIN bh ON bh.match_id = k.match_id AND bh.side = k.side
LEFT JOIN fh ON fh.match_id = k.match_id AND fh.side = k.side
LEFT JOIN first_serve fs ON fs.match_id = k.match_id AND fs.side = k.side
LEFT JOIN serve_won sw ON sw.match_id = k.match_id AND sw.side = k.side
LEFT JOIN rally r ON r.match_id = k.match_id AND r.side = k.side
LEFT JOIN directions dr ON dr.match_id = k.match_id AND dr.side = k.side
LEFT JOIN serve_depth sd ON sd.match_id = k.match_id AND sd.side = k.side
LEFT JOIN deep_return dp ON dp.match_id = k.match_id AND dp.side = k.side
"""
)


def _metric_sql(select_list: str, table: str) -> str:
    """One metric family on the (match, side) rows, winner or not."""
    return (
        METRIC_STEPS_SQL
        + f"""
SELECT k.match_id, CAST(k.side AS INTEGER) AS PointServer, {select_list}
FROM keys k
LEFT JOIN {table} t ON t.match_id = k.match_id AND t.side = k.side
"""
    )


SERVE_SPEED_SQL = _metric_sql("t.avg_first_serve_speed, t.avg_second_serve_speed", "serve_speed")
ACES_SQL = _metric_sql("CAST(t.aces AS BIGINT) AS aces", "served_flags")
DOUBLE_FAULTS_SQL = _metric_sql("CAST(t.dfs AS BIGINT) AS dfs", "served_flags")
UNFORCED_ERRORS_SQL = _metric_sql("CAST(t.unforced_errors AS BIGINT) AS unforced_errors", "own")
NET_POINT_RATE_SQL = _metric_sql("t.net_perc", "own")
BREAK_POINT_RATE_SQL = _metric_sql("t.bp_perc", "own")
FIRST_SERVE_RATE_SQL = _metric_sql("t.first_serve_perc", "first_serve")
FIRST_SERVE_WON_RATE_SQL = _metric_sql("t.first_serve_won_perc", "serve_won")
SECOND_SERVE_WON_RATE_SQL = _metric_sql("t.second_serve_won_perc", "serve_won")
WINNERS_SQL = _metric_sql("CAST(t.winners AS BIGINT) AS winners", "own")
BACKHAND_WINNERS_SQL = _metric_sql("CAST(t.winners_bh AS BIGINT) AS winners_bh", "bh")
FOREHAND_WINNERS_SQL = _metric_sql("CAST(t.winners_fh AS BIGINT) AS winners_fh", "fh")
DISTANCE_RUN_SQL = _metric_sql("t.avg_dist_run", "own")
RALLY_LENGTH_SQL = _metric_sql(
    "t.p1_serve_avg_rally_length, t.p1_return_avg_rally_length, "
    "t.p2_serve_avg_rally_length, t.p2_return_avg_rally_length",
    "rally",
)
FIRST_SERVE_DIRECTION_SQL = _metric_sql(
    "t.perc_first_body, t.perc_first_body_center, t.perc_first_body_wide, t.perc_first_tee, t.perc_first_wide",
    "directions",
)
SECOND_SERVE_DIRECTION_SQL = _metric_sql(
    "t.perc_second_body, t.perc_second_body_center, t.perc_second_body_wide, t.perc_second_tee, "
    "t.perc_second_wide",
    "directions",
)
SERVE_DEPTH_RATE_SQL = _metric_sql("t.perc_ctl", "serve_depth")
DEEP_RETURN_RATE_SQL = _metric_sql("t.perc_deep", "deep_return")

# Winner per match with a matches row and a completed set.
MATCH_WINNER_SQL = (
    METRIC_STEPS_SQL
    + """
SELECT match_id, CAST(sets_p1 AS BIGINT) AS sets_p1, CAST(sets_p2 AS BIGINT) AS sets_p2,
       CAST(MatchWinner AS INTEGER) AS MatchWinner, wonby
FROM winner
"""
)

# Names of each side and of the winner, at player-match grain.
PLAYER_LABELS_SQL = (
    METRIC_STEPS_SQL
    + """
SELECT k.match_id, CAST(k.side AS INTEGER) AS PointServer,
       CASE WHEN k.side = 1 THEN m.player1 ELSE m.player2 END AS player, w.wonby
FROM keys k JOIN winner w USING (match_id) JOIN m USING (match_id)
"""
)

# Cleaned points with the two stored player names.
CLEAN_POINTS_SQL = (
    METRIC_STEPS_SQL
    + """
SELECT d.match_id, d.PointNumber, d.SetWinner, d.PointServer, d.PointWinner, d.ServeNumber,
       d.Speed_MPH, d.RallyCount, d.ServeWidth, d.ServeDepth, d.ReturnDepth, d.WinnerShotType,
       d.P1DistanceRun, d.P2DistanceRun, d.P1Ace, d.P2Ace, d.P1DoubleFault, d.P2DoubleFault,
       d.P1UnfErr, d.P2UnfErr, d.P1Winner, d.P2Winner, d.P1NetPoint, d.P2NetPoint,
       d.P1NetPointWon, d.P2NetPointWon, d.P1BreakPoint, d.P2BreakPoint, d.P1BreakPointWon,
       d.P2BreakPointWon, m.player1, m.player2
FROM d JOIN m USING (match_id)
"""
)

# The player-match table split into the men's and women's draws.
DRAW_SPLIT_SQL = f"""
SELECT *, substr(match_id, 16, 1) AS draw FROM ({PLAYER_MATCH_STATS_SQL})
WHERE substr(match_id, 16, 1) IN ('1', '2')
"""

# The player-match table with the season and draw it is partitioned by.
STATS_PARTITIONED_WRITE_SQL = f"""
SELECT *, CAST(substr(match_id, 1, 4) AS INTEGER) AS season, substr(match_id, 16, 1) AS draw
FROM ({PLAYER_MATCH_STATS_SQL})
"""

# Every row of one match with names and winner.
MATCH_LOOKUP_SQL = (
    METRIC_STEPS_SQL
    + """
SELECT p.match_id, p.PointNumber, p.SetWinner, p.PointServer, p.PointWinner, p.ServeNumber, p.Speed_MPH,
       p.RallyCount, p.ServeWidth, p.ServeDepth, p.ReturnDepth, p.WinnerShotType, p.P1DistanceRun,
       p.P2DistanceRun, p.P1Ace, p.P2Ace, p.P1DoubleFault, p.P2DoubleFault, p.P1UnfErr, p.P2UnfErr,
       p.P1Winner, p.P2Winner, p.P1NetPoint, p.P2NetPoint, p.P1NetPointWon, p.P2NetPointWon,
       p.P1BreakPoint, p.P2BreakPoint, p.P1BreakPointWon, p.P2BreakPointWon, p.SetNo, p.GameNo,
       p.P1Score, p.P2Score, p.recorded_at, p.ingested_at, m.player1, m.player2,
       CAST(w.MatchWinner AS INTEGER) AS MatchWinner, w.wonby
FROM points p JOIN m USING (match_id) JOIN winner w USING (match_id)
WHERE p.match_id = '2019-grassopen-1000000'
"""
)
