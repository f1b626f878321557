"""Reference SQL for the data-quality jobs, for checking the Spark plans with DuckDB."""

POINT_COLUMN_LIST = """match_id, PointNumber, SetWinner, PointServer, PointWinner, ServeNumber, Speed_MPH,
    RallyCount, ServeWidth, ServeDepth, ReturnDepth, WinnerShotType, P1DistanceRun, P2DistanceRun,
    P1Ace, P2Ace, P1DoubleFault, P2DoubleFault, P1UnfErr, P2UnfErr, P1Winner, P2Winner,
    P1NetPoint, P2NetPoint, P1NetPointWon, P2NetPointWon, P1BreakPoint, P2BreakPoint,
    P1BreakPointWon, P2BreakPointWon, SetNo, GameNo, P1Score, P2Score, recorded_at, ingested_at"""

# Newest version of a point first; rows tied on both times are ordered by their other columns.
VERSION_ORDER_SQL = """ingested_at DESC, recorded_at DESC,
    SetWinner ASC NULLS LAST, PointServer ASC NULLS LAST, PointWinner ASC NULLS LAST, ServeNumber ASC NULLS LAST,
    Speed_MPH ASC NULLS LAST, RallyCount ASC NULLS LAST, ServeWidth ASC NULLS LAST, ServeDepth ASC NULLS LAST,
    ReturnDepth ASC NULLS LAST, WinnerShotType ASC NULLS LAST, P1DistanceRun ASC NULLS LAST,
    P2DistanceRun ASC NULLS LAST, P1Ace ASC NULLS LAST, P2Ace ASC NULLS LAST, P1DoubleFault ASC NULLS LAST,
    P2DoubleFault ASC NULLS LAST, P1UnfErr ASC NULLS LAST, P2UnfErr ASC NULLS LAST, P1Winner ASC NULLS LAST,
    P2Winner ASC NULLS LAST, P1NetPoint ASC NULLS LAST, P2NetPoint ASC NULLS LAST, P1NetPointWon ASC NULLS LAST,
    P2NetPointWon ASC NULLS LAST, P1BreakPoint ASC NULLS LAST, P2BreakPoint ASC NULLS LAST,
    P1BreakPointWon ASC NULLS LAST, P2BreakPointWon ASC NULLS LAST, SetNo ASC NULLS LAST, GameNo ASC NULLS LAST,
    P1Score ASC NULLS LAST, P2Score ASC NULLS LAST"""

# Latest delivered row per (match_id, PointNumber).
POINTS_CURRENT_SQL = f"""
SELECT {POINT_COLUMN_LIST}
FROM points
WHERE PointNumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, PointNumber ORDER BY {VERSION_ORDER_SQL}) = 1
"""

# Keys whose rows describe more than one point once re-sent fields are ignored.
POINT_NUMBER_CONFLICTS_SQL = """
WITH versions AS (
    SELECT DISTINCT match_id, PointNumber, SetWinner, PointServer, ServeNumber, RallyCount,
           ServeWidth, ServeDepth, ReturnDepth, WinnerShotType, P1DistanceRun, P2DistanceRun,
           P1Ace, P2Ace, P1DoubleFault, P2DoubleFault, P1UnfErr, P2UnfErr, P1Winner, P2Winner,
           P1NetPoint, P2NetPoint, P1NetPointWon, P2NetPointWon, P1BreakPoint, P2BreakPoint,
           P1BreakPointWon, P2BreakPointWon, SetNo, GameNo, P1Score, P2Score, recorded_at
    FROM points WHERE PointNumber IS NOT NULL
),
v AS (SELECT match_id, PointNumber, count(*) AS versions FROM versions GROUP BY 1, 2 HAVING count(*) > 1),
r AS (SELECT match_id, PointNumber, count(*) AS rows FROM points GROUP BY 1, 2)
SELECT v.match_id, v.PointNumber, v.versions, r.rows FROM v JOIN r USING (match_id, PointNumber)
"""

# Rows delivered more than an hour after they were played, per match.
LATE_POINTS_SQL = """
WITH lagged AS (
    SELECT match_id, epoch_us(ingested_at) - epoch_us(recorded_at) AS lag_us FROM points
)
SELECT match_id,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_rows,
       count(*) AS total_rows,
       CAST(trunc(max(lag_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM lagged GROUP BY match_id
HAVING count(*) FILTER (WHERE lag_us > 3600000000) > 0
"""

# Matches logged without a record, and records without points.
MATCH_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT match_id, status FROM matches),
p AS (SELECT match_id, count(*) AS n FROM points GROUP BY match_id)
SELECT p.match_id, 'no_record' AS issue, p.n AS points, CAST(NULL AS VARCHAR) AS status
FROM p WHERE p.match_id NOT IN (SELECT match_id FROM m)
UNION ALL
SELECT m.match_id, 'no_points', CAST(0 AS BIGINT), m.status
FROM m WHERE m.match_id NOT IN (SELECT match_id FROM p)
"""

# Status against sets found in the log.
RETIREMENT_CHECK_SQL = """
WITH m AS (SELECT DISTINCT match_id, status FROM matches),
s AS (
    SELECT match_id, count(*) FILTER (WHERE SetWinner = 1) AS s1, count(*) FILTER (WHERE SetWinner = 2) AS s2
    FROM points GROUP BY match_id
),
j AS (
    SELECT m.match_id, m.status, s.match_id IS NOT NULL AS logged,
           coalesce(s.s1, 0) AS sets_p1, coalesce(s.s2, 0) AS sets_p2,
           greatest(coalesce(s.s1, 0), coalesce(s.s2, 0))
               >= CASE WHEN substr(m.match_id, 16, 1) = '1' THEN 3 ELSE 2 END AS finished
    FROM m LEFT JOIN s USING (match_id)
)
SELECT match_id, status, CAST(sets_p1 AS BIGINT) AS sets_p1, CAST(sets_p2 AS BIGINT) AS sets_p2,
       CASE WHEN NOT logged THEN 'no_points'
            WHEN status = 'complete' AND NOT finished THEN 'unfinished_complete'
            WHEN status IN ('retired', 'walkover') AND finished THEN 'finished_retired' END AS issue
FROM j
WHERE NOT logged OR (status = 'complete' AND NOT finished)
   OR (status IN ('retired', 'walkover') AND finished)
"""

# Rows breaking each domain rule.
POINTS_VALIDATION_SQL = """
WITH m AS (SELECT DISTINCT match_id FROM matches),
f AS (
    SELECT
        p.match_id NOT IN (SELECT match_id FROM m) AS no_match,
        p.PointNumber IS NULL AS null_point_number,
        coalesce(PointServer NOT IN (0, 1, 2), TRUE) OR coalesce(PointWinner NOT IN (0, 1, 2), TRUE)
            OR coalesce(ServeNumber NOT IN (0, 1, 2), TRUE) OR coalesce(SetWinner NOT IN (0, 1, 2), TRUE)
            AS bad_code,
        coalesce(P1Ace NOT IN (0, 1), TRUE) OR coalesce(P2Ace NOT IN (0, 1), TRUE)
            OR coalesce(P1DoubleFault NOT IN (0, 1), TRUE) OR coalesce(P2DoubleFault NOT IN (0, 1), TRUE)
            OR coalesce(P1UnfErr NOT IN (0, 1), TRUE) OR coalesce(P2UnfErr NOT IN (0, 1), TRUE)
            OR coalesce(P1Winner NOT IN (0, 1), TRUE) OR coalesce(P2Winner NOT IN (0, 1), TRUE)
            OR coalesce(P1NetPoint NOT IN (0, 1), TRUE) OR coalesce(P2NetPoint NOT IN (0, 1), TRUE)
            OR coalesce(P1NetPointWon NOT IN (0, 1), TRUE) OR coalesce(P2NetPointWon NOT IN (0, 1), TRUE)
            OR coalesce(P1BreakPoint NOT IN (0, 1), TRUE) OR coalesce(P2BreakPoint NOT IN (0, 1), TRUE)
            OR coalesce(P1BreakPointWon NOT IN (0, 1), TRUE) OR coalesce(P2BreakPointWon NOT IN (0, 1), TRUE)
            AS bad_flag,
        coalesce(Speed_MPH < 0, FALSE) OR coalesce(RallyCount < 0, FALSE)
            OR coalesce(P1DistanceRun < 0, FALSE) OR coalesce(P2DistanceRun < 0, FALSE) AS negative_measure,
        ServeWidth IS NOT NULL AND ServeWidth NOT IN ('B', 'BC', 'BW', 'C', 'W') AS bad_width,
        coalesce(P1NetPointWon = 1 AND P1NetPoint = 0, FALSE) OR coalesce(P2NetPointWon = 1 AND P2NetPoint = 0, FALSE)
            OR coalesce(P1BreakPointWon = 1 AND P1BreakPoint = 0, FALSE)
            OR coalesce(P2BreakPointWon = 1 AND P2BreakPoint = 0, FALSE) AS won_exceeds_played
    FROM points p
)
SELECT 'no_match' AS rule, count(*) FILTER (WHERE no_match) AS failing FROM f
UNION ALL SELECT 'null_point_number', count(*) FILTER (WHERE null_point_number) FROM f
UNION ALL SELECT 'bad_code', count(*) FILTER (WHERE bad_code) FROM f
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE bad_flag) FROM f
UNION ALL SELECT 'negative_measure', count(*) FILTER (WHERE negative_measure) FROM f
UNION ALL SELECT 'bad_width', count(*) FILTER (WHERE bad_width) FROM f
UNION ALL SELECT 'won_exceeds_played', count(*) FILTER (WHERE won_exceeds_played) FROM f
"""
