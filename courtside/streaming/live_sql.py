"""Reference SQL for the final tables of the streaming jobs, for DuckDB checks.

A streaming job's final table must equal what one batch query over all the
rows gives; these are those batch queries.
"""

from courtside.plans.metrics_sql import PLAYER_MATCH_STATS_SQL
from courtside.plans.quality_sql import POINT_COLUMN_LIST, POINTS_CURRENT_SQL

LIVE_SET_TRACKER_SQL = """
SELECT match_id,
       count(*) FILTER (WHERE SetWinner = 1) AS sets_p1,
       count(*) FILTER (WHERE SetWinner = 2) AS sets_p2,
       CASE WHEN count(*) FILTER (WHERE SetWinner = 1) > count(*) FILTER (WHERE SetWinner = 2) THEN 1
            WHEN count(*) FILTER (WHERE SetWinner = 1) < count(*) FILTER (WHERE SetWinner = 2) THEN 2 END AS leader,
       max(ingested_at) AS last_ingested_at
FROM points GROUP BY match_id
"""

WINDOWED_POINT_COUNTS_SQL = """
WITH kept AS (
    SELECT substr(match_id, 6, 9) AS event,
           make_timestamp(CAST(floor(epoch_us(recorded_at) / 900000000.0) AS BIGINT) * 900000000) AS window_start
    FROM points
    WHERE PointNumber IS NOT NULL AND PointNumber NOT IN ('0X', '0Y', '0')
      AND epoch_us(ingested_at) - epoch_us(recorded_at) <= 7200000000
)
SELECT event, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS points
FROM kept GROUP BY event, window_start
"""

INGEST_LAG_MONITOR_SQL = """
SELECT date_trunc('hour', ingested_at) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(recorded_at) > 3600000000) AS late_rows,
       CAST(trunc(max(epoch_us(ingested_at) - epoch_us(recorded_at)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM points GROUP BY 1
"""

_VERSION_LIST = POINT_COLUMN_LIST.replace(", ingested_at", "")

POINTS_STREAM_DEDUP_SQL = f"""
SELECT {_VERSION_LIST}, min(ingested_at) AS ingested_at
FROM points GROUP BY ALL
"""

POINTS_UPSERT_SQL = POINTS_CURRENT_SQL

STATS_INCREMENTAL_REFRESH_SQL = PLAYER_MATCH_STATS_SQL
