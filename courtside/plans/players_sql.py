"""Reference SQL for the player-register jobs, for checking the Spark plans with DuckDB."""

# Tidy match rows with register spellings where exactly one register name matches.
MATCHES_CLEAN_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches),
t AS (
    SELECT match_id, season, event, substr(match_id, 16, 1) AS draw,
           regexp_replace(regexp_replace(player1, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS p1,
           regexp_replace(regexp_replace(player2, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS p2,
           player1_id, player2_id, status, scheduled_at
    FROM m
),
reg AS (
    SELECT lower(full_name) AS form, min(full_name) AS full_name FROM players
    GROUP BY lower(full_name) HAVING count(*) = 1
)
SELECT t.match_id, t.season, t.event, t.draw,
       coalesce(r1.full_name, t.p1) AS player1, coalesce(r2.full_name, t.p2) AS player2,
       t.player1_id, t.player2_id, t.status, t.scheduled_at
FROM t
LEFT JOIN reg r1 ON r1.form = lower(t.p1)
LEFT JOIN reg r2 ON r2.form = lower(t.p2)
"""

# Each side's id: stored, else by unambiguous name form.
PLAYER_RESOLUTION_SQL = """
WITH m AS (SELECT DISTINCT match_id, player1, player2, player1_id, player2_id FROM matches),
s AS (
    SELECT match_id, 1 AS side, player1 AS name, player1_id AS stored FROM m
    UNION ALL
    SELECT match_id, 2, player2, player2_id FROM m
),
reg AS (
    SELECT lower(regexp_replace(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS form,
           min(player_id) AS player_id
    FROM players GROUP BY 1 HAVING count(*) = 1
)
SELECT s.match_id, CAST(s.side AS INTEGER) AS side, s.name,
       coalesce(s.stored, r.player_id) AS player_id,
       CASE WHEN s.stored IS NOT NULL THEN 'stored' WHEN r.player_id IS NOT NULL THEN 'name' ELSE 'none' END AS method
FROM s
LEFT JOIN reg r
  ON r.form = lower(regexp_replace(regexp_replace(s.name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
"""
