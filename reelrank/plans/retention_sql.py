"""Plain SQL statement of whom the retention job erases (DuckDB dialect)."""

from .quality_sql import PARSE_MESSAGES_SQL

ERASE_INACTIVE_USERS_SQL = "WITH parsed AS (" + PARSE_MESSAGES_SQL + """),
sent AS (
    SELECT p.user_id, CAST(floor(epoch_us(m.created_at) / 1000000) AS BIGINT) AS active
    FROM parsed p JOIN rating_messages m USING (topic, shard, seq) WHERE p.status = 'ok'),
found AS (
    SELECT user_id, CASE WHEN ts > 0 AND ts < 10000000000 THEN ts END AS active, 1 AS r, 0 AS t, 0 AS v FROM ratings
    UNION ALL
    SELECT user_id, CASE WHEN ts > 0 AND ts < 10000000000 THEN ts END, 0, 1, 0 FROM tags
    UNION ALL
    SELECT user_id, NULL, 0, 0, 1 FROM user_factors
    UNION ALL
    SELECT user_id, active, 0, 0, 0 FROM sent)
SELECT user_id, max(active) AS last_active, CAST(sum(r) AS BIGINT) AS n_ratings, CAST(sum(t) AS BIGINT) AS n_tags,
       CAST(sum(v) AS BIGINT) AS n_vectors
FROM found GROUP BY user_id
HAVING sum(r) + sum(t) + sum(v) > 0
   AND max(active) < (SELECT floor(epoch_us(max(logged_at)) / 1000000) FROM rating_messages) - 1825 * 86400"""
