"""Plain SQL statements of what the data-quality and message jobs return (DuckDB dialect)."""

from .ratings_sql import _SLICES

VALIDATE_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN r.movie_id IS NULL OR r.rating IS NULL OR r.ts IS NULL THEN 'null_field'
            WHEN r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
            WHEN r.ts <= 0 OR r.ts >= 10000000000 THEN 'bad_time'
            WHEN m.movie_id IS NULL THEN 'unknown_movie'
            ELSE 'ok' END AS status
FROM ratings r LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m ON m.movie_id = r.movie_id"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts,
       count(*) AS n_rows
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, movie_id"""

ORPHAN_MOVIE_REFERENCES_SQL = """
WITH r AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
     t AS (SELECT movie_id, count(*) AS n FROM tags WHERE movie_id IS NOT NULL GROUP BY movie_id),
     ids AS (SELECT movie_id FROM r UNION SELECT movie_id FROM t)
SELECT ids.movie_id, coalesce(r.n, 0) AS n_ratings, coalesce(t.n, 0) AS n_tags
FROM ids LEFT JOIN r USING (movie_id) LEFT JOIN t USING (movie_id)
WHERE ids.movie_id NOT IN (SELECT movie_id FROM movies)"""

ENCODE_RATING_MESSAGES_SQL = """
SELECT user_id, movie_id, rating,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'rejected'
            ELSE 'ok' END AS status,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN NULL
            ELSE CAST(user_id AS VARCHAR) END AS msg_key,
       CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN NULL
            ELSE CAST(user_id AS VARCHAR) || '|' || CAST(movie_id AS VARCHAR) || '|' ||
                 CAST(rating AS VARCHAR) END AS msg_value
FROM ratings"""

REPLAY_HOLDOUT_MESSAGES_SQL = "WITH " + _SLICES + """
SELECT row_number() OVER (ORDER BY ts, user_id, movie_id, rating) - 1 AS position,
       CAST(user_id AS VARCHAR) AS msg_key,
       CAST(user_id AS VARCHAR) || '|' || CAST(movie_id AS VARCHAR) || '|' ||
       CAST(rating AS VARCHAR) AS msg_value
FROM test"""

PARSED_CTES = """f AS (
    SELECT topic, shard, seq, created_at, logged_at, msg_value, string_split(msg_value, '|') AS parts
    FROM rating_messages),
t AS (
    SELECT *, trim(parts[1]) AS u, trim(parts[2]) AS m, trim(parts[3]) AS r FROM f),
p AS (
    SELECT *,
           msg_value IS NOT NULL AND len(parts) = 3
           AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
           AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
           AND regexp_full_match(r, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           AND isfinite(TRY_CAST(r AS DOUBLE)) AS ok
    FROM t)"""

PARSE_MESSAGES_SQL = "WITH " + PARSED_CTES + """
SELECT topic, shard, seq, CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
       CASE WHEN ok THEN CAST(u AS BIGINT) END AS user_id,
       CASE WHEN ok THEN CAST(m AS BIGINT) END AS movie_id,
       CASE WHEN ok THEN CAST(r AS DOUBLE) END AS rating
FROM p"""

MERGE_LOGGED_RATINGS_SQL = "WITH " + PARSED_CTES + """,
sourced AS (
    SELECT user_id, movie_id, rating, ts, 'stored' AS source FROM ratings
    UNION ALL
    SELECT TRY_CAST(u AS BIGINT), TRY_CAST(m AS BIGINT), TRY_CAST(r AS DOUBLE),
           CAST(floor(epoch_us(created_at) / 1000000.0) AS BIGINT), 'logged'
    FROM p WHERE ok),
passing AS (
    SELECT * FROM sourced
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND ts > 0 AND ts < 10000000000 AND movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, movie_id, arg_max(rating, (ts, rating, source)) AS rating, max(ts) AS ts,
       arg_max(source, (ts, rating, source)) AS source
FROM passing GROUP BY user_id, movie_id"""
