"""Plain SQL statements of what the ratings jobs return, for cross-checking them.

Each statement runs on DuckDB (or any SQL engine with window functions) over
the raw tables registered as views under their own names. They sort globally
and are meant for small test data, not for production runs.
"""

_USABLE = """usable AS (
    SELECT user_id, movie_id, rating, ts FROM ratings
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)"""

_NUMBERED = _USABLE + """,
numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, user_id, movie_id, rating) AS rn,
           count(*) OVER () AS n
    FROM usable)"""

_SLICES = _NUMBERED + """,
sliced AS (
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN rn <= floor(n * CAST(0.6 AS DOUBLE)) THEN 'train' ELSE 'test' END AS slice
    FROM numbered),
train AS (SELECT * FROM sliced WHERE slice = 'train'),
test AS (SELECT * FROM sliced WHERE slice = 'test')"""

COUNT_RATINGS_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)
           AS n_usable
FROM ratings"""

SPLIT_RATINGS_BY_TIME_SQL = "WITH " + _SLICES + """
SELECT user_id, movie_id, rating, ts, slice FROM sliced"""

SPLIT_LEGACY_SQL = "WITH " + _NUMBERED + """,
chosen AS (SELECT user_id, movie_id, rating FROM numbered
           WHERE rn <= floor(n * CAST(0.0001 AS DOUBLE)))
SELECT *, 'train' AS slice FROM chosen
UNION ALL
SELECT *, 'test' AS slice FROM chosen"""

HOLDOUT_NEWEST_SQL = "WITH " + _USABLE + """,
numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC, user_id DESC, movie_id DESC, rating DESC) AS rn,
           count(*) OVER () AS n
    FROM usable)
SELECT user_id, movie_id, rating, ts FROM numbered WHERE rn <= floor(n * CAST(0.4 AS DOUBLE))"""

OLDEST_RATINGS_SQL = "WITH " + _USABLE + """
SELECT CAST(row_number() OVER (ORDER BY ts, user_id, movie_id, rating) AS INTEGER) AS position,
       user_id, movie_id, rating, ts
FROM usable
QUALIFY position <= 100"""

NEWEST_RATINGS_SQL = "WITH " + _USABLE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, user_id DESC, movie_id DESC, rating DESC)
            AS INTEGER) AS position,
       user_id, movie_id, rating, ts
FROM usable
QUALIFY position <= 100"""

MOVIE_POPULARITY_SQL = "WITH " + _SLICES + """
SELECT movie_id, count(*) AS n_ratings FROM train GROUP BY movie_id"""

TOP_MOVIES_SQL = "WITH " + _USABLE + """,
counts AS (SELECT movie_id, count(*) AS n_ratings FROM usable GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings
FROM counts
QUALIFY rank <= 5"""

PUBLISH_POPULAR_TITLES_SQL = "WITH " + _SLICES + """,
counts AS (SELECT movie_id, count(*) AS n_ratings FROM train GROUP BY movie_id),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
           movie_id, n_ratings
    FROM counts QUALIFY rank <= 5)
SELECT top.rank, top.movie_id, movies.title, top.n_ratings
FROM top JOIN movies ON movies.movie_id = top.movie_id"""

USER_ACTIVITY_SQL = "WITH " + _SLICES + """
SELECT user_id, count(*) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM train GROUP BY user_id"""

FIRST_USERS_SQL = "WITH " + _SLICES + """
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position, user_id
FROM (SELECT DISTINCT user_id FROM train)
QUALIFY position <= 200"""

NTH_USER_SQL = "WITH " + _SLICES + """
SELECT max(user_id) AS user_id
FROM (SELECT DISTINCT user_id FROM train ORDER BY user_id LIMIT 1630)
HAVING count(*) > 0"""

HOLDOUT_COVERAGE_SQL = "WITH " + _SLICES + """,
tu AS (SELECT DISTINCT user_id FROM train),
tm AS (SELECT DISTINCT movie_id FROM train),
flagged AS (
    SELECT test.user_id, tu.user_id IS NOT NULL AS u_seen, tm.movie_id IS NOT NULL AS m_seen
    FROM test LEFT JOIN tu ON test.user_id = tu.user_id
              LEFT JOIN tm ON test.movie_id = tm.movie_id)
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE NOT u_seen) AS n_user_unseen,
       count(*) FILTER (WHERE NOT m_seen) AS n_movie_unseen,
       count(*) FILTER (WHERE u_seen AND m_seen) AS n_scorable,
       count(DISTINCT user_id) FILTER (WHERE NOT u_seen) AS n_new_users
FROM flagged"""

BASELINE_MEAN_ERROR_SQL = "WITH " + _SLICES + """,
m AS (SELECT avg(rating) AS mean_rating FROM train)
SELECT count(*) AS n_test,
       CASE WHEN count(*) > 0 THEN any_value(m.mean_rating) END AS mean_rating,
       sqrt(avg((rating - m.mean_rating) * (rating - m.mean_rating))) AS rmse
FROM test, m"""
