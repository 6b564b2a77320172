"""Plain SQL statements of what the history jobs return (DuckDB dialect)."""

from .quality_sql import VALIDATE_RATINGS_SQL

_HISTORY = "WITH labelled AS (" + VALIDATE_RATINGS_SQL + r"""),
valid AS (SELECT user_id, movie_id, rating, ts FROM labelled WHERE status = 'ok'),
pieces AS (
    SELECT movie_id, lower(regexp_replace(unnest(string_split(genres, '|')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS genre
    FROM movies),
named AS (SELECT DISTINCT movie_id, genre FROM pieces WHERE genre NOT IN ('', '(no genres)'))"""

# The exact number of users, which the job estimates.
YEARLY_AUDIENCE_BY_GENRE_SQL = _HISTORY + """,
dated AS (SELECT *, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month FROM valid),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated)
SELECT n.genre, m.month, count(*) AS n_ratings, count(DISTINCT d.user_id) AS n_users
FROM months m
JOIN dated d ON d.month <= m.month AND d.month > m.month - INTERVAL 12 MONTH
JOIN named n ON n.movie_id = d.movie_id
GROUP BY n.genre, m.month"""

BUILD_RANKING_FEATURES_SQL = _HISTORY + """,
rated AS (SELECT DISTINCT * FROM valid),
tastes AS (
    SELECT r.user_id, r.movie_id, r.ts, r.rating, avg(r.rating) OVER (
        PARTITION BY r.user_id, n.genre ORDER BY r.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS taste
    FROM rated r JOIN named n ON n.movie_id = r.movie_id),
taste AS (SELECT user_id, movie_id, ts, rating, avg(taste) AS genre_mean FROM tastes GROUP BY ALL)
SELECT r.user_id, r.movie_id, r.rating, r.ts, count(*) OVER by_user AS user_n, avg(r.rating) OVER by_user AS user_mean,
       count(*) OVER by_movie AS movie_n, avg(r.rating) OVER by_movie AS movie_mean,
       arg_max(r.rating, r.ts * 10 + r.rating) OVER by_pair AS previous_rating, t.genre_mean
FROM rated r LEFT JOIN taste t USING (user_id, movie_id, ts, rating)
WINDOW by_user AS (PARTITION BY r.user_id ORDER BY r.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_movie AS (PARTITION BY r.movie_id ORDER BY r.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_pair AS (PARTITION BY r.user_id, r.movie_id ORDER BY r.ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
