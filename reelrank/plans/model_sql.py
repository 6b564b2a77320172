"""Plain SQL statements of what the factor-model jobs return, for cross-checking them.

Written for DuckDB over the raw tables registered as views under their own
names; ``list_dot_product`` computes the dot product of two vectors. They
enumerate every user-movie pair and are meant for small test data only.
"""

from .ratings_sql import _SLICES

_LATEST = """latest AS (
    SELECT model_version AS v FROM model_versions
    ORDER BY published_at DESC, model_version DESC LIMIT 1)"""

_PREDICTED = "WITH " + _SLICES + ", " + _LATEST + """,
uf AS (SELECT user_id, features FROM user_factors WHERE model_version = (SELECT v FROM latest)),
mf AS (SELECT movie_id, features FROM movie_factors WHERE model_version = (SELECT v FROM latest)),
predicted AS (
    SELECT test.user_id, test.movie_id, test.rating,
           CASE WHEN uf.features IS NOT NULL AND mf.features IS NOT NULL
                THEN list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) END AS prediction
    FROM test LEFT JOIN uf ON test.user_id = uf.user_id LEFT JOIN mf ON test.movie_id = mf.movie_id)"""

PREDICT_PAIRS_SQL = _PREDICTED + """
SELECT user_id, movie_id, rating, prediction FROM predicted"""

RATING_ERROR_SQL = _PREDICTED + """
SELECT CAST((SELECT v FROM latest) AS INTEGER) AS model_version,
       count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored,
       avg((rating - prediction) * (rating - prediction)) AS mse,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM predicted"""

_TRIALS = "WITH " + _SLICES + """,
scored AS (
    SELECT mv.model_version,
           count(*) AS n_scored,
           avg(power(t.rating - list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]), 2)) AS mse
    FROM test t
    JOIN user_factors uf ON uf.user_id = t.user_id
    JOIN movie_factors mf ON mf.movie_id = t.movie_id AND mf.model_version = uf.model_version
    JOIN model_versions mv ON mv.model_version = uf.model_version
    GROUP BY mv.model_version),
trials AS (
    SELECT CAST(mv.model_version AS INTEGER) AS model_version,
           coalesce(s.n_scored, 0) AS n_scored,
           (SELECT count(*) FROM test) - coalesce(s.n_scored, 0) AS n_unscored,
           sqrt(s.mse) AS rmse
    FROM model_versions mv LEFT JOIN scored s ON s.model_version = mv.model_version),
marked AS (
    SELECT *,
           min(rmse) OVER (ORDER BY model_version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS best_rmse,
           min(rmse) OVER (ORDER BY model_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prev_best
    FROM trials)"""

MODEL_VERSION_TRIALS_SQL = _TRIALS + """
SELECT model_version, n_scored, n_unscored, rmse, best_rmse,
       rmse IS NOT NULL AND (prev_best IS NULL OR rmse < prev_best) AS improved
FROM marked"""

BEST_MODEL_VERSION_SQL = _TRIALS + """
SELECT model_version, rmse FROM marked WHERE rmse IS NOT NULL AND NOT isnan(rmse)
ORDER BY rmse, model_version LIMIT 1"""

MODEL_COVERAGE_SQL = "WITH " + _SLICES + """,
tu AS (SELECT DISTINCT user_id FROM train),
tm AS (SELECT DISTINCT movie_id FROM train)
SELECT CAST(mv.model_version AS INTEGER) AS model_version,
       (SELECT count(*) FROM tu) AS n_users,
       (SELECT count(*) FROM user_factors uf JOIN tu USING (user_id)
         WHERE uf.model_version = mv.model_version) AS n_users_covered,
       (SELECT count(*) FROM tm) AS n_movies,
       (SELECT count(*) FROM movie_factors mf JOIN tm USING (movie_id)
         WHERE mf.model_version = mv.model_version) AS n_movies_covered,
       (SELECT count(*) FROM user_factors uf
         WHERE uf.model_version = mv.model_version
           AND uf.user_id NOT IN (SELECT user_id FROM tu)) AS n_vectors_unused
FROM model_versions mv"""

_ALL_USERS_TOP5 = _LATEST + """,
uf AS (SELECT user_id, features FROM user_factors WHERE model_version = (SELECT v FROM latest)),
mf AS (SELECT movie_id, features FROM movie_factors WHERE model_version = (SELECT v FROM latest)),
scored AS (
    SELECT uf.user_id, mf.movie_id,
           list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) AS score
    FROM uf, mf),
ranked AS (
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
               AS rank,
           movie_id, score
    FROM scored QUALIFY rank <= 5)"""

RECOMMEND_ALL_USERS_SQL = "WITH " + _ALL_USERS_TOP5 + """
SELECT user_id, rank, movie_id, score FROM ranked"""

ATTACH_TITLES_SQL = "WITH " + _ALL_USERS_TOP5 + """
SELECT r.user_id, r.rank, r.movie_id, r.score, m.title
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id"""

RECOMMEND_NTH_USER_SQL = "WITH " + _SLICES + ", " + _LATEST + """,
chosen AS (SELECT max(user_id) AS user_id
           FROM (SELECT DISTINCT user_id FROM train ORDER BY user_id LIMIT 1630)),
uf AS (SELECT user_id, features FROM user_factors
       WHERE model_version = (SELECT v FROM latest) AND user_id = (SELECT user_id FROM chosen)),
mf AS (SELECT movie_id, features FROM movie_factors WHERE model_version = (SELECT v FROM latest)),
ranked AS (
    SELECT uf.user_id, mf.movie_id,
           list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) AS score,
           CAST(row_number() OVER (ORDER BY list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) DESC,
                                   mf.movie_id) AS INTEGER) AS rank
    FROM uf, mf QUALIFY rank <= 5)
SELECT r.user_id, r.rank, r.movie_id, m.title, r.score
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id"""

EXPORT_FIRST_USER_RECOMMENDATIONS_SQL = "WITH " + _SLICES + ", " + _LATEST + """,
chosen AS (SELECT DISTINCT user_id FROM train ORDER BY user_id LIMIT 200),
uf AS (SELECT user_id, features FROM user_factors
       WHERE model_version = (SELECT v FROM latest) AND user_id IN (SELECT user_id FROM chosen)),
mf AS (SELECT movie_id, features FROM movie_factors WHERE model_version = (SELECT v FROM latest)),
scored AS (
    SELECT uf.user_id, mf.movie_id,
           list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) AS score
    FROM uf, mf)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, score
FROM scored QUALIFY rank <= 5"""

LOOKUP_TITLE_SQL = """
SELECT movie_id, title FROM movies WHERE movie_id = 4217"""

_POPULAR = """counts AS (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id
    FROM counts QUALIFY rank <= 5),
popular AS (SELECT rank, movie_id FROM top WHERE movie_id IN (SELECT movie_id FROM movies))"""

SERVED_LIST_QUALITY_SQL = "WITH " + _SLICES + ", " + _POPULAR + """,
later AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND ts > 0 AND ts < 10000000000 AND movie_id IN (SELECT movie_id FROM movies)
      AND ts >= (SELECT floor(epoch(max(trained_until))) FROM model_versions)),
asked AS (SELECT user_id, count(*) AS n FROM later GROUP BY user_id),
lists AS (
    SELECT uf.model_version, uf.user_id, mf.movie_id
    FROM user_factors uf JOIN asked USING (user_id) JOIN movie_factors mf USING (model_version)
    QUALIFY row_number() OVER (PARTITION BY uf.model_version, uf.user_id ORDER BY
        list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) DESC, mf.movie_id) <= 5),
served AS (
    SELECT * FROM lists
    UNION ALL
    SELECT mv.model_version, a.user_id, popular.movie_id FROM model_versions mv, asked a, popular
    WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.model_version = mv.model_version AND l.user_id = a.user_id)),
per_user AS (
    SELECT mv.model_version, a.user_id, a.n,
           (SELECT count(*) FROM served s JOIN later l USING (user_id, movie_id)
             WHERE s.model_version = mv.model_version AND s.user_id = a.user_id) AS hits,
           (SELECT count(*) FROM later l JOIN popular USING (movie_id) WHERE l.user_id = a.user_id) AS popular_hits,
           NOT EXISTS (SELECT 1 FROM lists l
                       WHERE l.model_version = mv.model_version AND l.user_id = a.user_id) AS fallback
    FROM model_versions mv, asked a)
SELECT CAST(mv.model_version AS INTEGER) AS model_version, count(user_id) AS n_users,
       count(*) FILTER (WHERE fallback) AS n_fallback, CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
       CASE WHEN count(user_id) > 0 THEN sum(hits) / (5.0 * count(user_id)) END AS precision, avg(hits / n) AS recall,
       CAST(coalesce(sum(popular_hits), 0) AS BIGINT) AS popular_hits, avg(popular_hits / n) AS popular_recall
FROM model_versions mv LEFT JOIN per_user USING (model_version) GROUP BY mv.model_version"""

SERVE_REPLAYED_HOLDOUT_SQL = "WITH " + _SLICES + ", " + _LATEST + ", " + _POPULAR + """,
replayed AS (
    SELECT row_number() OVER (ORDER BY ts, user_id, movie_id, rating) - 1 AS position, user_id, rating FROM test),
lists AS (
    SELECT uf.user_id, mf.movie_id, list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) AS score,
           CAST(row_number() OVER (PARTITION BY uf.user_id ORDER BY
               list_dot_product(uf.features::DOUBLE[], mf.features::DOUBLE[]) DESC, mf.movie_id) AS INTEGER) AS rank
    FROM user_factors uf JOIN movie_factors mf USING (model_version)
    WHERE model_version = (SELECT v FROM latest) AND uf.user_id IN (SELECT user_id FROM train)
    QUALIFY rank <= 5)
SELECT position, r.user_id, CAST((SELECT v FROM latest) AS INTEGER) AS model_version, rank, movie_id, score,
       'model' AS source
FROM replayed r JOIN lists USING (user_id) WHERE isfinite(rating)
UNION ALL
SELECT position, r.user_id, NULL, rank, movie_id, NULL, 'popular' FROM replayed r, popular
WHERE isfinite(rating) AND r.user_id NOT IN (SELECT user_id FROM lists)"""
