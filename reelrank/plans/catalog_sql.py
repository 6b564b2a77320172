"""Plain SQL statements of what the catalog jobs return (DuckDB dialect)."""

from .quality_sql import VALIDATE_RATINGS_SQL

SIMILAR_MOVIES_SQL = """
WITH v AS (
    SELECT movie_id, features::DOUBLE[] AS f FROM movie_factors
    WHERE model_version = (SELECT model_version FROM model_versions
                           ORDER BY published_at DESC, model_version DESC LIMIT 1)
      AND list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
           round(list_dot_product(a.f, b.f) / sqrt(list_dot_product(a.f, a.f) * list_dot_product(b.f, b.f)), 9)
               + 0.0 AS similarity
    FROM v a JOIN v b ON a.movie_id <> b.movie_id),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank
    FROM pairs QUALIFY rank <= 5)
SELECT r.movie_id, r.rank, r.similar_id, m.title, r.similarity
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.similar_id"""

ALSO_LIKED_SQL = "WITH labelled AS (" + VALIDATE_RATINGS_SQL + """),
liked AS (
    SELECT user_id, movie_id FROM labelled WHERE status = 'ok' GROUP BY user_id, movie_id
    HAVING arg_max(rating, (ts, rating)) >= 4.0),
fans AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id),
everyone AS (SELECT count(DISTINCT user_id) AS n FROM liked),
pairs AS (
    SELECT a.movie_id, b.movie_id AS also_id, count(*) AS n_both
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
above AS (
    SELECT p.*, p.n_both * e.n - f.n * g.n AS whole, e.n AS everyone
    FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = p.also_id CROSS JOIN everyone e),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY whole DESC, also_id) AS INTEGER) AS rank
    FROM above WHERE whole > 0 QUALIFY rank <= 5)
SELECT r.movie_id, r.rank, r.also_id, m.title, r.n_both, r.whole / r.everyone AS excess
FROM ranked r JOIN movies m ON m.movie_id = r.also_id"""

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

MOVIE_PROFILES_SQL = "WITH labelled AS (" + VALIDATE_RATINGS_SQL + """),
latest AS (
    SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
    FROM labelled WHERE status = 'ok' GROUP BY user_id, movie_id),
rated AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM latest GROUP BY movie_id),
spelled AS (
    SELECT movie_id, user_id, nfc_normalize(lower(""" + _TRIM.format("tag") + """)) AS tag FROM tags),
counted AS (
    SELECT movie_id, tag, count(DISTINCT user_id) AS n FROM spelled WHERE tag <> '' GROUP BY movie_id, tag),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, tag) AS place
    FROM counted QUALIFY place <= 5),
tagged AS (SELECT movie_id, list(tag ORDER BY place) AS top_tags FROM placed GROUP BY movie_id)
SELECT m.movie_id, """ + _TRIM.format("m.title") + """ AS title,
       TRY_CAST(regexp_extract(""" + _TRIM.format("m.title") + r""", '\(([0-9]{4})\)$', 1) AS INTEGER) AS year,
       m.genres, l.imdb_id, l.tmdb_id, coalesce(r.n_ratings, 0) AS n_ratings, r.mean_rating,
       coalesce(t.top_tags, []) AS top_tags
FROM movies m LEFT JOIN links l ON l.movie_id = m.movie_id
LEFT JOIN rated r ON r.movie_id = m.movie_id LEFT JOIN tagged t ON t.movie_id = m.movie_id"""
