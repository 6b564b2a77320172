"""The catalog jobs agree with their plain-SQL statements on real and odd tables."""

from __future__ import annotations

import pytest

from reelrank.plans import catalog_jobs as jobs
from reelrank.plans import catalog_sql as sql

from .conftest import assert_same_rows, dataset, duck_for

CASES = [(jobs.similar_movies, sql.SIMILAR_MOVIES_SQL), (jobs.movie_profiles, sql.MOVIE_PROFILES_SQL),
         (jobs.also_liked, sql.ALSO_LIKED_SQL)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data, job, statement):
    base = dataset(data)
    assert_same_rows(job(spark, base), duck_for(base), statement)


def test_long_lists_are_paired_whole(spark):
    # Made-up likes: user 1 likes 250 movies, more than two pieces' worth; user 2 likes every tenth.
    liked = spark.range(250).selectExpr("1L AS user_id", "id AS movie_id").union(
        spark.range(25).selectExpr("2L AS user_id", "10 * id AS movie_id"))
    got = {(r.movie_id, r.also_id): r.n_both for r in jobs.shared_fans(liked).collect()}
    assert got == {(a, b): 1 + (a % 10 == b % 10 == 0) for a in range(250) for b in range(a + 1, 250)}
