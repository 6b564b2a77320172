"""The ratings jobs agree with their plain-SQL statements on real and odd tables."""

from __future__ import annotations

import pytest

from reelrank.plans import ratings_jobs as jobs
from reelrank.plans import ratings_sql as sql

from .conftest import assert_same_rows, dataset, duck_for

CASES = [
    (jobs.count_ratings, sql.COUNT_RATINGS_SQL),
    (jobs.split_ratings_by_time, sql.SPLIT_RATINGS_BY_TIME_SQL),
    (jobs.split_legacy, sql.SPLIT_LEGACY_SQL),
    (jobs.holdout_newest, sql.HOLDOUT_NEWEST_SQL),
    (jobs.oldest_ratings, sql.OLDEST_RATINGS_SQL),
    (jobs.newest_ratings, sql.NEWEST_RATINGS_SQL),
    (jobs.movie_popularity, sql.MOVIE_POPULARITY_SQL),
    (jobs.top_movies, sql.TOP_MOVIES_SQL),
    (jobs.publish_popular_titles, sql.PUBLISH_POPULAR_TITLES_SQL),
    (jobs.user_activity, sql.USER_ACTIVITY_SQL),
    (jobs.first_users, sql.FIRST_USERS_SQL),
    (jobs.nth_user, sql.NTH_USER_SQL),
    (jobs.holdout_coverage, sql.HOLDOUT_COVERAGE_SQL),
    (jobs.baseline_mean_error, sql.BASELINE_MEAN_ERROR_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data, job, statement):
    base = dataset(data)
    assert_same_rows(job(spark, base), duck_for(base), statement)
