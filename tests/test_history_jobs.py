"""Monthly audiences, features as they stood at each rating, and ratings stored by month."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.operators import history
from reelrank.plans import history_jobs as jobs
from reelrank.plans import history_sql as sql
from reelrank.plans import quality_jobs
from reelrank.plans.slices import time_split
from reelrank.sources import tables

from .conftest import assert_same_rows, dataset, duck_for, rows_of_spark


def _assert_near(found, exact) -> None:
    got = {(r.genre, r.month): (r.n_ratings, r.n_users_est) for r in found.collect()}
    want = {(g, m): (n, users) for g, m, n, users in exact}
    assert got.keys() == want.keys()
    for key, (n, users) in want.items():
        assert got[key][0] == n and abs(got[key][1] - users) <= 0.05 * users + 2


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_yearly_audience_is_near_the_exact_one(spark, data):
    base = dataset(data)
    exact = duck_for(base).execute(sql.YEARLY_AUDIENCE_BY_GENRE_SQL).fetchall()
    _assert_near(jobs.yearly_audience_by_genre(spark, base), exact)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ranking_features_match_sql(spark, data):
    base = dataset(data)
    assert_same_rows(jobs.build_ranking_features(spark, base), duck_for(base), sql.BUILD_RANKING_FEATURES_SQL)


def test_ranking_features_of_busy_users_and_movies_match_sql(spark, monkeypatch):
    monkeypatch.setattr(history, "MAX_HISTORY", 60)
    base = dataset("sf0.01")
    rated = tables.ratings(spark, base)
    assert history.busy(rated, "movie_id") and history.busy(rated, "user_id")
    assert_same_rows(jobs.build_ranking_features(spark, base), duck_for(base), sql.BUILD_RANKING_FEATURES_SQL)


def test_ranking_features_shuffle_the_ratings_twice(spark):
    """Once by movie and once by user; a third exchange gathers the catalog."""
    base = dataset("sf0.01")
    plan = history.ranking_features(tables.ratings(spark, base), tables.movies(spark, base))._jdf.queryExecution().executedPlan().toString()
    assert 2 <= plan.count("Exchange hashpartitioning") <= 3


@pytest.fixture(scope="module")
def monthly(spark, scratch_root):
    """Tables whose ratings are stored by month."""
    base, at = dataset("odd"), f"{scratch_root}/monthly"
    tables.write_by_month(tables.read_table(spark, base, "ratings"), f"{at}/ratings")
    tables.write_parquet(tables.movies(spark, base), f"{at}/movies")
    return at


def _files_read(df) -> int:
    """Files that the scans of ``df`` open."""
    df = df.select("ts")
    df._jdf.queryExecution().toRdd().count()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numFiles").value() for i in range(leaves.size()))


def test_slices_of_monthly_ratings_skip_files(spark, monthly):
    plain, by_month = time_split(spark, dataset("odd")), time_split(spark, monthly)
    assert by_month.point == plain.point
    assert rows_of_spark(by_month.train) == rows_of_spark(plain.train)
    assert rows_of_spark(by_month.test) == rows_of_spark(plain.test)
    every = _files_read(tables.ratings(spark, monthly))
    assert _files_read(by_month.train) < 0.8 * every and _files_read(by_month.test) < 0.8 * every


def test_months_added_one_by_one_give_the_same_audience(spark, monthly, scratch_root):
    rated = tables.ratings(spark, monthly).where("ts > 0 and ts < 10000000000")
    last = rated.agg(F.max("ts")).first()[0]
    newest = dt.datetime.fromtimestamp(last, dt.timezone.utc).date().replace(day=1)
    recent, path = [newest], f"{scratch_root}/audience"
    for _ in range(2):
        recent.append((recent[-1] - dt.timedelta(days=1)).replace(day=1))
    for month in recent:
        got = jobs.yearly_audience_by_genre(spark, monthly, path, month)
    only = f"{scratch_root}/recent"
    since = int(dt.datetime(recent[-1].year, recent[-1].month, 1, tzinfo=dt.timezone.utc).timestamp())
    tables.write_parquet(tables.ratings(spark, monthly, since=since, until=last), f"{only}/ratings")
    tables.write_parquet(tables.movies(spark, monthly), f"{only}/movies")
    assert rows_of_spark(got) == rows_of_spark(jobs.yearly_audience_by_genre(spark, only))


def test_a_batch_of_raters_is_added_to_those_before(spark, scratch_root):
    # Made-up ratings: 3,000 users rate movie 1 in the first batch, half of them again in the second.
    first = spark.range(3000).selectExpr("id AS user_id", "1L AS movie_id", "3.0D AS rating", "100L AS ts")
    tables.write_parquet(first, f"{scratch_root}/first/ratings")
    tables.write_parquet(first.selectExpr("user_id + 1500 AS user_id", "movie_id", "rating", "ts"), f"{scratch_root}/second/ratings")
    path = f"{scratch_root}/raters"
    for batch, users in (("first", 3000), ("second", 4500), ("second", 4500)):
        [row] = quality_jobs.approx_distinct_raters(spark, f"{scratch_root}/{batch}", path, batch).collect()
        assert abs(row.n_users_est - users) <= 0.05 * users
    assert spark.read.parquet(path).agg(F.sum("n_ratings")).first()[0] == 6000
