"""Operators on small tables built here, odd rows included."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators import metrics, split, users

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def _expected_split(rows, fraction):
    ordered = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    n_first = math.floor(len(ordered) * fraction)
    return Counter(ordered[:n_first]), Counter(ordered[n_first:])


def _odd_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    # Timestamps made up for the test: negative, zero, seconds, milliseconds, beyond 2^32.
    stamps = [-5, -1, 0, 1, 86399, 86400, 10**9, 10**9 + 1, 1_700_000_000_000, 2**33, 2**40 + 7]
    rows = []
    for _ in range(n):
        rows.append((rng.choice([1, 2, 3, 2**40]), rng.choice([7, 8, 4217]),
                     rng.choice([0.5, 3.0, 4.5, 45.0, -1.0]), rng.choice(stamps)))
    block = (2, 8, 3.0, 10**9)
    rows += [block] * 150
    return rows


@pytest.mark.parametrize("fraction", [0.0, 0.0001, 0.3, 0.6, 0.61, 0.999, 1.0])
def test_split_matches_a_full_sort(spark, fraction):
    rows = _odd_rows(seed=int(fraction * 1000))
    df = spark.createDataFrame(rows, SCHEMA)
    result = split.split_by_time(df, fraction)
    want_train, want_test = _expected_split(rows, fraction)
    got_train = Counter(tuple(r) for r in result.train.select(*SCHEMA_COLS).collect())
    got_test = Counter(tuple(r) for r in result.test.select(*SCHEMA_COLS).collect())
    assert (got_train, got_test) == (want_train, want_test)
    labelled = Counter((tuple(r[:4]), r[4]) for r in
                       result.labelled.select(*SCHEMA_COLS, "slice").collect())
    assert labelled == Counter({**{(k, "train"): v for k, v in want_train.items()}}) + Counter(
        {(k, "test"): v for k, v in want_test.items()})


SCHEMA_COLS = ["user_id", "movie_id", "rating", "ts"]


def test_copies_without_a_number_for_a_rating_are_divided_exactly(spark):
    df = spark.createDataFrame([(1, 1, float("nan"), 5)] * 10, SCHEMA)
    result = split.split_by_time(df, 0.6)
    assert (result.train.count(), result.test.count()) == (6, 4)


def test_cut_inside_a_block_of_copies_emits_exact_counts(spark):
    rows = [(1, 1, 1.0, 5)] * 3 + [(2, 2, 2.0, 7)] * 10 + [(3, 3, 3.0, 9)] * 7
    df = spark.createDataFrame(rows, SCHEMA)
    point = split.find_split_point(df, 0.5)
    assert point.key == (7, 2, 2, 2.0) and point.n_before == 3 and point.n_equal == 10
    result = split.split_by_time(df, 0.5)
    assert result.train.count() == 10 and result.test.count() == 10
    assert result.train.where("ts = 7").count() == 7


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    result = split.split_by_time(df, 0.6)
    assert result.train.count() == 0 and result.test.count() == 0 and result.labelled.count() == 0


def test_newest_share_counts_from_the_end(spark):
    rows = _odd_rows(seed=3, n=100)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in split.newest_share(df, 0.4).select(*SCHEMA_COLS).collect())
    ordered = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]), reverse=True)
    assert got == Counter(ordered[:math.floor(len(rows) * 0.4)])


def test_known_error(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (5.0, 5.0), (1.0, None)],
                               "rating double, prediction double")
    row = metrics.rating_error(df).first()
    assert (row.n_scored, row.n_unscored) == (3, 1)
    assert row.mse == pytest.approx(5 / 3) and row.rmse == pytest.approx(math.sqrt(5 / 3))


def test_nan_predictions_are_unscored_and_empty_evaluation_is_null(spark):
    df = spark.createDataFrame([(4.0, float("nan")), (2.0, None)], "rating double, prediction double")
    row = metrics.rating_error(df).first()
    assert (row.n_scored, row.n_unscored, row.mse, row.rmse) == (0, 2, None, None)


def test_grid_tie_goes_to_the_earliest_trial(spark):
    trials = spark.createDataFrame([(1, 0.9), (2, 0.8), (3, 0.8), (4, 0.85), (5, None)],
                                   "trial int, rmse double")
    marked = {r.trial: (r.best_rmse, r.improved) for r in
              metrics.running_best(trials, "trial").collect()}
    assert marked == {1: (0.9, True), 2: (0.8, True), 3: (0.8, False), 4: (0.8, False),
                      5: (0.8, False)}
    assert metrics.best_trial(trials, "trial").first().trial == 2


def test_no_scorable_trial_cannot_win(spark):
    trials = spark.createDataFrame([(1, None), (2, float("nan"))], "trial int, rmse double")
    assert metrics.best_trial(trials, "trial").count() == 0


def test_short_user_list(spark):
    df = spark.createDataFrame([(9,), (2,), (5,), (5,)], "user_id bigint")
    assert users.nth_user(df, 1630).first().user_id == 9
    assert users.nth_user(df, 2).first().user_id == 5
    assert users.nth_user(df.where("false"), 3).count() == 0
    assert [r.user_id for r in users.first_users(df, 2).orderBy("position").collect()] == [2, 5]


def test_dense_key_comparisons_push_down(spark, tmp_path):
    path = str(tmp_path / "r")
    spark.createDataFrame(_odd_rows(seed=9, n=50), SCHEMA).write.parquet(path)
    df = spark.read.parquet(path)
    result = split.split_by_time(df.where(F.col("movie_id").isNotNull()), 0.5)
    plan = result.train._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(ts" in plan


def test_split_bisection_with_tiny_histograms(spark, monkeypatch):
    monkeypatch.setattr(split, "BUCKETS", 4)
    rows = _odd_rows(seed=11, n=300)
    # One (ts, user, movie) key with many distinct ratings exercises the double bisection.
    rows += [(5, 9, 0.25 * i, 10**9 + 5) for i in range(40)] * 2
    for fraction in (0.2, 0.5, 0.77):
        df = spark.createDataFrame(rows, SCHEMA)
        result = split.split_by_time(df, fraction)
        want_train, want_test = _expected_split(rows, fraction)
        assert Counter(tuple(r) for r in result.train.select(*SCHEMA_COLS).collect()) == want_train
        assert Counter(tuple(r) for r in result.test.select(*SCHEMA_COLS).collect()) == want_test
