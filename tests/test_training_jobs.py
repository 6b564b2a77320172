"""Training jobs: model properties, save/load, and warm start against a numpy solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.plans import training_jobs as jobs
from reelrank.plans.ratings_sql import _SLICES

from .conftest import dataset, duck_for


def _write_base(spark, root, rows):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/ratings.parquet")
    return root


def test_rank_one_user_factors_solve_their_normal_equation(spark):
    base = dataset("sf0.001")
    train = jobs.time_split(spark, base).train
    lam = 0.1
    fitted = als.fit_als(train, 6, lam, rank=1)
    f = {(r.side, r.id): r.features[0] for r in fitted.factors().collect()}
    rows = train.select("user_id", "movie_id", "rating").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.rating, f[("movie", r.movie_id)]))
    worst = 0.0
    for user, pairs in by_user.items():
        num = sum(r * v for r, v in pairs)
        den = sum(v * v for _, v in pairs) + lam * len(pairs)
        worst = max(worst, abs(f[("user", user)] - num / den))
    assert worst < 1e-4


def test_fit_is_repeatable_and_covers_every_training_id(spark, scratch_root):
    base = dataset("sf0.001")
    a = {(r.side, r.id): r.features for r in
         jobs.fit_als(spark, base, 4, 0.1, model_root=f"{scratch_root}/m1").collect()}
    b = {(r.side, r.id): r.features for r in
         jobs.fit_als(spark, base, 4, 0.1, model_root=f"{scratch_root}/m1").collect()}
    assert a == b
    assert als.list_versions(spark, f"{scratch_root}/m1") == [1, 2]
    train = jobs.time_split(spark, base).train
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    movies = {r.movie_id for r in train.select("movie_id").distinct().collect()}
    assert {i for s, i in a if s == "user"} == users
    assert {i for s, i in a if s == "movie"} == movies
    assert all(len(v) == 1 and np.isfinite(v[0]) for v in a.values())


def test_save_then_load_predicts_the_same(spark, scratch_root):
    out = jobs.save_load_model_roundtrip(spark, dataset("sf0.001"), f"{scratch_root}/rt")
    rows = out.collect()
    assert rows
    assert all(r.prediction_saved == r.prediction_loaded for r in rows)
    assert any(r.prediction_saved is not None for r in rows)


def test_training_error_scores_every_training_row(spark, scratch_root):
    base = dataset("sf0.001")
    row = jobs.als_training_error(spark, base, max_iter=5, model_root=f"{scratch_root}/te").first()
    assert row.n_unscored == 0
    assert row.n_scored == jobs.time_split(spark, base).train.count()
    assert row.rmse == pytest.approx(np.sqrt(row.mse))


def _scorable(base):
    """Test rows whose user and movie both occur in training, and the others."""
    return duck_for(base).execute("WITH " + _SLICES + """ SELECT count(*) FILTER (WHERE known), count(*) FILTER (WHERE NOT known)
        FROM (SELECT user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train) AS known FROM test)""").fetchone()


def test_holdout_error_scores_what_training_covers(spark, scratch_root):
    base = dataset("sf0.001")
    row = jobs.als_holdout_error(spark, base, max_iter=5, model_root=f"{scratch_root}/he").first()
    assert (row.n_scored, row.n_unscored) == _scorable(base)
    assert row.rmse == pytest.approx(np.sqrt(row.mse))


def test_grid_runs_all_trials_in_order_and_saves_those_that_improve(spark, scratch_root):
    base, at = dataset("sf0.001"), f"{scratch_root}/grid"
    trials = jobs.tune_als_grid(spark, base, trials_path=f"{at}/trials", run_folder=f"{at}/models").orderBy("trial").collect()
    assert [(r.trial, r.reg_param, r.max_iter) for r in trials] == [
        (4 * i + j + 1, lam, n) for i, lam in enumerate([0.001, 0.005, 0.01, 0.015, 0.02, 0.1]) for j, n in enumerate([2, 4, 8, 10])]
    assert {(r.n_scored, r.n_unscored) for r in trials} == {_scorable(base)}
    errors = [r.rmse for r in trials]
    assert [r.best_rmse for r in trials] == [min(errors[:k + 1]) for k in range(24)]
    improved = [r.trial for r in trials if r.improved]
    assert improved == [k + 1 for k in range(24) if k == 0 or errors[k] < min(errors[:k])]
    assert als.list_versions(spark, f"{at}/models") == improved
    winner = spark.read.parquet(f"{at}/trials").where("winner").collect()
    assert [r.trial for r in winner] == [errors.index(min(errors)) + 1] == improved[-1:]
    # The saved winner predicts with the error that the table gives, and a fit of its own agrees.
    split = jobs.time_split(spark, base)
    again = als.fit_als(split.train, winner[0].max_iter, winner[0].reg_param)
    for factors in (als.load_model(spark, f"{at}/models/v{improved[-1]:04d}").factors(), again.factors()):
        scored = als.predict(factors, split.test.select("user_id", "movie_id", "rating"))
        assert scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0] == pytest.approx(min(errors))


def test_large_user_ids_are_mapped_and_restored(spark, scratch_root):
    big = 2**40
    rows = [(big + u, m, float(1 + (u + m) % 5), 1000 + u * 10 + m) for u in range(8) for m in range(6)]
    base = _write_base(spark, f"{scratch_root}/bigids", rows)
    factors = jobs.fit_als(spark, base, 3, 0.1, model_root=f"{scratch_root}/bigm")
    users = {r.id for r in factors.where("side = 'user'").collect()}
    train_users = {r.user_id for r in jobs.time_split(spark, base).train.select("user_id").collect()}
    assert users == train_users and min(users) >= big


def test_planted_tastes_are_recovered(spark, scratch_root):
    # Two made-up user groups with opposite tastes over 40 movies.
    rng = np.random.default_rng(7)
    rows = []
    for u in range(60):
        group = u % 2
        for m in range(40):
            likes = (m < 20) == (group == 0)
            rating = float(np.clip(round((4.5 if likes else 1.5) + rng.normal(0, 0.3)), 1, 5))
            rows.append((u, m, rating, int(rng.integers(1, 10**6))))
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    held = df.where((F.col("user_id") * 7 + F.col("movie_id")) % 5 == 0)
    train = df.join(held, ["user_id", "movie_id"], "left_anti")
    fitted = als.fit_als(train, 15, 0.05, rank=2)
    scored = als.predict(fitted.factors(), held.select("user_id", "movie_id", "rating"))
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    mean = train.agg(F.avg("rating")).first()[0]
    base_err = held.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert err < 0.5 * base_err
    f = {(r.side, r.id): np.array(r.features) for r in fitted.factors().collect()}
    movies = np.array([f[("movie", m)] for m in range(40)])
    top0 = set(np.argsort(-(movies @ f[("user", 0)]))[:5])
    top1 = set(np.argsort(-(movies @ f[("user", 1)]))[:5])
    assert top0 <= set(range(20)) and top1 <= set(range(20, 40))


def _numpy_warm_start(rows, start, lam, iterations):
    movies = {m: np.asarray(v, dtype=np.float64) for m, v in start.items()}
    users = {}
    for _ in range(iterations):
        by_user, by_movie = {}, {}
        for u, m, r in rows:
            by_user.setdefault(u, []).append((m, r))
        for u, items in by_user.items():
            a = sum(np.outer(movies[m], movies[m]) for m, _ in items)
            b = sum(r * movies[m] for m, r in items)
            users[u] = np.linalg.solve(a + lam * len(items) * np.eye(len(b)), b)
        for u, m, r in rows:
            by_movie.setdefault(m, []).append((u, r))
        for m, items in by_movie.items():
            a = sum(np.outer(users[u], users[u]) for u, _ in items)
            b = sum(r * users[u] for u, r in items)
            movies[m] = np.linalg.solve(a + lam * len(items) * np.eye(len(b)), b)
    touched = {m for _, m, _ in rows}
    return users, {m: v for m, v in movies.items() if m in touched}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_warm_start_matches_numpy(spark, data):
    base = dataset(data)
    con = duck_for(base)
    v, lam = con.execute("""SELECT model_version, reg_param FROM model_versions
        ORDER BY published_at DESC, model_version DESC LIMIT 1""").fetchall()[0]
    start = dict(con.execute(
        f"SELECT movie_id, features FROM movie_factors WHERE model_version = {v}").fetchall())
    rows = con.execute("WITH " + _SLICES + " SELECT user_id, movie_id, rating FROM train").fetchall()
    rows = [r for r in rows if r[1] in start]
    users, movies = _numpy_warm_start(rows, start, lam, 2)
    got = {(r.side, r.id): np.array(r.features) for r in jobs.warm_start_als(spark, base).collect()}
    want = {("user", u): x for u, x in users.items()} | {("movie", m): x for m, x in movies.items()}
    assert set(got) == set(want)
    for key, x in want.items():
        assert np.allclose(got[key], x, rtol=1e-4, atol=1e-6), key


@pytest.mark.parametrize("rank", [1, 2])
def test_models_fitted_together_are_those_of_separate_fits(spark, rank):
    # Made-up ratings with negative ids, repeats and a user who rated most.
    rows = [(u % 40 - 5, m % 23 - 3, float((u * m) % 5 + 1)) for u in range(50) for m in range(30) if (u * 7 + m) % 4 == 0 or u == 8]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    fitted = als.fit_grid(train, [0.1, 0.5], [1, 12], rank)
    assert fitted.grid == [(0.1, 1), (0.5, 1), (0.1, 12), (0.5, 12)]
    scored = {(r.trial, r.user_id, r.movie_id): r.prediction for r in fitted.predict(train).collect()}
    for trial, (lam, rounds) in enumerate(fitted.grid):
        alone = als.predict(als.fit_als(train, rounds, lam, rank).factors(), train).collect()
        own = als.predict(fitted.model(trial).factors(), train).collect()
        for rows_of in (alone, own):
            assert all(scored[trial, r.user_id, r.movie_id] == pytest.approx(r.prediction, rel=1e-3, abs=1e-3) for r in rows_of)
    fitted.release()


def test_saved_pipeline_predicts_like_the_fit(spark, scratch_root):
    train = jobs.time_split(spark, dataset("sf0.001")).train
    pipeline, fitted = als.fit_pipeline(train, 11, 1.0)
    path = als.save_pipeline(pipeline, fitted, f"{scratch_root}/pipe")
    data = train.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    loaded = {(r.user, r.item): r.prediction for r in PipelineModel.load(f"{path}/pipeline").transform(data).collect()}
    alone = als.fit_als(train, 11, 1.0)
    for r in als.predict(alone.factors(), train.select("user_id", "movie_id")).collect():
        assert loaded[r.user_id, r.movie_id] == pytest.approx(r.prediction, rel=1e-4)


@pytest.mark.parametrize("shift", [0, 2**40])
def test_grid_scores_pairs_beside_their_users(spark, monkeypatch, shift):
    monkeypatch.setattr("reelrank.operators.factors.MAX_BROADCAST_MOVIES", 0)
    # Made-up ratings; users 9 and 2**45 and movie 99 are in no training row.
    rows = [(u + shift, m + shift, float((u * m) % 5 + 1)) for u in range(8) for m in range(12) if (u + m) % 3]
    schema = "user_id bigint, movie_id bigint, rating double"
    fitted = als.fit_grid(spark.createDataFrame(rows, schema), [0.1, 0.5], [1, 2], 2)
    pairs = spark.createDataFrame([*rows, rows[0], (9 + shift, 1 + shift, 2.0), (2**45, 1 + shift, 2.0), (1 + shift, 99 + shift, 2.0)], schema)
    found = fitted.predict(pairs)
    if not shift:  # a shuffle here would move every pair with the vectors of all models
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    joined = als.predict(fitted.joint.factors(), pairs, 2, 4).select(*pairs.columns, F.posexplode("prediction").alias("trial", "prediction"))
    got, want = (sorted(((*r[:4], r[4] is None), r[4]) for r in t.collect()) for t in (found.where("prediction is not null"), joined.where("prediction is not null")))
    assert [k for k, _ in got] == [k for k, _ in want] and [v for _, v in got] == pytest.approx([v for _, v in want])
    assert found.where("prediction is null").count() == joined.where("prediction is null").count() == 12
    fitted.release()
