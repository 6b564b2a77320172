"""Model training jobs: single fits, error reports, the tuning grid and model folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import als, factors, metrics, warm_start
from ..operators.split import Split
from ..session import storage_root
from ..sources import tables
from .slices import time_split

# Regularization values (outer loop) and iteration counts (inner loop) of the tuning grid.
GRID_REG_PARAMS = [0.001, 0.005, 0.01, 0.015, 0.02, 0.1]
GRID_MAX_ITERS = [2, 4, 8, 10]


def _models_root(spark: SparkSession, model_root: str | None, name: str) -> str:
    return model_root or f"{storage_root(spark)}/reelrank-models/{name}"


def fit_als(spark: SparkSession, base: str, max_iter: int = 10, reg_param: float = 0.1,
            rank: int = 1, seed: int = 42, model_root: str | None = None) -> DataFrame:
    """Fit ALS on the training slice, save it as the next version under ``model_root``,
    and return its factors (side, id, features) with the original ids."""
    split = time_split(spark, base)
    fitted = als.fit_als(split.train, max_iter, reg_param, rank, seed)
    als.save_model(fitted, _models_root(spark, model_root, "fit"))
    return fitted.factors()


def save_load_model_roundtrip(spark: SparkSession, base: str, model_root: str | None = None
                              ) -> DataFrame:
    """Predictions of a fitted model before saving and after loading it back, for every
    distinct test pair; the two columns must agree on every row."""
    split = time_split(spark, base)
    fitted = als.fit_als(split.train, 10, 0.1)
    path = als.save_model(fitted, _models_root(spark, model_root, "roundtrip"))
    loaded = als.load_model(spark, path)
    pairs = split.test.select("user_id", "movie_id").distinct()
    saved = als.predict(fitted.factors(), pairs).withColumnRenamed("prediction", "prediction_saved")
    back = als.predict(loaded.factors(), pairs).withColumnRenamed("prediction", "prediction_loaded")
    return saved.join(back, ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "prediction_saved", "prediction_loaded")


def _holdout_report(fitted: als.FittedModel, rows: DataFrame) -> DataFrame:
    scored = als.predict(fitted.factors(), rows.select("user_id", "movie_id", "rating"))
    return metrics.rating_error(scored)


def als_holdout_error(spark: SparkSession, base: str, max_iter: int = 100, reg_param: float = 1.0,
                      rank: int = 1, model_root: str | None = None) -> DataFrame:
    """(n_scored, n_unscored, mse, rmse) of a one-stage ALS pipeline fitted on training and
    scored on test; the fitted pipeline is saved as a new version folder."""
    split = time_split(spark, base)
    pipeline, fitted = als.fit_pipeline(split.train, max_iter, reg_param, rank)
    als.save_pipeline(pipeline, fitted, _models_root(spark, model_root, "holdout"))
    return _holdout_report(fitted, split.test)


def als_training_error(spark: SparkSession, base: str, max_iter: int = 20, reg_param: float = 1.0,
                       rank: int = 1, model_root: str | None = None) -> DataFrame:
    """(n_scored, n_unscored, mse, rmse) of a one-stage ALS pipeline scored on its own
    training rows; the fitted pipeline is saved as a new version folder."""
    split = time_split(spark, base)
    train = split.train
    pipeline, fitted = als.fit_pipeline(train, max_iter, reg_param, rank)
    als.save_pipeline(pipeline, fitted, _models_root(spark, model_root, "training"))
    return _holdout_report(fitted, train)


def tune_als_grid(spark: SparkSession, base: str, reg_params: list[float] | None = None,
                  max_iters: list[int] | None = None, rank: int = 1, seed: int = 42,
                  model_root: str | None = None, trials_path: str | None = None, run_folder: str | None = None,
                  split: Split | None = None) -> DataFrame:
    """Fit one ALS model per (reg_param, max_iter) trial, score each on the test slice,
    and keep every model that improves on the best so far in its own folder
    (``v<trial>`` under a fresh run folder, so reruns never overwrite).

    The trials table at ``trials_path`` (a fresh folder by default) marks the ``winner``.
    Returns (trial, reg_param, max_iter, n_scored, n_unscored, rmse, best_rmse, improved).
    All trials are fitted in one run and scored in one pass over the test rows."""
    reg_params = reg_params or GRID_REG_PARAMS
    max_iters = max_iters or GRID_MAX_ITERS
    split = split or time_split(spark, base)
    fitted = als.fit_grid(split.train, reg_params, max_iters, rank, seed)
    try:
        scored = fitted.predict(split.test.select("user_id", "movie_id", "rating"))
        errors = {r["trial"]: r for r in metrics.rating_error(scored, by=("trial",)).collect()}
        root = run_folder or f"{_models_root(spark, model_root, 'grid')}/run-{uuid.uuid4().hex[:12]}"
        best, rows = None, []
        for trial, (lam, it) in enumerate([(lam, it) for lam in reg_params for it in max_iters], 1):
            place = fitted.grid.index((lam, it))
            n_scored, n_unscored, _, rmse = errors[place][1:] if errors else (0, 0, None, None)
            if rmse is not None and rmse == rmse and (best is None or rmse < best):
                best = rmse
                als.save_model(fitted.model(place), root, version=trial)
            rows.append((trial, float(lam), int(it), n_scored, n_unscored, rmse))
    finally:
        fitted.release()
    trials = spark.createDataFrame(
        rows, "trial int, reg_param double, max_iter int, n_scored bigint, n_unscored bigint, "
              "rmse double")
    winner = metrics.best_trial(trials, "trial").first()
    path = trials_path or tables.fresh_path(spark, "trials")
    tables.write_parquet(metrics.running_best(trials, "trial").withColumn(
        "winner", F.col("trial").eqNullSafe(F.lit(winner["trial"] if winner else -1))), path)
    return spark.read.parquet(path).drop("winner")


def best_trial(trials: DataFrame) -> DataFrame:
    """The winning trial: least rmse, earliest on ties."""
    return metrics.best_trial(trials, "trial")


def model_factors(spark: SparkSession, path: str) -> DataFrame:
    """(side, id, features) of a saved model folder."""
    return als.load_model(spark, path).factors()



def warm_start_als(spark: SparkSession, base: str, version: int | None = None,
                   iterations: int = 2, reg_param: float | None = None) -> DataFrame:
    """Refresh published version ``version`` (default: latest published) with a few
    alternating least-squares rounds on the training slice, starting from its movie
    vectors. Returns (side, id, features) for the users and movies of those rows."""
    registry = tables.model_versions(spark, base)
    v = version if version is not None else factors.latest_version(registry)
    meta = registry.where(F.col("model_version") == v).first()
    lam = float(meta["reg_param"]) if reg_param is None else float(reg_param)
    start = factors.of_version(tables.movie_factors(spark, base), v).select(
        F.col("movie_id").alias("id"), "features")
    train = time_split(spark, base).train.select("user_id", "movie_id", "rating")
    rows = train.join(start.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    return warm_start.warm_start(rows, start, iterations, lam, int(meta["rank"]))
