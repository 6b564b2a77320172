"""Publishing models to the serving store, and the nightly refresh that chains every step.

The serving store is a folder of tables. Each model version has its vectors in
``user_factors`` and ``movie_factors`` and what it is served with in ``known_users`` (users with
training ratings) and ``popular_lists``, all partitioned by ``model_version``; ``model_versions``
is the registry. Serving only uses versions listed in the registry, and a version's
registry row is written after everything else, so a partly written version is
never served, and vectors, known users and popular list change together; after a crash the
next run writes the unlisted version again. Listed versions are never written to.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import als, factors, popularity
from ..sources import tables
from . import ingest_jobs, model_jobs, ratings_jobs, training_jobs
from .slices import time_split

REGISTRY_SCHEMA = ("model_version int, published_at timestamp, trained_until timestamp, "
                   "rank int, reg_param double, max_iter int")


def _write_vectors(vectors: DataFrame, path: str) -> None:
    (vectors.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_version").parquet(path))


def publish_version(spark: SparkSession, store: str, row: tuple, users: DataFrame, movies: DataFrame,
                    train: DataFrame, catalog: DataFrame, k: int = 5) -> None:
    """Publishes a version: its vectors, its known users and popular list, then its registry row.

    ``row`` has the values of ``REGISTRY_SCHEMA``; ``users`` is (user_id, features), ``movies``
    (movie_id, features), ``train`` the ratings the model learned from and ``catalog`` the movies."""
    parts = {"user_factors": users.select("user_id", "features"),
             "movie_factors": movies.select("movie_id", "features"),
             "known_users": train.select("user_id").distinct(),
             "popular_lists": popularity.popular_titles(train, catalog, k)}
    for name, part in parts.items():
        _write_vectors(part.withColumn("model_version", F.lit(row[0]).cast("int")), tables.table_path(store, name))
    # Appended, so that the rows serving reads are never gone.
    (spark.createDataFrame([row], REGISTRY_SCHEMA).coalesce(1).write.mode("append")
     .parquet(tables.table_path(store, "model_versions")))


def publish_fitted(spark: SparkSession, fitted: als.FittedModel, store: str, version: int, trained_until, rank: int,
                   reg_param: float, max_iter: int, train: DataFrame, catalog: DataFrame) -> None:
    """Publishes a model fitted on ``train`` as ``version``, in force from now on."""
    vectors = fitted.factors()
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)  # zone-aware times hold on any driver
    publish_version(spark, store, (version, now, trained_until, rank, reg_param, max_iter),
                    vectors.where("side = 'user'").withColumnRenamed("id", "user_id"),
                    vectors.where("side = 'movie'").withColumnRenamed("id", "movie_id"), train, catalog)


def _time_of(cutoff: int | None) -> dt.datetime | None:
    """Epoch seconds as a zone-aware time; None outside the years 1970 to 9999."""
    if cutoff is None or not 0 <= cutoff < 253402300800:
        return None
    return dt.datetime.fromtimestamp(cutoff, dt.timezone.utc)


def publish_model_version(spark: SparkSession, base: str, store: str, rank: int | None = None,
                          reg_param: float | None = None, max_iter: int | None = None,
                          seed: int = 42) -> DataFrame:
    """Train on the training slice of ``base`` and publish the result as the next version
    of the serving store; returns (model_version, side, n_vectors).

    Unset parameters come from the latest published version. A rerun with the same
    training cutoff and parameters finds that version complete and leaves it as it is, so
    serving never reads vectors that are being replaced."""
    registry = tables.model_versions(spark, store)
    reg_rows = registry.collect()
    latest = max(reg_rows, key=lambda r: (r["published_at"], r["model_version"]), default=None)
    rank = int(rank if rank is not None else (latest["rank"] if latest else 1))
    reg_param = float(reg_param if reg_param is not None else (latest["reg_param"] if latest else 0.1))
    max_iter = int(max_iter if max_iter is not None else (latest["max_iter"] if latest else 10))
    split = time_split(spark, base)
    train = split.train
    cutoff = train.agg(F.max("ts").alias("t")).first()["t"]
    trained_until = _time_of(cutoff)
    until = F.lit(trained_until).cast("timestamp")
    same = registry.where(F.col("trained_until").eqNullSafe(until) & (F.col("rank") == rank)
                          & (F.col("reg_param") == reg_param) & (F.col("max_iter") == max_iter)).first()
    if same:
        version = same["model_version"]
    else:
        version = max([r["model_version"] for r in reg_rows], default=0) + 1
        fitted = als.fit_als(train, max_iter, reg_param, rank, seed)
        publish_fitted(spark, fitted, store, version, trained_until, rank, reg_param, max_iter,
                       train, tables.movies(spark, base))
    published_users = factors.of_version(tables.user_factors(spark, store), version)
    published_movies = factors.of_version(tables.movie_factors(spark, store), version)
    return spark.createDataFrame(
        [(version, "user", published_users.count()), (version, "movie", published_movies.count())],
        "model_version int, side string, n_vectors bigint")


def nightly_model_refresh(spark: SparkSession, raw_paths: dict[str, str], work: str, store: str,
                          reg_params: list[float] | None = None,
                          max_iters: list[int] | None = None, k: int = 5,
                          jdbc_url: str | None = None, jdbc_table: str = "recommendations",
                          jdbc_properties: dict | None = None) -> DataFrame:
    """Raw files to served lists in one run; returns (step, n_rows, detail) per step.

    Ingests the raw files into typed tables under ``work/tables``, splits the
    ratings by time, publishes the popular list, runs the tuning grid, publishes
    the best grid model as the next version of ``store`` and writes that
    version's batch recommendations (and, with ``jdbc_url``, exports them)."""
    work = work.rstrip("/")
    base = f"{work}/tables"
    steps = []
    counts = ingest_jobs.ingest_raw_files(spark, raw_paths, base)
    for r in counts.collect():
        steps.append((f"ingest {r['file']}", r["n_loaded"], f"{r['n_rejected']} rejected"))
    split = time_split(spark, base)
    ratings_jobs.split_ratings_by_time(spark, base, train_path=f"{work}/train",
                                       test_path=f"{work}/test", split=split)
    written = replace(split, train=spark.read.parquet(f"{work}/train"), test=spark.read.parquet(f"{work}/test"))
    steps.append(("split", split.point.n_rows,
                  f"{split.point.n_first} train, {split.point.n_rows - split.point.n_first} test"))
    popular = ratings_jobs.publish_popular_titles(spark, base, k, out_path=f"{work}/popular", split=written)
    steps.append(("popular list", popular.count(), ""))
    run_folder = f"{work}/models/run-{uuid.uuid4().hex}"
    trials = training_jobs.tune_als_grid(spark, base, reg_params, max_iters,
                                         trials_path=f"{work}/trials", run_folder=run_folder,
                                         split=written)
    best = training_jobs.best_trial(trials).first()
    steps.append(("grid", trials.count(), "no scorable trial" if best is None else
                  f"best trial {best['trial']} rmse {best['rmse']:.6f}"))
    if best is not None:
        fitted = als.load_model(spark, f"{run_folder}/v{best['trial']:04d}")
        reg_rows = tables.model_versions(spark, store).collect()
        version = max([r["model_version"] for r in reg_rows], default=0) + 1
        cutoff = split.train.agg(F.max("ts").alias("t")).first()["t"]
        publish_fitted(spark, fitted, store, version, _time_of(cutoff), 1, float(best["reg_param"]),
                       int(best["max_iter"]), written.train, tables.movies(spark, base))
        steps.append(("publish", version, "model version"))
        recs = model_jobs.recommend_all_users(spark, store, version, k, out_path=f"{work}/recommendations")
        n = spark.read.parquet(f"{work}/recommendations").where(
            F.col("model_version") == version).count()
        steps.append(("batch recommendations", n, f"version {version}"))
        if jdbc_url:
            tables.write_jdbc(recs.select("user_id", "movie_id", F.col("score").alias("rating")),
                       jdbc_url, jdbc_table, jdbc_properties, "append")
            steps.append(("export", n, jdbc_table))
    return spark.createDataFrame(steps, "step string, n_rows bigint, detail string")
