"""Alternating-least-squares models: fitting, saving, loading and scoring.

Fitting uses Spark ML's ``ALS`` (explicit feedback, weighted-lambda
regularization: each user's and movie's penalty scales with its rating count).
Spark's ALS needs 32-bit ids; when ids fall outside that range they are mapped
to dense indexes first and mapped back on the way out, so callers only ever
see their own 64-bit ids.

A fitted model is exposed as a factor table ``(side, id, features)``; scoring
joins pairs with that table, which is how published models are served too.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .als_rounds import Rounds
from .factors import predict_pairs
from .indexing import INT32_MAX, extend_index

INT32_MIN = -(2**31)


@dataclass
class FittedModel:
    """An ALS model, the id maps used to fit it (None when ids were used as is) and its block count."""

    model: ALSModel
    user_map: DataFrame | None
    movie_map: DataFrame | None
    blocks: int | None = None

    def factors(self) -> DataFrame:
        """(side, id, features) with the original ids: 'user' rows then 'movie' rows."""
        users = self.model.userFactors
        movies = self.model.itemFactors
        if self.user_map is not None:
            users = users.join(self.user_map.withColumnRenamed("idx", "id"), "id").select(
                F.col("user_id").alias("id"), "features")
        if self.movie_map is not None:
            movies = movies.join(self.movie_map.withColumnRenamed("idx", "id"), "id").select(
                F.col("movie_id").alias("id"), "features")
        return (users.select(F.lit("user").alias("side"), F.col("id").cast("bigint"), "features")
                .unionByName(movies.select(F.lit("movie").alias("side"),
                                           F.col("id").cast("bigint"), "features")))


def _outside_int32(row, col: str) -> bool:
    lo, hi = row[f"{col}_lo"], row[f"{col}_hi"]
    return lo is not None and (lo < INT32_MIN or hi > INT32_MAX)


def to_model_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """(user, item, rating) with 32-bit ids, plus the user and movie maps when needed.

    One aggregation pass finds both id ranges; a side is mapped only when its ids
    leave the 32-bit range."""
    user_map = movie_map = None
    out = ratings.select("user_id", "movie_id", "rating")
    ranges = out.agg(*[f(c).alias(f"{c}_{n}") for c in ("user_id", "movie_id")
                       for f, n in ((F.min, "lo"), (F.max, "hi"))]).first()
    if _outside_int32(ranges, "user_id"):
        user_map = extend_index(out.select("user_id"))
        out = out.join(user_map, "user_id").withColumn("user_id", F.col("idx")).drop("idx")
    if _outside_int32(ranges, "movie_id"):
        movie_map = extend_index(out.select(F.col("movie_id").alias("movie_id")), id_col="movie_id")
        out = out.join(movie_map, "movie_id").withColumn("movie_id", F.col("idx")).drop("idx")
    return (out.select(F.col("user_id").cast("int").alias("user"),
                       F.col("movie_id").cast("int").alias("item"), "rating"),
            user_map, movie_map)


# User and movie blocks of a fit. The random start depends on them, so they are a
# parameter like the seed and follow neither the data nor the cluster. Set more for
# larger training tables: about one block per million ratings.
BLOCKS = 10


def als_estimator(max_iter: int, reg_param: float, rank: int = 1, seed: int = 42,
                  blocks: int = BLOCKS, checkpoint_interval: int = 10) -> ALS:
    """Explicit-feedback ALS over columns (user, item, rating)."""
    return ALS(rank=rank, numUserBlocks=blocks, numItemBlocks=blocks, maxIter=max_iter, regParam=reg_param, seed=seed,
              implicitPrefs=False, nonnegative=False, userCol="user", itemCol="item",
              ratingCol="rating", coldStartStrategy="nan",
              checkpointInterval=checkpoint_interval)


def fit_als(train: DataFrame, max_iter: int, reg_param: float, rank: int = 1, seed: int = 42,
            blocks: int = BLOCKS) -> FittedModel:
    """Fit ALS on (user_id, movie_id, rating) rows, repeats counted each time."""
    data, user_map, movie_map = to_model_ids(train)
    model = als_estimator(max_iter, reg_param, rank, seed, blocks).fit(data)
    return FittedModel(model, user_map, movie_map, blocks)


def _model_of(start: ALSModel, rank: int, users: DataFrame, movies: DataFrame) -> ALSModel:
    """A model like ``start`` with other vectors."""
    java = start.userFactors.sparkSession._jvm.org.apache.spark.ml.recommendation.ALSModel(
        start.uid, rank, users._jdf, movies._jdf)
    java.setParent(start._java_obj.parent())
    return ALSModel(java).setUserCol("user").setItemCol("item").setColdStartStrategy("nan")


@dataclass
class FittedGrid:
    """Models fitted together, one for each (regularization, iterations) of ``grid``.

    ``joint`` has the vectors of all models end to end, kept by ``rounds`` until ``release``."""

    grid: list[tuple[float, int]]
    rank: int
    joint: FittedModel
    rounds: Rounds

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` for each model, with its place in the grid as ``trial`` (from 0) and its prediction.

        ``pairs`` has user_id, movie_id and other columns of numbers, none of them NULL."""
        keys, rows = [], pairs
        for name, ids in (("user_id", self.joint.user_map), ("movie_id", self.joint.movie_map)):
            keys.append(name if ids is None else f"_{name}")
            if ids is not None:
                index = F.coalesce(F.col("idx").cast("bigint"), F.lit(INT32_MAX + 1))  # no vector has that
                rows = rows.join(ids, name, "left").withColumn(keys[-1], index).drop("idx")
        scored = self.rounds.predict(rows.select(*keys, *[c for c in rows.columns if c not in keys]))
        return scored.select(*pairs.columns, F.posexplode("prediction").alias("trial", "prediction"))

    def model(self, trial: int) -> FittedModel:
        def own(vectors: DataFrame) -> DataFrame:
            return vectors.select("id", F.slice("features", trial * self.rank + 1, self.rank).alias("features"))

        joint = self.joint.model
        return replace(self.joint, model=_model_of(joint, self.rank, own(joint.userFactors), own(joint.itemFactors)))

    def release(self) -> None:
        self.rounds.release()


def fit_grid(train: DataFrame, reg_params: list[float], max_iters: list[int], rank: int = 1, seed: int = 42,
             blocks: int = BLOCKS) -> FittedGrid:
    """The models that ``fit_als`` fits for every regularization and number of iterations, in one
    run over (user_id, movie_id, rating) rows: see ``als_rounds``."""
    data, user_map, movie_map = to_model_ids(train)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    # The random start follows from the users alone, so one row for each will do.
    users = data.groupBy("user").agg(F.min("item").alias("item"), F.lit(1.0).alias("rating"))
    start = als_estimator(0, reg_params[0], rank, seed, blocks).fit(users)
    rounds = Rounds(data, reg_params, rank)
    users, movies = rounds.run(start.userFactors, max_iters)
    joint = FittedModel(_model_of(start, rank, users, movies), user_map, movie_map, blocks)
    return FittedGrid([(lam, n) for n in max_iters for lam in reg_params], rank, joint, rounds)


def fit_pipeline(train: DataFrame, max_iter: int, reg_param: float, rank: int = 1,
                 seed: int = 42, blocks: int = BLOCKS) -> tuple[PipelineModel, FittedModel]:
    """A one-stage ML pipeline (ALS over columns user, item, rating) fitted on ``train``.

    Its many rounds go over ratings that are dealt out once, see ``als_rounds``."""
    fitted = fit_grid(train, [reg_param], [max_iter], rank, seed, blocks)
    try:
        for vectors in (fitted.joint.model.userFactors, fitted.joint.model.itemFactors):
            vectors.persist(StorageLevel.MEMORY_AND_DISK).count()  # like those of any fitted model
    finally:
        fitted.rounds.release()
    return PipelineModel([fitted.joint.model]), fitted.joint


def save_pipeline(pipeline: PipelineModel, fitted: FittedModel, root: str) -> str:
    """Save a fitted pipeline (and any id maps) as the next ``v<number>`` folder under
    ``root``; ``PipelineModel.load(path + '/pipeline')`` reads it back."""
    spark = fitted.model.userFactors.sparkSession
    existing = list_versions(spark, root)
    path = f"{root.rstrip('/')}/v{(existing[-1] + 1) if existing else 1:04d}"
    pipeline.write().save(f"{path}/pipeline")
    for name, table in (("user_map", fitted.user_map), ("movie_map", fitted.movie_map)):
        if table is not None:
            table.write.parquet(f"{path}/{name}")
    return path


def predict(factors: DataFrame, pairs: DataFrame, rank: int | None = None, models: int = 1) -> DataFrame:
    """``pairs`` plus prediction (double): NULL when the user or movie has no vector.

    ``rank`` and ``models`` are for vectors of several models end to end, see ``predict_pairs``."""
    side = {name: factors.where(F.col("side") == name).select(F.col("id").alias(f"{name}_id"), "features")
            for name in ("user", "movie")}
    return predict_pairs(pairs, side["user"], side["movie"], rank, models).select(*pairs.columns, "prediction")


# ------------------------------------------------------------------- model folders


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers of the ``v<number>`` folders under ``root``."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def save_model(fitted: FittedModel, root: str, version: int | None = None) -> str:
    """Save into ``root/v<version>`` (default: the next free version); never overwrites
    another version. Returns the folder."""
    spark = fitted.model.userFactors.sparkSession
    if version is None:
        existing = list_versions(spark, root)
        version = (existing[-1] + 1) if existing else 1
    path = f"{root.rstrip('/')}/v{version:04d}"
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(f"model version folder exists: {path}")
    fitted.model.write().save(f"{path}/als")
    spark.createDataFrame([(fitted.blocks,)], "blocks int").write.json(f"{path}/settings")
    if fitted.user_map is not None:
        fitted.user_map.write.parquet(f"{path}/user_map")
    if fitted.movie_map is not None:
        fitted.movie_map.write.parquet(f"{path}/movie_map")
    return path


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load a model saved by ``save_model``."""
    model = ALSModel.load(f"{path}/als")
    maps = []
    for name in ("user_map", "movie_map"):
        fs, jpath = _fs(spark, f"{path}/{name}")
        maps.append(spark.read.parquet(f"{path}/{name}") if fs.exists(jpath) else None)
    settings = spark.read.schema("blocks int").json(f"{path}/settings").first()
    return FittedModel(model, maps[0], maps[1], settings["blocks"])
