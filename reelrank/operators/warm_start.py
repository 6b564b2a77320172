"""Alternating least squares as plain Spark joins and aggregations.

Each half-iteration fixes one side's vectors and solves every vector of the
other side in closed form. For a user u with ratings r on movies m:

    (sum m m^T + lam * n_u * I) u = sum r m

The sums are ordinary grouped aggregations of the upper-triangle products and
of r*m (one column each), so they combine map-side: a movie holding a large
share of all ratings is folded inside every task before the shuffle. The small
r x r systems are then solved in batches with numpy inside a pandas UDF.

This is used to refresh a published model from its movie vectors without
refitting from random starts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .factors import MAX_BROADCAST_MOVIES, checked_broadcast


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solve(gram: pd.Series, rhs: pd.Series, n: pd.Series, lam: pd.Series) -> pd.Series:
    """Solve (G + lam * n * I) x = b for every row; G given as its upper triangle. Of several
    solutions the shortest is taken."""
    b = np.stack(rhs.to_numpy()).astype(np.float64)
    rank = b.shape[1]
    upper = np.stack(gram.to_numpy()).astype(np.float64)
    iu = np.triu_indices(rank)
    a = np.zeros((len(b), rank, rank))
    a[:, iu[0], iu[1]] = upper
    a[:, iu[1], iu[0]] = upper
    a += (lam.to_numpy() * n.to_numpy())[:, None, None] * np.eye(rank)[None, :, :]
    x = (np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ b[:, :, None])[:, :, 0]
    return pd.Series(list(x))


def _normal_equations(vec: Column, rating: Column, rank: int) -> list[Column]:
    cols = []
    for i in range(rank):
        for j in range(i, rank):
            cols.append(F.sum(vec[i] * vec[j]).alias(f"_g{i}_{j}"))
    cols += [F.sum(rating * vec[i]).alias(f"_b{i}") for i in range(rank)]
    cols.append(F.count(F.lit(1)).alias("_n"))
    return cols


def solve_side(rows: DataFrame, fixed: DataFrame, fixed_key: str, solve_key: str, lam: float,
               rank: int, broadcast_fixed: bool = False) -> DataFrame:
    """(id, features, n): least-squares vectors for one side given the other side's, and the
    number of rows behind each."""
    other = fixed.select(F.col("id").alias(fixed_key),
                         F.col("features").cast("array<double>").alias("_v"))
    if broadcast_fixed:
        other = checked_broadcast(other, MAX_BROADCAST_MOVIES)
    joined = rows.join(other, fixed_key)
    sums = joined.groupBy(solve_key).agg(*_normal_equations(F.col("_v"), F.col("rating"), rank))
    gram = F.array(*[F.col(f"_g{i}_{j}") for i in range(rank) for j in range(i, rank)])
    rhs = F.array(*[F.col(f"_b{i}") for i in range(rank)])
    return sums.select(F.col(solve_key).alias("id"),
                       _solve(gram, rhs, F.col("_n"), F.lit(float(lam))).alias("features"),
                       F.col("_n").alias("n"))


def _cut_lineage(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    return df.checkpoint(eager=True) if sc.getCheckpointDir() else df


def warm_start(rows: DataFrame, movie_vectors: DataFrame, iterations: int, lam: float,
               rank: int, checkpoint_interval: int = 5) -> DataFrame:
    """(side, id, features) after ``iterations`` rounds starting from ``movie_vectors``.

    ``rows`` is (user_id, movie_id, rating) restricted to movies with a start vector,
    persisted for the run like ALS's own input;
    ``movie_vectors`` is (id, features). Each round solves all users from the current
    movie vectors, then all movies from the new user vectors. Each side's vectors
    are persisted as soon as they are defined, so every solve runs exactly once;
    every ``checkpoint_interval`` rounds, and at the end, they are checkpointed to the
    shared checkpoint folder (when one is set), which cuts the lineage and lets the
    persisted intermediates go."""
    movies = movie_vectors.select("id", F.col("features").cast("array<double>"))
    users = None
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    held = [rows]
    for i in range(iterations):
        users = solve_side(rows, movies, "movie_id", "user_id", lam, rank,
                           broadcast_fixed=True).persist(StorageLevel.MEMORY_AND_DISK)
        movies = solve_side(rows, users, "user_id", "movie_id", lam, rank).persist(
            StorageLevel.MEMORY_AND_DISK)
        held += [users, movies]
        last = i + 1 == iterations
        if (i + 1) % checkpoint_interval == 0 or last:
            users, movies = _cut_lineage(users), _cut_lineage(movies)
            if users.sparkSession.sparkContext.getCheckpointDir():
                for df in held[1:]:
                    df.unpersist()
                held = held[:1]
    if users is not None and users.sparkSession.sparkContext.getCheckpointDir():
        rows.unpersist()
    if users is None:
        users = rows.select(F.col("user_id").alias("id")).where("false").withColumn(
            "features", F.array().cast("array<double>"))
        movies = movies.join(rows.select(F.col("movie_id").alias("id")).distinct(), "id")
    return (users.select(F.lit("user").alias("side"), F.col("id").cast("bigint"), "features")
            .unionByName(movies.select(F.lit("movie").alias("side"), F.col("id").cast("bigint"),
                                       "features")))
