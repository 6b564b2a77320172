"""Approximate answers that avoid a shuffle of raw rows or a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a distinct-count sketch: 2**14 registers, a standard error of 0.8 % at most.
SKETCH_BITS = 14

# Rank accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def audience(ratings: DataFrame, *keys: str) -> DataFrame:
    """Per key: n_ratings, and ``raters``, a sketch of its distinct users.

    Each task folds its rows into one sketch per key, which stays small for keys with few users,
    so only sketches are shuffled. Sketches of any sets of ratings can be merged later."""
    return ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ratings"),
                                      F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("raters"))


def merge_audiences(parts: DataFrame, *keys: str) -> DataFrame:
    """Per key: n_ratings and n_users_est over all ``parts``; a user in several parts counts once."""
    return parts.groupBy(*keys).agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).cast("bigint").alias("n_users_est"))


def heavy_movies(counts: DataFrame, share: float = 0.0075) -> DataFrame:
    """(movie_id, n_est): movies with at least ``share`` of all ratings, from (movie_id, n_ratings)
    of any number of batches.

    The per-movie totals, bounded by the catalog, give the total without another scan."""
    totals = counts.groupBy("movie_id").agg(F.sum("n_ratings").alias("n_est"))
    return (totals.withColumn("_n", F.sum("n_est").over(Window.partitionBy()))
            .where(F.col("n_est") >= F.lit(share) * F.col("_n")).select("movie_id", "n_est"))


def split_cutoff(ratings: DataFrame, fraction: float = 0.6,
                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(cutoff_ts, n_train, n_test): a ts cutoff near the ``fraction`` quantile, with
    exact counts of rows before it and from it on. Two scans, no sort."""
    q = ratings.agg(F.percentile_approx("ts", fraction, accuracy).alias("c")).first()["c"]
    if q is None:
        return ratings.sparkSession.createDataFrame(
            [], "cutoff_ts bigint, n_train bigint, n_test bigint")
    return ratings.agg(
        F.lit(q).cast("bigint").alias("cutoff_ts"),
        F.count(F.when(F.col("ts") < F.lit(q), 1)).alias("n_train"),
        F.count(F.when(F.col("ts") >= F.lit(q), 1)).alias("n_test"),
    )
