"""Batch jobs over the ratings table: counting, splitting, popularity and users.

Each job takes a SparkSession and the base path of the tables and returns a
DataFrame; jobs that also publish tables take their output paths as optional
arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import usable_rating
from ..operators import metrics, popularity, users
from ..operators.split import ORDER, Split, legacy_split, newest_share
from ..sources import tables
from .slices import TRAIN_FRACTION, time_split


def count_ratings(spark: SparkSession, base: str) -> DataFrame:
    """(n_rows, n_usable): all rating rows and those usable for ordering and training."""
    return tables.ratings(spark, base).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(usable_rating(), 1)).alias("n_usable"),
    )


def split_ratings_by_time(spark: SparkSession, base: str, fraction: float = TRAIN_FRACTION,
                          train_path: str | None = None,
                          test_path: str | None = None, split: Split | None = None) -> DataFrame:
    """Every usable rating with slice 'train' (earliest floor(N*fraction) rows) or 'test'.

    Also writes the training and test tables (user_id, movie_id, rating), replacing what
    the given paths held; without paths they go to fresh folders. ``split``, if given, is
    used as it is."""
    split = split or time_split(spark, base, fraction)
    for rows, path, name in ((split.train, train_path, "train"), (split.test, test_path, "test")):
        tables.write_parquet(rows.select("user_id", "movie_id", "rating"),
                             path or tables.fresh_path(spark, name))
    return split.labelled.select("user_id", "movie_id", "rating", "ts", "slice")


def split_legacy(spark: SparkSession, base: str, fraction: float = 0.0001) -> DataFrame:
    """Legacy split: the earliest 0.01% as training, and the very same rows again as test."""
    return legacy_split(tables.usable_ratings(spark, base), fraction)


def holdout_newest(spark: SparkSession, base: str, fraction: float = 0.4) -> DataFrame:
    """The newest floor(N*fraction) usable ratings, a holdout counted from the end."""
    return newest_share(tables.usable_ratings(spark, base), fraction)


def _ordered_head(df: DataFrame, n: int, descending: bool) -> DataFrame:
    keys = [F.desc(c) if descending else F.asc(c) for c in ORDER]
    head = df.orderBy(*keys).limit(n)
    # n rows at most; numbering them needs no shuffle of the big table.
    position = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return head.select(position.alias("position"), "user_id", "movie_id", "rating", "ts")


def oldest_ratings(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The n oldest usable ratings in time order, with position 1..n."""
    return _ordered_head(tables.usable_ratings(spark, base), n, descending=False)


def newest_ratings(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The n newest usable ratings, newest first, with position 1..n."""
    return _ordered_head(tables.usable_ratings(spark, base), n, descending=True)


def movie_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Training ratings per movie, catalog or not."""
    return popularity.movie_popularity(time_split(spark, base).train)


def top_movies(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k movies with the most usable ratings over the whole table."""
    return popularity.top_movies(
        popularity.movie_popularity(tables.usable_ratings(spark, base)), k)


def publish_popular_titles(spark: SparkSession, base: str, k: int = 5,
                           out_path: str | None = None, split: Split | None = None) -> DataFrame:
    """The cold-start list: the k most-rated training movies that the catalog holds.

    Writes the list to ``out_path`` (a fresh folder by default) and returns it from there."""
    path = out_path or tables.fresh_path(spark, "popular")
    tables.write_parquet(popularity.popular_titles((split or time_split(spark, base)).train,
                                                   tables.movies(spark, base), k), path)
    return spark.read.parquet(path)


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    return users.user_activity(time_split(spark, base).train)


def first_users(spark: SparkSession, base: str, n: int = 200) -> DataFrame:
    return users.first_users(time_split(spark, base).train, n)


def nth_user(spark: SparkSession, base: str, n: int = 1630) -> DataFrame:
    return users.nth_user(time_split(spark, base).train, n)


def holdout_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How much of the test slice a model trained on the training slice can score."""
    split = time_split(spark, base)
    train_users = split.train.select("user_id").distinct().withColumn("_u", F.lit(True))
    train_movies = split.train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    flagged = (split.test.join(train_users, "user_id", "left")
               .join(train_movies, "movie_id", "left"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("_u").isNull(), 1)).alias("n_user_unseen"),
        F.count(F.when(F.col("_m").isNull(), 1)).alias("n_movie_unseen"),
        F.count(F.when(F.col("_u") & F.col("_m"), 1)).alias("n_scorable"),
        F.count_distinct(F.when(F.col("_u").isNull(), F.col("user_id"))).alias("n_new_users"),
    )
    return counts


def baseline_mean_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of predicting the training mean for every test row."""
    split = time_split(spark, base)
    return metrics.baseline_mean_error(split.train, split.test)
