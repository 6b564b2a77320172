"""Per-user views of the training slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def user_activity(ratings: DataFrame) -> DataFrame:
    """(user_id, n_ratings, first_ts, last_ts) per distinct user."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def first_users(ratings: DataFrame, n: int = 200) -> DataFrame:
    """(position, user_id): the n smallest distinct user ids, position 1 for the smallest."""
    top = distinct_users(ratings).orderBy("user_id").limit(n)
    # At most n rows, numbered in one small partition.
    position = F.row_number().over(Window.orderBy("user_id")).cast("int")
    return top.select(position.alias("position"), "user_id")


def nth_user(ratings: DataFrame, n: int = 1630) -> DataFrame:
    """(user_id): the n-th smallest distinct user id (1-based), or the largest when
    there are fewer than n; no rows when there are no users."""
    smallest = distinct_users(ratings).orderBy("user_id").limit(n)
    return smallest.agg(F.max("user_id").alias("user_id")).where(F.col("user_id").isNotNull())
