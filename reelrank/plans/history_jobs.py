"""Jobs over the rating history: monthly audiences, and features as they stood at each rating."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import genre_list, month_number
from ..operators import approx, history, quality
from ..operators.factors import MAX_BROADCAST_MOVIES, checked_broadcast
from ..sources import tables

AUDIENCE_SCHEMA = "genre string, n_ratings bigint, raters binary, month int"


def _valid_ratings(spark: SparkSession, base: str, since: int | None = None, until: int | None = None) -> DataFrame:
    labelled = quality.rating_status(tables.ratings(spark, base, since, until), tables.movies(spark, base))
    return labelled.where("status = 'ok'").drop("status")


def add_genre_audience(spark: SparkSession, base: str, table_path: str, month: dt.date | None = None) -> None:
    """Store, per genre and month, the number of ratings and a sketch of their users.

    With ``month``, any date in it, only that month's ratings are read and only its part of the
    table at ``table_path`` is replaced; without it, the whole table is. Ratings of movies without
    a genre are kept under NULL."""
    since = until = None
    if month:
        since = calendar.timegm((month.year, month.month, 1, 0, 0, 0))
        until = since + calendar.monthrange(month.year, month.month)[1] * 86400 - 1
    genres = tables.movies(spark, base).select("movie_id", F.explode_outer(genre_list("genres")).alias("genre"))
    rated = (_valid_ratings(spark, base, since, until).withColumn("month", month_number("ts"))
             .join(checked_broadcast(genres, MAX_BROADCAST_MOVIES), "movie_id"))
    (approx.audience(rated, "genre", "month").repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if month else "static").partitionBy("month").parquet(table_path))


def yearly_audience_by_genre(spark: SparkSession, base: str, table_path: str | None = None,
                             month: dt.date | None = None, months: int = 12) -> DataFrame:
    """(genre, month, n_ratings, n_users_est): each genre's ratings in the ``months`` up to and
    including the month, and about how many different users gave them.

    Adds ``month``, or every month, to the table of sketches at ``table_path`` (a fresh folder by
    default; see ``add_genre_audience``). The result comes from the sketches of all months in it."""
    path = table_path or tables.fresh_path(spark, "genre-audience")
    add_genre_audience(spark, base, path, month)
    number = F.floor(F.col("month") / 100) * 12 + F.col("month") % 100 - 1
    parts = spark.read.schema(AUDIENCE_SCHEMA).parquet(path).withColumn("number", number)
    last = parts.agg(F.max("number")).first()[0]
    reached = F.explode(F.sequence("number", F.least(F.col("number") + months - 1, F.lit(last).cast("bigint"))))
    windows = parts.where("genre is not null").select("genre", "n_ratings", "raters", reached.alias("number"))
    first_day = F.make_date(F.floor(F.col("number") / 12).cast("int"), (F.col("number") % 12 + 1).cast("int"), F.lit(1))
    return approx.merge_audiences(windows, "genre", "number").select("genre", first_day.alias("month"), "n_ratings", "n_users_est")


def build_ranking_features(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Every valid rating with the history of its user, movie and genres just before it, so that a
    ranking model trains on what was known then. Equal rows count once.

    Writes the features to ``out_path`` (a fresh folder by default) and returns them from there."""
    rated = tables.fresh_path(spark, "distinct-ratings")  # read once for each kind of history
    tables.write_parquet(_valid_ratings(spark, base).distinct(), rated)
    path = out_path or tables.fresh_path(spark, "ranking-features")
    tables.write_parquet(history.ranking_features(spark.read.parquet(rated), tables.movies(spark, base)), path)
    return spark.read.parquet(path)
