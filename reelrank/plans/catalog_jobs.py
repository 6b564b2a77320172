"""Jobs that serve a movie's own page: movies like it, movies its fans like too, and its profile."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.columns import is_zero_vector, trim_control
from ..operators import factors, quality
from ..sources import tables

SIMILARITY_DECIMALS = 9
TOP_TAGS = 5

# Movies of one user that are paired in one piece of work.
PAIRED_AT_ONCE = 100


def similar_movies(spark: SparkSession, base: str, version: int | None = None, k: int = 5) -> DataFrame:
    """(movie_id, rank, similar_id, title, similarity): the k movies whose vectors in the published
    model point most nearly the same way, by cosine.

    Ties go to the smaller movie_id. Movies with an all-zero vector point nowhere and are left out."""
    if version is None:
        version = factors.latest_version(tables.model_versions(spark, base))
    vectors = factors.of_version(tables.movie_factors(spark, base), version).where(~is_zero_vector("features"))
    exact = F.transform("features", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(exact, F.lit(0.0), lambda s, x: s + x * x))
    unit = vectors.select("model_version", "movie_id", F.transform(exact, lambda x: x / length).alias("features"))
    # One more than k, since a movie may find itself.
    found = factors.recommend_top_k(unit.withColumnRenamed("movie_id", "user_id"), unit.select("movie_id", "features"),
                                    k + 1, decimals=SIMILARITY_DECIMALS)
    order = Window.partitionBy("user_id").orderBy("rank")
    others = (found.where(F.col("user_id") != F.col("movie_id"))
              .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))
    return factors.attach_titles(others, tables.movies(spark, base)).select(
        F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_id"), "title",
        F.col("score").alias("similarity"))


def shared_fans(liked: DataFrame) -> DataFrame:
    """(movie_id, also_id, n_both): how many users like both, for pairs with movie_id < also_id that
    any user likes, from (user_id, movie_id) without repeats.

    A user's list, at most the catalog, is dealt out in pieces, so that one who likes thousands of
    movies keeps many tasks busy. Each task adds up its pairs before any is shuffled."""
    lists = liked.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movies"))
    piece = F.explode(F.sequence(F.lit(1), F.size("movies"), F.lit(PAIRED_AT_ONCE))).alias("start")
    # The rest of the sorted list from the piece on holds every partner that is not yet paired.
    dealt = (lists.where(F.size("movies") > 1).select("user_id", piece, "movies")
             .select("user_id", "start", F.slice("movies", F.col("start"), F.size("movies")).alias("rest"))
             .repartition("user_id", "start"))
    first = dealt.select(F.explode(F.slice("rest", 1, PAIRED_AT_ONCE)).alias("movie_id"), "rest")
    pairs = first.select("movie_id", F.explode("rest").alias("also_id")).where("movie_id < also_id")
    return pairs.groupBy("movie_id", "also_id").agg(F.count(F.lit(1)).alias("n_both"))


def also_liked(spark: SparkSession, base: str, min_rating: float = 4.0, k: int = 5) -> DataFrame:
    """(movie_id, rank, also_id, title, n_both, excess): for each movie, the k others that its fans like
    most beyond chance.

    A user likes a movie whose current valid rating is ``min_rating`` or more. ``excess`` is the number
    of shared fans less what chance would give; only movies above 0 are listed, ties by movie_id."""
    movies = tables.movies(spark, base)
    valid = quality.rating_status(tables.ratings(spark, base), movies).where("status = 'ok'")
    path = tables.fresh_path(spark, "liked")  # read three times
    tables.write_parquet(quality.latest_per_pair(valid).where(F.col("rating") >= min_rating).select("user_id", "movie_id"), path)
    liked = spark.read.parquet(path)
    everyone = liked.select("user_id").distinct().count()
    fans = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    fans = factors.checked_broadcast(fans, factors.MAX_BROADCAST_MOVIES)
    # Multiplied by the number of users, the excess is whole, so movies compare exactly.
    whole = F.col("n_both").cast("decimal(19,0)") * everyone - F.col("n").cast("decimal(19,0)") * F.col("also_n")
    above = (shared_fans(liked).join(fans, "movie_id")
             .join(fans.select(F.col("movie_id").alias("also_id"), F.col("n").alias("also_n")), "also_id")
             .withColumn("whole", whole).where("whole > 0"))
    both_ways = above.select("movie_id", "also_id", "n_both", "whole").unionByName(
        above.select(F.col("also_id").alias("movie_id"), F.col("movie_id").alias("also_id"), "n_both", "whole"))
    best = Window.partitionBy("movie_id").orderBy(F.desc("whole"), "also_id")
    listed = both_ways.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    titles = movies.select(F.col("movie_id").alias("also_id"), "title")
    return (listed.join(factors.checked_broadcast(titles, factors.MAX_BROADCAST_MOVIES), "also_id")
            .select("movie_id", "rank", "also_id", "title", "n_both",
                    (F.col("whole").cast("double") / everyone).alias("excess")))


@pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark has no function for."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def top_tags(tags: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """(movie_id, top_tags): the k tags that most distinct users gave each movie.

    Case, outer spaces and Unicode form don't tell tags apart; ties go by code point."""
    # Each spelling is normalized once, however many rows use it.
    plain = F.lower(trim_control("tag"))
    spelled = tags.select("movie_id", "user_id", plain.alias("tag")).where("tag <> ''").distinct()
    users = (spelled.withColumn("tag", _composed("tag")).distinct()
             .groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("n")))
    place = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("n"), "tag"))
    listed = F.sort_array(F.collect_list(F.struct("place", "tag")))
    return (users.withColumn("place", place).where(F.col("place") <= k)
            .groupBy("movie_id").agg(F.transform(listed, lambda t: t["tag"]).alias("top_tags")))


def movie_profiles(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """One row per catalog movie: title, year, genres, external ids, rating figures and top tags.

    Ratings count when they are valid, once per user and movie. Writes the profiles to
    ``out_path`` (a fresh folder by default) and returns them from there."""
    movies = tables.movies(spark, base)
    valid = quality.rating_status(tables.ratings(spark, base), movies).where(F.col("status") == "ok")
    rated = (quality.latest_per_pair(valid).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))
    title = trim_control("title")
    year = F.regexp_extract(title, r"\(([0-9]{4})\)\z", 1)
    links = tables.read_table(spark, base, "links").select("movie_id", "imdb_id", "tmdb_id")
    profiles = (movies.join(links, "movie_id", "left").join(rated, "movie_id", "left")
                .join(top_tags(tables.read_table(spark, base, "tags")), "movie_id", "left")
                .select("movie_id", title.alias("title"), F.when(year != "", year.cast("int")).alias("year"), "genres",
                        "imdb_id", "tmdb_id", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                        "mean_rating", F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags")))
    path = out_path or tables.fresh_path(spark, "movie-profiles")
    tables.write_parquet(profiles, path)
    return spark.read.parquet(path)
