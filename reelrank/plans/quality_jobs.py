"""Data-quality, message and approximate jobs over the ratings tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import usable_rating
from ..functions.messages import encode_value, parse_value
from ..operators import approx, indexing, quality
from ..operators.split import ORDER, Split
from ..sources import tables
from .slices import time_split


LATEST_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, n_rows bigint"


def validate_ratings(spark: SparkSession, base: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Every rating with its status, read back from the two tables it writes: 'ok' rows in
    a clean table and the rest, with their status, in a quarantine table. Without paths
    the tables go to fresh folders."""
    labelled = quality.rating_status(tables.ratings(spark, base), tables.movies(spark, base))
    clean_path = clean_path or tables.fresh_path(spark, "clean-ratings")
    quarantine_path = quarantine_path or tables.fresh_path(spark, "quarantine")
    tables.write_parquet(labelled.where(F.col("status") == "ok").drop("status"), clean_path)
    tables.write_parquet(labelled.where(F.col("status") != "ok"), quarantine_path)
    return (spark.read.parquet(clean_path).withColumn("status", F.lit("ok"))
            .unionByName(spark.read.parquet(quarantine_path)))


def latest_rating_per_pair(spark: SparkSession, base: str, table_path: str | None = None,
                           batch_id: str = "all") -> DataFrame:
    """One current rating per (user, movie) over all usable ratings, with n_rows.

    The ratings are merged as batch ``batch_id`` into the deduplicated table at
    ``table_path`` (a fresh folder by default), which is returned."""
    path = table_path or tables.fresh_path(spark, "latest-ratings")
    merge_latest_ratings(tables.ratings(spark, base), path, batch_id)
    return read_latest_ratings(spark, path)


def merge_latest_ratings(batch: DataFrame, table_path: str, batch_id: str) -> None:
    """Upsert a batch of ratings into the deduplicated ratings table at ``table_path``.

    The table is a folder of merged parts, one per batch (``batch=<id>``). Writing a
    batch replaces only its own part, so a rerun of the same batch changes nothing,
    and batches may arrive in any order: reading folds all parts with the same rule."""
    part = quality.latest_per_pair(batch.where(usable_rating())).withColumn(
        "batch", F.lit(str(batch_id)))
    (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(table_path))


def read_latest_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated ratings table: every merged part folded into one row per pair."""
    parts = spark.read.schema(LATEST_SCHEMA).parquet(table_path)
    return quality.latest_per_pair(parts, counts="n_rows")


def orphan_movie_references(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_movie_references(
        tables.ratings(spark, base), tables.read_table(spark, base, "tags"),
        tables.movies(spark, base))


def encode_rating_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every rating encoded as a message (msg_key = user id), or rejected when a field is NULL."""
    r = tables.ratings(spark, base)
    value = encode_value(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    return r.select(
        "user_id", "movie_id", "rating",
        F.when(value.isNotNull(), "ok").otherwise("rejected").alias("status"),
        F.when(value.isNotNull(), F.col("user_id").cast("string")).alias("msg_key"),
        value.alias("msg_value"),
    )


def replay_holdout_messages(spark: SparkSession, base: str, out_path: str | None = None,
                            topic: str = "test", kafka_servers: str | None = None,
                            split: Split | None = None) -> DataFrame:
    """The test slice as messages in time order: (position, msg_key, msg_value).

    The messages are written in position order to ``out_path`` (a fresh folder by default)
    as records of one shard of the request log, which ``message_log.read_log_folder``
    streams; with ``kafka_servers`` they are also published to ``topic``. ``split``, if given,
    is used as it is."""
    test = (split or time_split(spark, base)).test
    msgs = test.select(
        *ORDER,
        F.col("user_id").cast("string").alias("msg_key"),
        encode_value(F.col("user_id"), F.col("movie_id"), F.col("rating")).alias("msg_value"),
    )
    numbered = indexing.with_positions(msgs, ORDER).select("position", "msg_key", "msg_value")
    # Numbering leaves the rows in position order, within and across partitions.
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    tables.write_parquet(numbered.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("shard"), F.col("position").alias("seq"),
        "msg_key", "msg_value", now.alias("created_at"), now.alias("logged_at")),
        out_path or tables.fresh_path(spark, "replay"))
    if kafka_servers:
        (numbered.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    return numbered


def parse_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the message log decoded, with status 'ok' or 'malformed'."""
    log = tables.read_table(spark, base, "rating_messages")
    parsed = parse_value(F.col("msg_value"))
    return log.select(
        "topic", "shard", "seq",
        F.when(parsed.isNotNull(), "ok").otherwise("malformed").alias("status"),
        parsed["user_id"].alias("user_id"), parsed["movie_id"].alias("movie_id"),
        parsed["rating"].alias("rating"),
    )


def add_movie_audience(batch: DataFrame, table_path: str, batch_id: str) -> None:
    """Add a batch of ratings to the table at ``table_path``: per movie, their number and a sketch
    of their users. Only the batch is read, and a rerun replaces its own part."""
    part = approx.audience(batch.where(usable_rating()), "movie_id").withColumn("batch", F.lit(str(batch_id)))
    part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_path)


def _movie_audience(spark: SparkSession, base: str, table_path: str | None, batch_id: str) -> DataFrame:
    path = table_path or tables.fresh_path(spark, "movie-audience")
    add_movie_audience(tables.ratings(spark, base), path, batch_id)
    return spark.read.schema("movie_id bigint, n_ratings bigint, raters binary").parquet(path)


def approx_distinct_raters(spark: SparkSession, base: str, table_path: str | None = None,
                           batch_id: str = "all") -> DataFrame:
    """(movie_id, n_users_est): about how many users rated each movie, over the ratings of ``base``
    and all other batches in the table at ``table_path`` (a fresh one by default)."""
    return approx.merge_audiences(_movie_audience(spark, base, table_path, batch_id), "movie_id").drop("n_ratings")


def approx_top_movies(spark: SparkSession, base: str) -> DataFrame:
    """The movies that hold a large share of all ratings, in one scan."""
    counts = tables.usable_ratings(spark, base).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return approx.heavy_movies(counts)


def approx_split_cutoff(spark: SparkSession, base: str, fraction: float = 0.6) -> DataFrame:
    return approx.split_cutoff(tables.usable_ratings(spark, base), fraction)


def user_id_index(spark: SparkSession, base: str, existing_path: str | None = None,
                  out_path: str | None = None) -> DataFrame:
    """Dense 32-bit indexes for every user of ratings and user_factors.

    With ``existing_path``, users already indexed there keep their index and new
    users take the next free values. The mapping is stored at ``out_path`` (a fresh
    folder by default). When both paths are the same table, it is extended in place: only the new users'
    rows are appended."""
    ids = tables.ratings(spark, base).select("user_id").unionByName(
        tables.user_factors(spark, base).select("user_id"))
    existing = spark.read.parquet(existing_path) if existing_path else None
    if out_path and existing is not None and out_path == existing_path:
        indexing.new_index_rows(ids, existing).write.mode("append").parquet(out_path)
        index = spark.read.parquet(out_path)
        indexing.check_fits_int32(index)
        return index
    path = out_path or tables.fresh_path(spark, "user-index")
    tables.write_parquet(indexing.extend_index(ids, existing), path)
    return spark.read.parquet(path)
