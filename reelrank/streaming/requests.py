"""Rating requests decoded from the message log, and who sent them.

Every function here works on batch and streaming DataFrames alike: the
training-user table is a static side input, joined stream-static.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.messages import parse_value

REQUEST_COLUMNS = ["topic", "shard", "seq", "user_id", "movie_id", "rating"]


def decode(records: DataFrame) -> DataFrame:
    """Every record with ``_req``: the decoded (user_id, movie_id, rating), NULL if malformed.

    Records that are decoded already stay as they are."""
    return records if "_req" in records.columns else records.withColumn("_req", parse_value(F.col("msg_value")))


def decode_to_keep(records: DataFrame) -> DataFrame:
    """What ``valid_requests`` and ``malformed_records`` need of ``records``, decoded, to be persisted
    for both: only malformed records keep their raw key and value."""
    raw = [F.when(F.col("_req").isNull(), F.col(c)).alias(c) for c in ("msg_key", "msg_value")]
    return decode(records).select("topic", "shard", "seq", *raw, "logged_at", "_req")


def valid_requests(records: DataFrame) -> DataFrame:
    """(topic, shard, seq, user_id, movie_id, rating, logged_at) of well-formed records."""
    d = decode(records)
    return d.where(F.col("_req").isNotNull()).select(
        "topic", "shard", "seq", "_req.user_id", "_req.movie_id", "_req.rating", "logged_at")


def malformed_records(records: DataFrame) -> DataFrame:
    """Records that do not decode, with their raw value, for the quarantine."""
    d = decode(records)
    return d.where(F.col("_req").isNull()).select(
        "topic", "shard", "seq", "msg_key", "msg_value", "logged_at",
        F.lit("malformed: expected user|movie|rating").alias("reason"))


def training_users(train: DataFrame) -> DataFrame:
    """(user_id): distinct users with training ratings, the 'known' side input."""
    return train.select("user_id").distinct()


def route(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with ``is_known``: whether the user has training ratings."""
    flagged = requests.join(users.withColumn("_known", F.lit(True)), "user_id", "left")
    return flagged.withColumn("is_known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def known(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests from users with training ratings, once per request."""
    return requests.join(users, "user_id", "left_semi")


def new(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests from users without training ratings: the cold-start traffic."""
    return requests.join(users, "user_id", "left_anti")


POPULAR_TYPES = {"rank": "int", "movie_id": "bigint", "title": "string", "score": "double"}


def popular_entries(popular: list[Row], fields: tuple[str, ...]) -> Column:
    """The popular list, k rows, as a literal array; fields that it lacks are NULL."""
    entry_type = "struct<" + ",".join(f"{f}:{POPULAR_TYPES[f]}" for f in fields) + ">"
    return F.array(*[
        F.struct(*[F.lit(row[f] if f in row else None).cast(POPULAR_TYPES[f]).alias(f) for f in fields])
        for row in popular
    ]).cast(f"array<{entry_type}>")


def with_popular_list(requests: DataFrame, popular: list[Row],
                      fields: tuple[str, ...] = ("rank", "movie_id", "title")) -> DataFrame:
    """One row per (request, entry of the popular list).

    The list travels as a literal array and each request expands into k rows in place: no
    join, no shuffle."""
    return requests.withColumn("_entry", F.explode(popular_entries(popular, fields))).select(
        *requests.columns, *[F.col(f"_entry.{f}").alias(f) for f in fields])
