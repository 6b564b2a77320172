"""Erasing the data of users who have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.factors import checked_broadcast
from ..sources import tables
from ..streaming import requests as rq

ERASED_FROM = {"ratings": "n_ratings", "tags": "n_tags", "user_factors": "n_vectors"}
DAY = 86400


def inactive_users(spark: SparkSession, base: str, max_days: int = 1825) -> DataFrame:
    """(user_id, last_active, n_ratings, n_tags, n_vectors): users with rows in any of the three tables
    whose last rating, tag or request is more than ``max_days`` days before the log's newest record.

    Times that are no epoch seconds are ignored. Users without any known activity are not listed,
    and without a log nobody is."""
    def rows(of: DataFrame, active, count: str | None = None) -> DataFrame:
        return of.select("user_id", active.cast("bigint").alias("active"),
                         *[F.lit(int(n == count)).alias(n) for n in ERASED_FROM.values()])

    log = tables.read_table(spark, base, "rating_messages")
    now = log.agg(F.max(F.unix_seconds("logged_at"))).first()[0]
    found = rows(rq.decode(log).where("_req is not null").select("_req.user_id", "created_at"), F.unix_seconds("created_at"))
    for name, count in ERASED_FROM.items():
        ts = F.lit(None) if name == "user_factors" else F.when((F.col("ts") > 0) & (F.col("ts") < F.lit(10**10)), F.col("ts"))
        found = found.unionByName(rows(tables.read_table(spark, base, name), ts, count))
    users = found.groupBy("user_id").agg(F.max("active").alias("last_active"),
                                         *[F.sum(n).alias(n) for n in ERASED_FROM.values()])
    return users.where((F.lit(now).cast("bigint") - F.col("last_active") > max_days * DAY)
                       & (F.col("n_ratings") + F.col("n_tags") + F.col("n_vectors") > 0))


def erase_inactive_users(spark: SparkSession, base: str, database: str = "active_users",
                         max_days: int = 1825) -> DataFrame:
    """Publishes ratings, tags and user_factors without the inactive users to ``database``, and returns
    the report, its table ``erased_users``: what was removed for each (see ``inactive_users``).

    ``base`` may be ``catalog:<database>`` itself. All tables are written before the catalog switches
    to any of them, so a run that fails on the way changes nothing, and readers find a whole table at
    any time. Earlier folders stay until the caller removes them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    folders = {name: tables.fresh_path(spark, name) for name in ("erased_users", *ERASED_FROM)}
    inactive_users(spark, base, max_days).write.parquet(folders["erased_users"])
    report = spark.read.parquet(folders["erased_users"])
    gone = checked_broadcast(report.select("user_id"))
    for name in ERASED_FROM:
        tables.read_table(spark, base, name).join(gone, "user_id", "left_anti").write.parquet(folders[name])
    for name, folder in folders.items():
        tables.point_to(spark, f"{database}.{name}", folder)
    return report
