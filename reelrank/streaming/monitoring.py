"""Views of the request stream that span micro-batches: hourly traffic counts and
redelivery collapsing.

Hourly counts need no state store: every micro-batch writes its own partial
counts per hour and each shard's progress (the latest ``logged_at`` it has seen),
both under ``batch_id=<n>`` with overwrite, so a retried batch replaces itself.
Reading sums the partial counts. An hour is final once every shard's progress has
passed its end, since ``logged_at`` never decreases within a shard; it is then written
to the table of final hours, once.

Redelivery collapsing works the same way: every batch writes its requests with their
first delivery and number of deliveries, and reading folds the batches. A copy may come
any time later, and one shard may run far ahead of another: by default no request is forgotten,
and nothing is held between batches. If the caller promises a longest delay between a
request and its copies, requests stay open until every shard has passed that delay, are written
once, and are then forgotten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import tables
from . import requests as rq
from .serve import _trigger

REQUEST_KEYS = ["topic", "msg_key", "msg_value", "created_at"]
HOUR = 3_600_000_000  # microseconds

COUNT_COLUMNS = ["n_records", "n_malformed", "n_known", "n_new", "n_guest"]


def hourly_counts(records: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour of ``logged_at`` (UTC): n_records, n_malformed, n_known, n_new and n_guest
    (valid requests from user 0, also counted in n_new), for a batch of records."""
    d = rq.decode(records).withColumn("user_id", F.col("_req.user_id"))
    flagged = d.join(users.withColumn("_known", F.lit(True)), "user_id", "left")
    valid = F.col("_req").isNotNull()
    is_known = valid & F.col("_known").isNotNull()
    return (flagged.groupBy(F.window("logged_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(~valid, 1)).alias("n_malformed"),
                 F.count(F.when(is_known, 1)).alias("n_known"),
                 F.count(F.when(valid & ~is_known, 1)).alias("n_new"),
                 F.count(F.when(valid & (F.col("user_id") == 0), 1)).alias("n_guest"))
            .select(F.col("w.start").alias("hour"), *COUNT_COLUMNS))


def start_hourly_counts(records: DataFrame, users: DataFrame, out_path: str, checkpoint: str,
                        trigger: str | None = "5 seconds") -> StreamingQuery:
    """Write each micro-batch's partial hourly counts and per-shard progress, and every hour
    once it is final to ``out_path/final``."""
    out_path = out_path.rstrip("/")
    progress: dict[tuple[str, int], int] = {}  # microseconds; as many entries as the log has shards
    written: list[int] = []  # the end of the last final hour

    def resume(spark: SparkSession, batch_id: int) -> None:
        """What earlier runs had read and written before this batch."""
        if tables.exists(spark, f"{out_path}/progress"):
            earlier = spark.read.parquet(f"{out_path}/progress").where(F.col("batch_id") < batch_id)
            progress.update({(r["topic"], r["shard"]): r["p"] for r in
                             earlier.groupBy("topic", "shard").agg(F.max(F.unix_micros("progress")).alias("p")).collect()})
        last = None
        if tables.exists(spark, f"{out_path}/final"):
            last = spark.read.parquet(f"{out_path}/final").where(F.col("batch_id") < batch_id).agg(F.max(F.unix_micros("hour"))).first()[0]
        written.append(0 if last is None else last + HOUR)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not written:
            resume(spark, batch_id)
        batch.persist()
        try:
            hourly_counts(batch, users).write.mode("overwrite").parquet(
                f"{out_path}/counts/batch_id={batch_id}")
            latest = f"{out_path}/progress/batch_id={batch_id}"
            batch.groupBy("topic", "shard").agg(F.max("logged_at").alias("progress")).write.mode("overwrite").parquet(latest)
        finally:
            batch.unpersist()
        for r in spark.read.parquet(latest).select("topic", "shard", F.unix_micros("progress").alias("p")).collect():
            key = (r["topic"], r["shard"])
            progress[key] = max(progress.get(key, r["p"]), r["p"])
        until = min(progress.values(), default=0) // HOUR * HOUR
        if until > written[0]:
            hour = F.unix_micros("hour")
            (read_hourly_counts(spark, out_path).where((hour >= written[0]) & (hour < until))
             .write.mode("overwrite").parquet(f"{out_path}/final/batch_id={batch_id}"))
            written[0] = until

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def read_hourly_counts(spark, out_path: str) -> DataFrame:
    """Counts per hour so far: the partial counts of every batch summed."""
    parts = spark.read.parquet(f"{out_path.rstrip('/')}/counts")
    return parts.groupBy("hour").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def finalized_before(spark, out_path: str):
    """The time before which every hour is final: the least progress over all shards seen
    (each shard's progress is the latest logged_at it has delivered). None before any data."""
    progress = spark.read.parquet(f"{out_path.rstrip('/')}/progress")
    per_shard = progress.groupBy("topic", "shard").agg(F.max("progress").alias("p"))
    return per_shard.agg(F.min("p")).first()[0]


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per request (equal topic, msg_key, msg_value and created_at, NULLs equal):
    ``first``, the delivery with the earliest logged_at, ties by the smallest (shard, seq),
    and n_deliveries."""
    return records.groupBy(*REQUEST_KEYS).agg(F.min(F.struct("logged_at", "shard", "seq")).alias("first"),
                                              F.count(F.lit(1)).alias("n_deliveries"))


def _fold(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*REQUEST_KEYS).agg(F.min("first").alias("first"), F.sum("n_deliveries").alias("n_deliveries"))


def start_first_deliveries(records: DataFrame, out_path: str, checkpoint: str, trigger: str | None = "5 seconds",
                           max_delay: dt.timedelta | None = None) -> StreamingQuery:
    """Write each micro-batch's requests with their first delivery in that batch.

    With ``max_delay``, no copy may be logged later than that after the first delivery. A request
    is then written when every shard of its topic seen so far has passed that time. Until then it
    is among the open requests, the only ones that a batch reads again."""
    out_path = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        found, rows = first_deliveries(batch), f"{out_path}/rows/batch_id={batch_id}"
        if max_delay is None:
            found.write.mode("overwrite").parquet(rows)
            return
        spark = batch.sparkSession
        progress = batch.groupBy("topic", "shard").agg(F.max("logged_at").alias("progress"))
        before = {name: f"{out_path}/{name}/batch_id={batch_id - 1}" for name in ("open", "progress")}
        if tables.exists(spark, before["open"]):
            found = _fold(found.unionByName(spark.read.parquet(before["open"])))
            progress = (progress.unionByName(spark.read.parquet(before["progress"]))
                        .groupBy("topic", "shard").agg(F.max("progress").alias("progress")))
        at = f"{out_path}/progress/batch_id={batch_id}"
        progress.write.mode("overwrite").parquet(at)
        passed = spark.read.parquet(at).groupBy("topic").agg(F.min("progress").alias("passed"))
        aged = found.join(passed, "topic").withColumn("over", F.col("first.logged_at") + F.lit(max_delay) < F.col("passed")).persist()
        try:
            for over, path in ((True, rows), (False, f"{out_path}/open/batch_id={batch_id}")):
                aged.where(F.col("over") == over).drop("over", "passed").write.mode("overwrite").parquet(path)
        finally:
            aged.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def read_first_deliveries(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per request over all batches so far, wherever batches end; open requests included."""
    out_path = out_path.rstrip("/")
    found = spark.read.parquet(f"{out_path}/rows").drop("batch_id")
    if tables.exists(spark, f"{out_path}/open"):
        still = spark.read.parquet(f"{out_path}/open")
        last = still.agg(F.max("batch_id")).first()[0]
        found = found.unionByName(still.where(F.col("batch_id") == last).drop("batch_id"))
    return _fold(found).select("topic", "first.shard", "first.seq", "msg_key", "msg_value", "created_at", "n_deliveries")
