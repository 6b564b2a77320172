"""Streaming jobs over the rating-request log.

Each ``start_*`` function starts a streaming query and returns it; with
``trigger=None`` the query processes what the log holds now and stops, and the
matching ``*_job`` function waits for it and returns everything written. Every
query keeps its progress in ``<out_dir>/_checkpoint``, so running it again on
the same ``out_dir`` resumes after the last committed micro-batch.

``log`` is a log folder or any stream of log records, such as ``message_log.read_kafka``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import factors, quality, warm_start
from ..sources import message_log, tables
from ..streaming import monitoring, serve
from ..streaming import requests as rq
from .quality_jobs import replay_holdout_messages
from .ratings_jobs import publish_popular_titles
from .slices import time_split

ALL_TOPICS = message_log.REQUEST_TOPICS


def _paths(out_dir: str) -> tuple[str, str, str]:
    out_dir = out_dir.rstrip("/")
    return f"{out_dir}/rows", f"{out_dir}/rejected", f"{out_dir}/_checkpoint"


def _records(spark: SparkSession, log: str | DataFrame, topics: str | list[str],
             max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of ``topics`` in the log folder ``log``, or ``log`` itself if it is a stream."""
    if isinstance(log, str):
        return message_log.read_log_folder(spark, log, topics, max_files_per_trigger)
    return log


def _finish(spark: SparkSession, query: StreamingQuery, rows: str) -> DataFrame:
    query.awaitTermination()
    return spark.read.parquet(rows).drop("batch_id")


def start_request_reader(spark: SparkSession, log: str | DataFrame, out_dir: str,
                         topics: str = "rating-requests", trigger: str | None = "5 seconds",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Typed valid requests of ``topics`` to ``out_dir/rows``; malformed records with their
    raw value to ``out_dir/rejected``."""
    rows, rejected, checkpoint = _paths(out_dir)
    stream = _records(spark, log, topics, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rq.valid_requests(batch).write.mode("overwrite").parquet(f"{rows}/batch_id={batch_id}")
            rq.malformed_records(batch).write.mode("overwrite").parquet(
                f"{rejected}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return serve._trigger(writer, trigger).start()


def read_request_stream(spark: SparkSession, log: str | DataFrame, out_dir: str,
                        topics: str = "rating-requests") -> DataFrame:
    rows, _, _ = _paths(out_dir)
    return _finish(spark, start_request_reader(spark, log, out_dir, topics, None), rows)


def _training_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct training users, persisted: the static side of every micro-batch's join."""
    return rq.training_users(time_split(spark, base).train).persist(StorageLevel.MEMORY_AND_DISK)


def _static_stream(spark: SparkSession, users: DataFrame, log: str | DataFrame, out_dir: str, shape,
                   trigger: str | None) -> StreamingQuery:
    stream = rq.valid_requests(_records(spark, log, ALL_TOPICS))
    rows, _, checkpoint = _paths(out_dir)
    return serve.run_to_parquet(shape(stream, users), rows, checkpoint, trigger)


def _run_static(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str, shape,
                users: DataFrame | None = None) -> DataFrame:
    users = users if users is not None else _training_users(spark, base)
    try:
        q = _static_stream(spark, users, log, out_dir, shape, None)
        return _finish(spark, q, _paths(out_dir)[0])
    finally:
        users.unpersist()


def route_requests(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str) -> DataFrame:
    """Every valid request of both topics with is_known (the user has training ratings)."""
    def shape(s, users):
        return rq.route(s, users).select(*rq.REQUEST_COLUMNS, "is_known")
    return _run_static(spark, base, log, out_dir, shape)


def known_user_requests(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str) -> DataFrame:
    """Requests whose user has training ratings, repeats kept."""
    def shape(s, users):
        return rq.known(s, users).select(*rq.REQUEST_COLUMNS)
    return _run_static(spark, base, log, out_dir, shape)


def new_user_requests(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str) -> DataFrame:
    """Requests whose user has no training ratings: the cold-start traffic."""
    def shape(s, users):
        return rq.new(s, users).select(*rq.REQUEST_COLUMNS)
    return _run_static(spark, base, log, out_dir, shape)


def cold_start_lists(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str,
                     k: int = 5) -> DataFrame:
    """Every new-user request with the whole popular list (rank, movie_id, title)."""
    inputs = serve.serving_inputs(spark, base, k)

    def shape(s, users):
        fresh = rq.new(s, users).select("topic", "shard", "seq", "user_id")
        return rq.with_popular_list(fresh, inputs.popular)
    try:
        return _run_static(spark, base, log, out_dir, shape, inputs.users)
    finally:
        inputs.release()


def start_request_serving(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str,
                          k: int = 5, trigger: str | None = "5 seconds",
                          model_only: bool = False,
                          max_files_per_trigger: int | None = None,
                          on_batch=None, inputs: serve.ServingInputs | None = None,
                          **options) -> tuple[StreamingQuery, serve.ServingInputs]:
    """Start answering requests from the log under ``log`` every ``trigger``;
    ``on_batch`` feeds each batch's written answers to another sink, and ``options`` are those
    of ``serve.ServingInputs``, such as a ``store`` of its own or ``by_version``.

    A stream that is restarted in the same session can go on with the ``inputs`` of its last start,
    which then replace ``k`` and ``options``. Every batch still checks them for newly published versions."""
    rows, rejected, checkpoint = _paths(out_dir)
    inputs = inputs or serve.serving_inputs(spark, base, k, **options)
    stream = _records(spark, log, ALL_TOPICS, max_files_per_trigger)
    query = serve.start_serving(stream, inputs, rows, checkpoint, rejected, trigger, model_only,
                                on_batch)
    return query, inputs


def serve_request_stream(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str,
                         k: int = 5, model_only: bool = False, **options) -> DataFrame:
    """Answers for every valid request in the log now: model lists or the popular list."""
    query, inputs = start_request_serving(spark, base, log, out_dir, k, None, model_only, **options)
    try:
        return _finish(spark, query, _paths(out_dir)[0])
    finally:
        inputs.release()


def recommend_stream_known(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str,
                           k: int = 5) -> DataFrame:
    """Model answers only: known users with a vector in the version in force."""
    return serve_request_stream(spark, base, log, out_dir, k, model_only=True)


def request_counts_by_hour(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of records, malformed, known-user, new-user and guest requests over
    what the log holds now. Hours that every shard has passed are also written, once and for all,
    to ``out_dir/rows/final``."""
    users = _training_users(spark, base)
    stream = _records(spark, log, ALL_TOPICS, max_files_per_trigger)
    rows, _, checkpoint = _paths(out_dir)
    try:
        q = monitoring.start_hourly_counts(stream, users, rows, checkpoint, None)
        q.awaitTermination()
    finally:
        users.unpersist()
    return monitoring.read_hourly_counts(spark, rows)


def dedupe_redelivered_records(spark: SparkSession, log: str | DataFrame, out_dir: str,
                               trigger: str | None = None, max_files_per_trigger: int | None = None,
                               max_delay: dt.timedelta | None = None) -> DataFrame:
    """One row per request, keeping its first delivery and counting deliveries.

    ``max_delay`` is the caller's promise that no copy is logged later than that after the first
    delivery; requests are then forgotten when no copy can follow. Without it none ever is."""
    stream = _records(spark, log, ALL_TOPICS, max_files_per_trigger)
    out, _, checkpoint = _paths(out_dir)
    monitoring.start_first_deliveries(stream, out, checkpoint, trigger, max_delay).awaitTermination()
    return monitoring.read_first_deliveries(spark, out)


def trending_movies(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str, k: int = 5,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """(day, rank, movie_id, title, n_requests, growth): each day's ``k`` movies whose requests rose
    most against a seventh of those of the seven days before.

    A request counts once, on the UTC date it was created, however late or often it is delivered.
    Running the job again reads what has arrived since and corrects earlier days; the lists are
    also written to ``out_dir/lists``."""
    sent = dedupe_redelivered_records(spark, log, out_dir, max_files_per_trigger=max_files_per_trigger)
    day = F.to_date("created_at")
    counts = (rq.decode(sent).where("_req is not null").groupBy(day.alias("day"), F.col("_req.movie_id").alias("movie_id"))
              .agg(F.count(F.lit(1)).alias("n_requests")))
    week = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    # Seven times the growth is a whole number, so movies compare exactly.
    grown = counts.withColumn("sevenfold", 7 * F.col("n_requests") - F.coalesce(F.sum("n_requests").over(week), F.lit(0)))
    best = Window.partitionBy("day").orderBy(F.desc("sevenfold"), "movie_id")
    lists = (grown.where("sevenfold > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
             .withColumn("growth", F.col("sevenfold") / 7))
    path = f"{out_dir.rstrip('/')}/lists"
    tables.write_parquet(factors.attach_titles(lists, tables.movies(spark, base)).select(
        "day", "rank", "movie_id", "title", "n_requests", "growth"), path)
    return spark.read.parquet(path)


def serve_replayed_holdout(spark: SparkSession, base: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The test slice replayed as requests and answered by the serving stream, one row per
    (position in the replay, rank).

    The replay is logged at the time of the newest model, so that model answers whatever the
    clock says. The popular list is published to ``out_dir/popular`` and served from there.
    Messages that are no valid request go to ``out_dir/rejected``."""
    out_dir = (out_dir or tables.fresh_path(spark, "replayed")).rstrip("/")
    split = time_split(spark, base)
    publish_popular_titles(spark, base, k, out_path=f"{out_dir}/popular", split=split)
    replay_holdout_messages(spark, base, f"{out_dir}/replay", topic="replay", split=split)
    newest = tables.model_versions(spark, base).agg(F.max(F.unix_micros("published_at"))).first()[0]
    log = (message_log.read_log_folder(spark, f"{out_dir}/replay", "replay")
           .withColumn("logged_at", F.timestamp_micros(F.lit(newest).cast("long"))))
    return serve_request_stream(spark, base, log, out_dir, k, popular_path=f"{out_dir}/popular", train=split.train).select(
        F.col("seq").alias("position"), "user_id", "model_version", "rank", "movie_id", "score", "source")


def merge_logged_ratings(spark: SparkSession, base: str, log: str | DataFrame, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The current rating of every (user, movie) over the stored ratings and those in the log,
    with its source, 'stored' or 'logged'; written to ``out_dir/merged``.

    Only rows that pass the rating rules count. Each micro-batch leaves its own newest ratings
    in ``out_dir/rows`` and its malformed or failing records, with the reason, in
    ``out_dir/rejected``; merging folds all batches, so their order and repeats change nothing."""
    rows, rejected, checkpoint = _paths(out_dir)
    movies = tables.movies(spark, base)

    def write(batch: DataFrame, batch_id: int) -> None:
        sent = rq.decode(batch).select("topic", "shard", "seq", "msg_value", "_req.*",
                                       F.unix_seconds("created_at").alias("ts"))
        judged = quality.rating_status(sent, movies).withColumn(
            "status", F.when(F.col("user_id").isNull(), "malformed").otherwise(F.col("status"))).persist()
        try:
            quality.newest_of_sources(judged.where("status = 'ok'").withColumn("source", F.lit("logged"))).write.mode(
                "overwrite").parquet(f"{rows}/batch_id={batch_id}")
            judged.where("status <> 'ok'").write.mode("overwrite").parquet(f"{rejected}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    writer = (_records(spark, log, ALL_TOPICS, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    logged = _finish(spark, serve._trigger(writer, None).start(), rows)
    stored = (quality.rating_status(tables.ratings(spark, base), movies).where("status = 'ok'").drop("status")
              .withColumn("source", F.lit("stored")))
    merged = f"{out_dir.rstrip('/')}/merged"
    tables.write_parquet(quality.newest_of_sources(stored.unionByName(logged)), merged)
    return spark.read.parquet(merged)


def fold_in_new_users(spark: SparkSession, base: str, store: str, log: str | DataFrame, out_dir: str) -> DataFrame:
    """(user_id, n_ratings, features): vectors for users whom the newest model in ``store`` lacks,
    solved from their stored and logged ratings against its movie vectors.

    The vectors are appended to the store's user vectors of that version, and to ``folded_users``,
    which running streams read in every batch: these users get model answers from the next one
    on. No vector that is there changes, and a rerun adds only users who are new since."""
    newest = tables.model_versions(spark, store).orderBy(F.desc("published_at"), F.desc("model_version")).first()
    version = newest["model_version"]
    known = factors.of_version(tables.user_factors(spark, store), version).select("user_id")
    movies = factors.of_version(tables.movie_factors(spark, store), version).withColumnRenamed("movie_id", "id")
    rated = merge_logged_ratings(spark, base, log, out_dir).join(known, "user_id", "left_anti")
    solved = warm_start.solve_side(rated, movies, "movie_id", "user_id", newest["reg_param"], newest["rank"],
                                   broadcast_fixed=True)
    path = tables.fresh_path(spark, "new-users")
    tables.write_parquet(solved.select(F.col("id").alias("user_id"), F.col("n").alias("n_ratings"), "features"), path)
    found = spark.read.parquet(path)
    vectors = found.select("user_id", F.col("features").cast("array<float>"), F.lit(version).cast("int").alias("model_version"))
    for name in ("user_factors", "folded_users"):
        vectors.write.mode("append").partitionBy("model_version").parquet(tables.table_path(store, name))
    return found
