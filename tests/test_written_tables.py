"""Jobs write the tables they promise, and a second run replaces their contents."""

from __future__ import annotations

import datetime as dt

from reelrank.plans import publish_jobs, quality_jobs, stream_jobs
from reelrank.sources import message_log

from .conftest import dataset, rows_of_spark


def test_replayed_messages_can_be_streamed(spark, scratch_root):
    base = dataset("sf0.001")
    sent = quality_jobs.replay_holdout_messages(spark, base, out_path=f"{scratch_root}/replay", topic="rating-requests")
    log = message_log.read_log_table(spark, f"{scratch_root}/replay")
    assert log.where("shard is null or seq is null or created_at is null or logged_at is null").count() == 0
    assert rows_of_spark(log.select("seq", "msg_key", "msg_value")) == rows_of_spark(
        sent.select("position", "msg_key", "msg_value"))
    read = stream_jobs.read_request_stream(spark, f"{scratch_root}/replay", f"{scratch_root}/replay-out")
    assert read.count() == sent.count()


def test_first_deliveries_survive_a_shard_that_runs_ahead(spark, scratch_root):
    # Made-up records: shard 0 is read a week ahead of shard 1, whose copy of "a" came first.
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    week = day + dt.timedelta(days=7)
    batches = [[("rating-requests", 0, 0, "k", "a", day, week), ("rating-requests", 0, 1, "k", "b", week, week)],
               [("rating-requests", 1, 0, "k", "a", day, day), ("rating-requests", 1, 1, None, None, day, day)]]
    for one in batches:
        message_log.write_log(spark.createDataFrame(one, message_log.LOG_SCHEMA).coalesce(1), f"{scratch_root}/ahead")
        found = stream_jobs.dedupe_redelivered_records(spark, f"{scratch_root}/ahead", f"{scratch_root}/ahead-out")
    got = {(r.shard, r.seq, r.msg_value, r.n_deliveries) for r in found.collect()}
    assert got == {(1, 0, "a", 2), (0, 1, "b", 1), (1, 1, None, 1)}


def test_a_new_version_brings_its_new_users_to_a_running_stream(spark, scratch_root):
    # Made-up tables: user 3 starts rating between the first and the second model version.
    store, log = f"{scratch_root}/new-user", f"{scratch_root}/new-user-log"
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{store}/{name}")

    def publish(version, users):
        add("user_factors", [(version, u, [1.0]) for u in users], "model_version int, user_id bigint, features array<float>")
        add("movie_factors", [(version, m, [float(m)]) for m in (1, 2)],
            "model_version int, movie_id bigint, features array<float>")
        add("model_versions", [(version, day + dt.timedelta(days=version), day, 1, 0.1, 1)], publish_jobs.REGISTRY_SCHEMA)

    def ask(seq):
        message_log.write_log(spark.createDataFrame(
            [("rating-requests", 0, seq, "3", "3|1|4.0", day, day + dt.timedelta(days=seq, hours=1))],
            message_log.LOG_SCHEMA).coalesce(1), log)

    rating = "user_id bigint, movie_id bigint, rating double, ts bigint"
    add("movies", [(1, "One", "Drama"), (2, "Two", "Drama")], "movie_id bigint, title string, genres string")
    add("ratings", [(u, m, 4.0, 100 + m) for u in (1, 2) for m in (1, 2)], rating)
    publish(1, [1, 2])
    ask(1)
    stream = message_log.read_log_folder(spark, log)
    query, inputs = stream_jobs.start_request_serving(spark, store, stream, f"{scratch_root}/new-user-out",
                                                      trigger="1 second")
    try:
        query.processAllAvailable()
        add("ratings", [(3, 1, 5.0, 50)], rating)
        publish(2, [1, 2, 3])
        ask(2)
        query.processAllAvailable()
        assert {version for version, _ in inputs._blocks} == {2}
    finally:
        query.stop()
        inputs.release()
    answers = spark.read.parquet(f"{scratch_root}/new-user-out/rows")
    got = {(r.seq, r.source, r.model_version) for r in answers.collect()}
    assert got == {(1, "popular", None), (2, "model", 2)}
