"""Sinks (catalog tables, JDBC, model publishing) and the serving stream's run-time behaviour."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time

from pyspark.sql import functions as F

from reelrank.plans import  publish_jobs, stream_jobs
from reelrank.plans.slices import time_split
from reelrank.sources import message_log, tables
from reelrank.streaming import monitoring, serve
from reelrank.streaming import requests as rq

from .conftest import dataset, rows_of_spark

DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_publish_table_and_query_view_replace_contents(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "movie_id bigint, title string")
    tables.publish_table(df, "reelrank_test_titles")
    tables.publish_table(df.where("movie_id = 2"), "reelrank_test_titles")
    assert [r.movie_id for r in spark.table("reelrank_test_titles").collect()] == [2]
    out = tables.query_view(df, "titles_view",
                            "SELECT v.title FROM titles_view v JOIN reelrank_test_titles t "
                            "ON v.movie_id = t.movie_id")
    assert [r.title for r in out.collect()] == ["b"]


def test_readers_always_find_a_full_table_while_it_is_replaced(spark):
    tables.publish_table(spark.range(1000), "reelrank_test_replaced")
    sizes, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            sizes.append(tables.scan_table(spark, "reelrank_test_replaced").count())

    reader = threading.Thread(target=read)
    reader.start()
    before = tables.scan_table(spark, "reelrank_test_replaced")
    for n in range(2, 6):
        tables.publish_table(spark.range(1000 * n).withColumn(f"added_{n}", F.lit(n)), "reelrank_test_replaced")
    stop.set()
    reader.join()
    assert len(sizes) > 3 and set(sizes) <= {1000 * n for n in range(1, 6)} and sizes == sorted(sizes)
    assert before.count() == 1000 and spark.table("reelrank_test_replaced").columns == ["id", "added_5"]


def _store_from(spark, base, store):
    for name in ("user_factors", "movie_factors"):
        (tables.read_table(spark, base, name).write.mode("overwrite")
         .partitionBy("model_version").parquet(f"{store}/{name}"))
    tables.read_table(spark, base, "model_versions").write.mode("overwrite").parquet(
        f"{store}/model_versions")
    return store


def test_publish_adds_one_version_and_a_rerun_replaces_it(spark, scratch_root):
    base = dataset("sf0.001")
    store = _store_from(spark, base, f"{scratch_root}/store")
    before = {r.model_version: r["count"] for r in
              tables.user_factors(spark, store).groupBy("model_version").count().collect()}
    first = {r.side: (r.model_version, r.n_vectors) for r in
             publish_jobs.publish_model_version(spark, base, store, max_iter=3).collect()}
    again = {r.side: (r.model_version, r.n_vectors) for r in
             publish_jobs.publish_model_version(spark, base, store, max_iter=3).collect()}
    new_version = max(before) + 1
    assert first == again and first["user"][0] == new_version
    train = time_split(spark, base).train
    assert first["user"][1] == train.select("user_id").distinct().count()
    assert first["movie"][1] == train.select("movie_id").distinct().count()
    after = {r.model_version: r["count"] for r in
             tables.user_factors(spark, store).groupBy("model_version").count().collect()}
    assert {v: c for v, c in after.items() if v != new_version} == before
    versions = [r.model_version for r in tables.model_versions(spark, store).collect()]
    assert sorted(versions) == sorted([*before, new_version])


def _log_rows(spark, base):
    return tables.read_table(spark, base, "rating_messages")


def test_stream_restart_adds_no_rows_and_picks_up_a_new_version(spark, scratch_root):
    base = dataset("sf0.001")
    store = f"{scratch_root}/swap-base"
    for name in ("ratings", "movies"):
        tables.read_table(spark, base, name).write.mode("overwrite").parquet(f"{store}/{name}")
    _store_from(spark, base, store)
    registry = tables.model_versions(spark, store)
    latest = registry.orderBy(F.desc("published_at")).first()
    # Keep only the first two versions; the third is published while the stream runs.
    early = registry.where(F.col("model_version") != latest.model_version).collect()
    schema = registry.schema
    spark.createDataFrame(early, schema).write.mode("overwrite").parquet(
        f"{store}/model_versions")

    records = _log_rows(spark, base)
    cut = records.agg(F.max("logged_at")).first()[0] - dt.timedelta(days=3)
    log = f"{scratch_root}/swap-log"
    message_log.write_log(records.where(F.col("logged_at") < cut).coalesce(1), log)
    out = f"{scratch_root}/swap-out"
    query, inputs = stream_jobs.start_request_serving(spark, store, log, out,
                                                      trigger="1 second")
    try:
        query.processAllAvailable()
        first_rows = spark.read.parquet(f"{out}/rows").count()
        swap_at = cut - dt.timedelta(hours=1)
        rows = [tuple(r) for r in early]
        rows.append((latest.model_version, swap_at, latest.trained_until, latest.rank,
                     latest.reg_param, latest.max_iter))
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(
            f"{store}/model_versions")
        time.sleep(1)
        message_log.write_log(records.where(F.col("logged_at") >= cut).coalesce(1), log)
        query.processAllAvailable()
    finally:
        query.stop()
        inputs.release()
    answers = spark.read.parquet(f"{out}/rows")
    late = answers.where(F.col("source") == "model").join(
        records.where(F.col("logged_at") >= cut).select("topic", "shard", "seq"),
        ["topic", "shard", "seq"])
    assert late.count() > 0
    assert {r.model_version for r in late.select("model_version").distinct().collect()} == {
        latest.model_version}
    assert first_rows > 0

    query, inputs = stream_jobs.start_request_serving(spark, store, log, out, trigger=None)
    try:
        query.awaitTermination()
    finally:
        inputs.release()
    assert spark.read.parquet(f"{out}/rows").count() == answers.count()
    keys = answers.groupBy("topic", "shard", "seq", "rank").count()
    assert keys.where("count > 1").count() == 0
    assert os.path.isdir(f"{out}/_checkpoint")


def test_a_restarted_stream_loads_its_inputs_again_only_for_a_new_version(spark, scratch_root, monkeypatch):
    base, log, loads = dataset("sf0.001"), f"{scratch_root}/restart-log", []
    monkeypatch.setattr(serve, "time_split", lambda *args: loads.append(args) or time_split(*args))
    store, records = _store_from(spark, base, f"{scratch_root}/restart-store"), _log_rows(spark, base)
    registry = tables.model_versions(spark, base)
    newest = registry.agg(F.max("published_at")).first()[0]
    registry.where(F.col("published_at") < newest).write.mode("overwrite").parquet(f"{store}/model_versions")
    early, inputs, loaded = newest - dt.timedelta(days=7), None, []
    try:
        for part in (F.col("logged_at") < early, (F.col("logged_at") >= early) & (F.col("logged_at") < newest), F.col("logged_at") >= newest):
            if len(loaded) == 2:
                registry.where(F.col("published_at") == newest).write.mode("append").parquet(f"{store}/model_versions")
            message_log.write_log(records.where(part), log)
            query, inputs = stream_jobs.start_request_serving(spark, base, log, f"{scratch_root}/restart-out", trigger=None,
                                                              inputs=inputs, store=store)
            query.awaitTermination()
            loaded.append(len(loads))
    finally:
        if inputs:
            inputs.release()
    assert loaded == [1, 1, 2]
    answers = spark.read.parquet(f"{scratch_root}/restart-out/rows").drop("batch_id")
    whole = stream_jobs.serve_request_stream(spark, base, log, f"{scratch_root}/restart-whole")
    assert answers.select("model_version").distinct().count() > 2
    assert rows_of_spark(answers) == rows_of_spark(whole)


def test_quarantine_holds_each_malformed_record_once(spark, scratch_root):
    base = dataset("odd")
    log = f"{scratch_root}/q-log"
    message_log.write_log(_log_rows(spark, base).repartition(3), log)
    out = f"{scratch_root}/q-out"
    stream_jobs.read_request_stream(spark, log, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    want = spark.read.parquet(log).where("topic = 'rating-requests'").count()
    got = spark.read.parquet(f"{out}/rows").count() + rejected.count()
    assert got == want
    assert rejected.groupBy("topic", "shard", "seq").count().where("count > 1").count() == 0


def test_serving_decodes_each_record_once_and_keeps_malformed_ones_raw(spark, scratch_root, monkeypatch):
    # Made-up records, some malformed on purpose.
    day, parsed, parse = dt.datetime(2026, 12, 25, tzinfo=dt.timezone.utc), [], rq.parse_value
    sent = [("7", "7|1|4.0"), (None, "7|1|4.0"), ("7", None), (None, None), ("7", ""), ("8", "8|1"), ("9", "9|1|NaN")]
    rows = [("rating-requests", 0, seq, key, value, None, day) for seq, (key, value) in enumerate(sent)]
    log, out = f"{scratch_root}/raw-log", f"{scratch_root}/raw-out"
    message_log.write_log(spark.createDataFrame(rows, message_log.LOG_SCHEMA).coalesce(1), log)
    monkeypatch.setattr(rq, "parse_value", lambda value: parsed.append(value) or parse(value))
    answers = stream_jobs.serve_request_stream(spark, dataset("sf0.001"), log, out)
    assert {r["seq"] for r in answers.collect()} == {0, 1}
    rejected = spark.read.parquet(f"{out}/rejected")
    assert {(r["seq"], r["msg_key"], r["msg_value"]) for r in rejected.collect()} == {(i, *sent[i]) for i in range(2, 7)}
    assert len(parsed) == 1


def test_serving_feeds_a_jdbc_sink_per_batch(spark, scratch_root):
    base = dataset("sf0.001")
    log = f"{scratch_root}/jdbc-log"
    message_log.write_log(_log_rows(spark, base).repartitionByRange(2, "logged_at"), log)
    url = f"jdbc:derby:{scratch_root}/derby-serve;create=true"

    def to_db(answers, batch_id):
        tables.write_jdbc(answers.select("topic", "shard", "seq", "rank", "movie_id", "source"),
                          url, "answers", DERBY_DRIVER)

    query, inputs = stream_jobs.start_request_serving(
        spark, base, log, f"{scratch_root}/jdbc-out", trigger=None, max_files_per_trigger=1,
        on_batch=to_db)
    try:
        query.awaitTermination()
    finally:
        inputs.release()
    written = spark.read.parquet(f"{scratch_root}/jdbc-out/rows").count()
    assert written > 0
    assert spark.read.jdbc(url, "answers", properties=DERBY_DRIVER).count() == written


def test_stateful_streams_give_the_same_answer_batch_by_batch(spark, scratch_root):
    base = dataset("sf0.01")
    records = _log_rows(spark, base)
    one = f"{scratch_root}/state-one"
    message_log.write_log(records.coalesce(1), one)
    many = f"{scratch_root}/state-many"
    for lo, hi in [(0, 8), (8, 16), (16, 24), (24, 32)]:
        part = records.where((F.dayofmonth("logged_at") > lo) & (F.dayofmonth("logged_at") <= hi))
        message_log.write_log(part.coalesce(1), many)
        time.sleep(0.05)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    hourly_one = stream_jobs.request_counts_by_hour(spark, base, one, f"{scratch_root}/h1")
    hourly_many = stream_jobs.request_counts_by_hour(spark, base, many, f"{scratch_root}/h4",
                                                     max_files_per_trigger=1)
    assert rows(hourly_one) == rows(hourly_many)
    parts = spark.read.parquet(f"{scratch_root}/h4/rows/counts")
    assert parts.select("batch_id").distinct().count() > 1
    horizon = monitoring.finalized_before(spark, f"{scratch_root}/h4/rows")
    per_shard = records.groupBy("topic", "shard").agg(F.max("logged_at").alias("p"))
    assert horizon == per_shard.agg(F.min("p")).first()[0]
    final = spark.read.parquet(f"{scratch_root}/h4/rows/final")
    passed = hourly_one.where(F.col("hour") + F.expr("interval 1 hour") <= F.lit(horizon))
    assert final.select("batch_id").distinct().count() > 1
    assert rows(final.drop("batch_id").select(passed.columns)) == rows(passed)
    first_one = stream_jobs.dedupe_redelivered_records(spark, one, f"{scratch_root}/d1")
    first_many = stream_jobs.dedupe_redelivered_records(spark, many, f"{scratch_root}/d4",
                                                        max_files_per_trigger=1)
    assert rows(first_one) == rows(first_many)
    assert first_many.agg(F.sum("n_deliveries")).first()[0] == records.count()


def test_final_hours_never_change(spark, scratch_root):
    # Made-up records: shard 1 is a day behind, then catches up; shard 2 only appears at the end.
    base, log, out = dataset("sf0.001"), f"{scratch_root}/final-log", f"{scratch_root}/final-out"
    day, hour = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)

    def add(*shards_and_hours):
        rows = [("rating-requests", shard, at, None, "bad", day, day + at * hour) for shard, at in shards_and_hours]
        message_log.write_log(spark.createDataFrame(rows, message_log.LOG_SCHEMA).coalesce(1), log)
        counts = stream_jobs.request_counts_by_hour(spark, base, log, out)
        path = f"{out}/rows/final"
        final = spark.read.parquet(path).collect() if os.path.isdir(path) else []
        return counts.count(), sorted(((r["hour"] - day.replace(tzinfo=None)) // hour, r["n_records"]) for r in final)

    assert add((0, 0), (0, 24), (1, 0)) == (2, [])
    assert add((1, 2), (1, 3)) == (4, [(0, 2), (2, 1)])
    assert add((1, 25), (0, 26)) == (6, [(0, 2), (2, 1), (3, 1), (24, 1)])
    assert add((2, 0), (2, 1)) == (7, [(0, 2), (2, 1), (3, 1), (24, 1)])


def test_requests_are_forgotten_when_no_copy_can_follow(spark, scratch_root):
    # Made-up records: shard 0 runs a week ahead of shard 1; copies come within an hour of the first.
    day, hour = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)
    log, out = f"{scratch_root}/forget-log", f"{scratch_root}/forget-out"
    batches = [[(0, 0, "a", 0), (0, 1, "b", 168)], [(1, 0, "a", 1), (1, 1, "c", 2)], [(1, 2, "d", 100), (0, 2, "b", 169)],
               [(1, 3, "b", 168), (1, 4, "e", 400), (0, 3, "f", 400)]]
    still = []
    for one in batches:
        rows = [("rating-requests", shard, seq, "k", value, day, day + at * hour) for shard, seq, value, at in one]
        message_log.write_log(spark.createDataFrame(rows, message_log.LOG_SCHEMA).coalesce(1), log)
        found = stream_jobs.dedupe_redelivered_records(spark, log, out, max_delay=hour)
        last = spark.read.parquet(f"{out}/rows/open").orderBy(F.desc("batch_id")).first()["batch_id"]
        still.append({r["msg_value"] for r in spark.read.parquet(f"{out}/rows/open/batch_id={last}").collect()})
    assert still == [{"b"}, {"a", "b", "c"}, {"b", "d"}, {"e", "f"}]
    got = {(r["msg_value"], r["shard"], r["seq"], r["n_deliveries"]) for r in found.collect()}
    assert got == {("a", 0, 0, 2), ("b", 0, 1, 3), ("c", 1, 1, 1), ("d", 1, 2, 1), ("e", 1, 4, 1), ("f", 0, 3, 1)}
    assert spark.read.parquet(f"{out}/rows/rows").where("msg_value = 'b'").count() == 1
