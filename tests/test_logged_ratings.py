"""Ratings from the request log reach the stored ratings and the published model."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators.factors import latest_version
from reelrank.plans import publish_jobs, quality_sql, stream_jobs
from reelrank.sources import message_log, tables

from .conftest import assert_same_rows, dataset, duck_for


def log_parts(spark, base):
    """The log in two halves, the later one first."""
    records = tables.read_table(spark, base, "rating_messages")
    return [records.where(F.col("seq") % 2 == half) for half in (1, 0)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_log_in_parts_and_twice_merges_to_the_same_ratings(spark, scratch_root, data):
    base, log, out = dataset(data), f"{scratch_root}/merge-{data}/log", f"{scratch_root}/merge-{data}/out"
    first, second = log_parts(spark, base)
    message_log.write_log(first, log)
    stream_jobs.merge_logged_ratings(spark, base, log, out)
    message_log.write_log(second.unionByName(first), log)
    merged = stream_jobs.merge_logged_ratings(spark, base, log, out)
    assert_same_rows(merged, duck_for(base), quality_sql.MERGE_LOGGED_RATINGS_SQL)
    reasons = {r["status"] for r in spark.read.parquet(f"{out}/rejected").select("status").distinct().collect()}
    assert "malformed" in reasons and "ok" not in reasons


def test_new_users_get_the_least_squares_vector_and_are_served(spark, scratch_root):
    base, store = dataset("sf0.01"), f"{scratch_root}/fold-in/store"
    for name in ("user_factors", "movie_factors"):
        tables.read_table(spark, base, name).write.partitionBy("model_version").parquet(f"{store}/{name}")
    tables.model_versions(spark, base).write.parquet(f"{store}/model_versions")
    log = f"{scratch_root}/fold-in/log"
    message_log.write_log(tables.read_table(spark, base, "rating_messages"), log)
    before = tables.user_factors(spark, store).count()
    found = stream_jobs.fold_in_new_users(spark, base, store, log, f"{scratch_root}/fold-in/out").collect()

    version = latest_version(tables.model_versions(spark, base))
    lam = tables.model_versions(spark, base).where(F.col("model_version") == version).first()["reg_param"]
    of = lambda rows, key: {r[key]: np.array(r["features"], dtype=float) for r in rows.where(F.col("model_version") == version).collect()}
    users, movies = of(tables.user_factors(spark, base), "user_id"), of(tables.movie_factors(spark, base), "movie_id")
    rated = defaultdict(list)
    for user, movie, rating, *_ in duck_for(base).execute(quality_sql.MERGE_LOGGED_RATINGS_SQL).fetchall():
        if user not in users and movie in movies:
            rated[user].append((movies[movie], rating))
    assert len(found) == len(rated) > 0
    for row in found:
        m, r = (np.array(x) for x in zip(*rated[row["user_id"]]))
        want = np.linalg.solve(m.T @ m + lam * len(r) * np.eye(m.shape[1]), m.T @ r)
        assert row["n_ratings"] == len(r)
        assert np.allclose(row["features"], want, rtol=1e-6, atol=1e-9)

    assert tables.user_factors(spark, store).count() == before + len(found)
    again = stream_jobs.fold_in_new_users(spark, base, store, log, f"{scratch_root}/fold-in/out")
    assert again.count() == 0


def test_a_running_stream_serves_users_folded_in_a_moment_before(spark, scratch_root):
    # Made-up tables: user 3 has no training rating and no vector when the stream starts.
    at, day = f"{scratch_root}/live", dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    base, store, log = f"{at}/base", f"{at}/store", f"{at}/log"
    ratings = spark.createDataFrame([(u, m, 4.0, 100 + m) for u in (1, 2) for m in (1, 2)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(m, f"Title {m}", "Drama") for m in (1, 2)], "movie_id long, title string, genres string")
    ratings.write.parquet(f"{base}/ratings")
    movies.write.parquet(f"{base}/movies")
    users = spark.createDataFrame([(u, [1.0]) for u in (1, 2)], "user_id long, features array<float>")
    vectors = spark.createDataFrame([(m, [float(m)]) for m in (1, 2)], "movie_id long, features array<float>")

    def publish(version):
        publish_jobs.publish_version(spark, store, (version, day + dt.timedelta(hours=version), day, 1, 0.1, 1), users, vectors, ratings, movies)

    def ask(seq):
        message_log.write_log(spark.createDataFrame([("rating-requests", 0, seq, "3", "3|1|4.0", day, day + dt.timedelta(hours=1 + seq / 10))],
                                                    message_log.LOG_SCHEMA).coalesce(1), log)

    publish(1)
    ask(1)
    query, inputs = stream_jobs.start_request_serving(spark, base, log, f"{at}/out", trigger="1 second", store=store)
    try:
        query.processAllAvailable()
        assert stream_jobs.fold_in_new_users(spark, base, store, log, f"{at}/fold").count() == 1
        ask(2)
        query.processAllAvailable()
        # The user's ratings reach the training slice with the next version, but version 1 still answers.
        spark.createDataFrame([(3, 1, 4.0, 50)], ratings.schema).write.mode("append").parquet(f"{base}/ratings")
        publish(2)
        ask(3)
        query.processAllAvailable()
    finally:
        query.stop()
        inputs.release()
    answers = spark.read.parquet(f"{at}/out/rows").orderBy("seq", "rank").collect()
    assert [(r["seq"], r["source"], r["model_version"], r["movie_id"]) for r in answers] == [
        (1, "popular", None, 1), *[(seq, "model", 1, m) for seq in (2, 3) for m in (2, 1)]]
