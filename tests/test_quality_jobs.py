"""Data-quality, message and approximate jobs: SQL agreement and stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.functions.messages import encode_value, parse_value
from reelrank.plans import quality_jobs as jobs
from reelrank.plans import quality_sql as sql

from .conftest import assert_same_rows, dataset, duck_for

CASES = [
    (jobs.validate_ratings, sql.VALIDATE_RATINGS_SQL),
    (jobs.latest_rating_per_pair, sql.LATEST_RATING_PER_PAIR_SQL),
    (jobs.orphan_movie_references, sql.ORPHAN_MOVIE_REFERENCES_SQL),
    (jobs.encode_rating_messages, sql.ENCODE_RATING_MESSAGES_SQL),
    (jobs.replay_holdout_messages, sql.REPLAY_HOLDOUT_MESSAGES_SQL),
    (jobs.parse_messages, sql.PARSE_MESSAGES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data, job, statement):
    base = dataset(data)
    assert_same_rows(job(spark, base), duck_for(base), statement)


def test_message_round_trip_and_odd_values(spark):
    rows = [(1, 2, 4.0), (10596580, 185867, 3.5), (7, 8, -1.0), (7, 8, 45.0), (7, None, 3.0),
            (None, 8, 3.0), (7, 8, None), (12345678901, 3, 0.5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    out = df.select("*", encode_value(F.col("user_id"), F.col("movie_id"), F.col("rating")).alias("v"))
    out = out.select("*", parse_value(F.col("v")).alias("p")).collect()
    for r in out:
        if None in (r["user_id"], r["movie_id"], r["rating"]):
            assert r["v"] is None and r["p"] is None
        else:
            assert (r["p"]["user_id"], r["p"]["movie_id"], r["p"]["rating"]) == (
                r["user_id"], r["movie_id"], r["rating"])
    assert [r["v"] for r in out][:4] == ["1|2|4.0", "10596580|185867|3.5", "7|8|-1.0", "7|8|45.0"]


@pytest.mark.parametrize("text,ok", [
    ("123|45|3.5", True), (" 123 | 45 | 3.5 ", True), ("bad", False), ("", False), (None, False),
    ("1|2", False), ("1|2|3|4", False), ("1,2,3.5", False), ("1|x|3.5", False),
    ("1|2|NaN", False), ("1|2|Infinity", False), ("1|2|4.5d", False), ("12345678901|2|3", True),
    ("\t1|2|3", False), ("1|2|\t3", False), ("+1|-2|+3.", True),
])
def test_parse_value_rules(spark, text, ok):
    # Message texts made up for the test.
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(parse_value(F.col("v")).alias("p")).first()["p"]
    assert (got is not None) == ok


def test_merge_is_order_free_and_rerun_safe(spark, scratch_root):
    rows = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (1, 10, 4.0, 200), (1, 10, 2.0, 200),
            (2, 10, 1.0, 50), (2, 11, None, 60)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    path = f"{scratch_root}/latest"
    jobs.merge_latest_ratings(df.where("ts >= 200"), path, "b2")
    jobs.merge_latest_ratings(df.where("ts < 200"), path, "b1")
    jobs.merge_latest_ratings(df.where("ts < 200"), path, "b1")
    got = {(r.user_id, r.movie_id): (r.rating, r.ts, r.n_rows)
           for r in jobs.read_latest_ratings(spark, path).collect()}
    assert got == {(1, 10): (4.0, 200, 4), (2, 10): (1.0, 50, 1)}


def _exact(base, statement):
    con = duck_for(base)
    return con.execute(statement).fetchall()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_raters_within_bound(spark, data):
    base = dataset(data)
    exact = dict(_exact(base, """SELECT movie_id, count(DISTINCT user_id) FROM ratings
        WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""))
    got = {r.movie_id: r.n_users_est for r in jobs.approx_distinct_raters(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] + 2 for m in exact)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_top_movies_within_bound(spark, data):
    base = dataset(data)
    exact = dict(_exact(base, """SELECT movie_id, count(*) FROM ratings
        WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""))
    n = sum(exact.values())
    got = {r.movie_id: r.n_est for r in jobs.approx_top_movies(spark, base).collect()}
    assert 4217 in got
    assert all(m in got for m, c in exact.items() if c >= 0.01 * n)
    assert all(exact[m] >= 0.005 * n and abs(c - exact[m]) <= 0.001 * n for m, c in got.items())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_split_cutoff_within_bound(spark, data):
    base = dataset(data)
    con = duck_for(base)
    con.execute("""CREATE TABLE u AS SELECT ts FROM ratings
        WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL""")
    n = con.execute("SELECT count(*) FROM u").fetchall()[0][0]
    row = jobs.approx_split_cutoff(spark, base).first()
    before = con.execute(f"SELECT count(*) FROM u WHERE ts < {row.cutoff_ts}").fetchall()[0][0]
    assert (row.n_train, row.n_train + row.n_test) == (before, n)
    if abs(row.n_train - 0.6 * n) > 0.005 * n:
        at_rank = con.execute(
            f"SELECT ts FROM u ORDER BY ts LIMIT 1 OFFSET {int(0.6 * n)}").fetchall()[0][0]
        assert row.cutoff_ts == at_rank


def test_user_id_index_is_dense_stable_and_extendable(spark, scratch_root):
    base = dataset("odd")
    first = jobs.user_id_index(spark, base, out_path=f"{scratch_root}/idx")
    rows = first.collect()
    idx = sorted(r.idx for r in rows)
    assert idx == list(range(len(rows)))
    again = {r.user_id: r.idx for r in jobs.user_id_index(spark, base).collect()}
    assert again == {r.user_id: r.idx for r in rows}
    old = spark.read.parquet(f"{scratch_root}/idx")
    kept = old.where(F.col("idx") < len(rows) // 2)
    kept.write.mode("overwrite").parquet(f"{scratch_root}/idx_half")
    extended = {r.user_id: r.idx for r in
                jobs.user_id_index(spark, base, existing_path=f"{scratch_root}/idx_half").collect()}
    assert sorted(extended.values()) == list(range(len(rows)))
    assert all(extended[r.user_id] == r.idx for r in kept.collect())


def test_user_id_index_extends_its_table_in_place(spark, scratch_root):
    base = dataset("odd")
    full = {r.user_id: r.idx for r in jobs.user_id_index(spark, base).collect()}
    path = f"{scratch_root}/idx_in_place"
    old = spark.createDataFrame(sorted(full.items())[:10], "user_id bigint, idx int")
    shuffled = [(u, 9 - i) for i, (u, _) in enumerate(sorted(full.items())[:10])]
    spark.createDataFrame(shuffled, "user_id bigint, idx int").write.parquet(path)
    grown = {r.user_id: r.idx for r in
             jobs.user_id_index(spark, base, existing_path=path, out_path=path).collect()}
    assert len(grown) == len(full) and sorted(grown.values()) == list(range(len(full)))
    assert all(grown[u] == i for u, i in shuffled)
    assert old.count() == 10
