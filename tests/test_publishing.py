"""Publishing to the serving store, and messages that look almost valid."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from reelrank.functions.messages import parse_value
from reelrank.operators import als
from reelrank.plans import publish_jobs
from reelrank.sources import tables

from .conftest import dataset


@pytest.fixture
def store(spark, tmp_path):
    """A store with one earlier version, its vectors made up for the test."""
    for name in ("user", "movie"):
        (spark.createDataFrame([(1, [0.5], 1)], f"{name}_id long, features array<float>, model_version int")
         .write.partitionBy("model_version").parquet(str(tmp_path / f"{name}_factors")))
    (spark.createDataFrame([(1, dt.datetime(2026, 1, 1), None, 1, 0.1, 2)], publish_jobs.REGISTRY_SCHEMA)
     .write.parquet(str(tmp_path / "model_versions")))
    return f"file://{tmp_path}"


def test_publishing_appends_a_version_and_a_rerun_keeps_it(spark, store, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        before = tables.model_versions(spark, store)  # as a serving batch that started earlier reads it
        first = publish_jobs.publish_model_version(spark, dataset("sf0.001"), store).collect()
        assert before.count() == 1
        assert publish_jobs.publish_model_version(spark, dataset("sf0.001"), store).collect() == first
    finally:
        monkeypatch.undo()
        time.tzset()
    versions = tables.model_versions(spark, store)
    assert sorted(r["model_version"] for r in versions.collect()) == [1, 2]
    age = versions.where("model_version = 2").select(F.unix_timestamp(F.current_timestamp()) - F.unix_timestamp("published_at")).first()[0]
    assert 0 <= age < 600


def test_block_count_is_a_parameter_and_saved_with_the_model(spark, tmp_path):
    ratings = spark.createDataFrame([(u, m, float(u * m % 5 + 1)) for u in range(30) for m in range(9)], "user_id long, movie_id long, rating double")
    models = [als.fit_als(ratings.repartition(n), 2, 0.1) for n in (1, 7)]
    assert [m.model._java_obj.parent().getNumUserBlocks() for m in models] == [als.BLOCKS] * 2
    path = als.save_model(models[0], str(tmp_path))
    assert als.load_model(spark, path).blocks == als.BLOCKS


@pytest.mark.parametrize("value", ["1|2|3.5\n", "1\n|2|3.5", "1|2\n|3.5", "1|2|3.5\r", "1\r|2|3.5"])
def test_a_line_break_in_a_field_is_malformed(spark, value):
    rows = spark.createDataFrame([(value,), (" 1| 2 |3.5 ",)], "v string")
    assert [r["p"] is None for r in rows.select(parse_value(F.col("v")).alias("p")).collect()] == [True, False]
