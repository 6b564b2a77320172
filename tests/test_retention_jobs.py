"""Inactive users are erased from every table, and nobody else is touched."""

from __future__ import annotations

import pytest

from reelrank.plans import retention_jobs as jobs
from reelrank.plans.retention_sql import ERASE_INACTIVE_USERS_SQL
from reelrank.sources import tables

from .conftest import assert_same_rows, dataset, duck_for, rows_of_spark


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_inactive_users_match_sql(spark, data):
    base = dataset(data)
    assert_same_rows(jobs.inactive_users(spark, base), duck_for(base), ERASE_INACTIVE_USERS_SQL)


def test_erased_users_are_gone_and_a_second_run_erases_nobody(spark):
    base, database = dataset("odd"), "reelrank_test_retention"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables.publish_table(tables.read_table(spark, base, "rating_messages"), f"{database}.rating_messages")
    report = jobs.erase_inactive_users(spark, base, database)
    assert report.count() > 0 and rows_of_spark(report) == rows_of_spark(spark.table(f"{database}.erased_users"))
    gone = {r.user_id for r in report.collect()}
    for name, count in jobs.ERASED_FROM.items():
        before = tables.read_table(spark, base, name)
        kept = before.where(~before.user_id.isin(gone))
        assert rows_of_spark(spark.table(f"{database}.{name}").select(kept.columns)) == rows_of_spark(kept)
        assert before.count() - kept.count() == report.agg({count: "sum"}).first()[0]
    assert jobs.erase_inactive_users(spark, f"catalog:{database}", database).count() == 0
    assert spark.table(f"{database}.ratings").count() > 0
