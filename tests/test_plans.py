"""Physical plans: built-in expressions only, and no single task over the whole ratings table."""

from __future__ import annotations

import re

import pytest

from reelrank.plans import ratings_jobs

from .conftest import dataset


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_is_filters_only(spark):
    plan = _plan(ratings_jobs.split_ratings_by_time(spark, dataset("sf0.01")))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), IsNotNull(ts)" in plan or \
        "IsNotNull(ts)" in plan


def _depth(line: str) -> int:
    m = re.search(r"[+:]- ", line)
    return m.start() if m else (0 if line and not line.startswith(" ") else len(line) - len(line.lstrip()))


REDUCING = re.compile(r"HashAggregate|TakeOrderedAndProject|Limit|SortAggregate|ObjectHashAggregate")
