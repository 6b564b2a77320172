"""The training and test slices every downstream job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.split import Split, find_split_point, first_rows, label_rows, rest_rows
from ..sources import tables

TRAIN_FRACTION = 0.6


def time_split(spark: SparkSession, base: str, fraction: float = TRAIN_FRACTION) -> Split:
    """Usable ratings of ``base`` split by time into training and test.

    Of ratings stored by month, each slice reads only the months on its side of the cut."""
    usable = tables.usable_ratings(spark, base)
    point = find_split_point(usable, fraction)
    cut = point.key and point.key[0]
    return Split(point, first_rows(tables.usable_ratings(spark, base, until=cut), point),
                 rest_rows(tables.usable_ratings(spark, base, since=cut), point), label_rows(usable, point))


def train_rows(spark: SparkSession, base: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return time_split(spark, base, fraction).train


def test_rows(spark: SparkSession, base: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return time_split(spark, base, fraction).test
