"""Positions and running totals over a whole table, from per-partition totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import pinned

_ROW = (1 << 33) - 1  # the bits of monotonically_increasing_id that count rows in a partition


def with_positions(df: DataFrame, order: list[str | Column], group: str | None = None) -> DataFrame:
    """``df`` sorted by ``order`` (within ``group``), plus ``position`` (from 0 in each group)
    and ``part``, the partition that holds the row.

    The rows are range-partitioned and sorted, then pinned, so a row's place in its partition
    is settled. Partitions are counted, and each row's position is what the partitions before
    its own hold plus its place. Equal rows may land anywhere among themselves, so a row that is
    repeated without end still spreads over partitions."""
    keys = ([group] if group else []) + order
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = pinned(tied.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").drop("_tie"))
    placed = placed.withColumn("_id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("_id", 33))
    key = F.col(group) if group else F.lit(None).cast("string")
    # One row per partition and group in it: as many as there are partitions and groups.
    counts = (placed.groupBy("part", key.alias("_group"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.col("_id").bitwiseAND(F.lit(_ROW))).alias("first")))
    before = (counts.withColumn("offset", F.sum("n").over(Window.partitionBy("_group").orderBy("part")) - F.col("n") - F.col("first"))
              .select(F.col("part").alias("_part"), "_group", "offset"))
    return (placed.join(F.broadcast(before), (F.col("part") == F.col("_part")) & key.eqNullSafe(F.col("_group")))
            .withColumn("position", F.col("_id").bitwiseAND(F.lit(_ROW)) + F.col("offset"))
            .drop("_id", "_part", "_group", "offset"))
