"""Consecutive numbering: message positions and dense 32-bit id indexes.

Global consecutive numbers cannot come from a window without funnelling every
row through one task. Instead the rows are range-partitioned by their order and
sorted within partitions (a distributed sort; a tie-breaker spreads equal rows over
partitions), the result is checkpointed in the shared folder so partition
contents cannot change between passes, each partition's rows are counted (one
small row per partition), and every row's number is its partition's offset plus
its place in the partition. All of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import storage_root

INT32_MAX = 2**31 - 1


def _pin(df: DataFrame) -> DataFrame:
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position",
                   start: int = 0) -> DataFrame:
    """``df`` plus a consecutive ``name`` (from ``start``) following ``order``.

    The range partition count follows ``spark.sql.shuffle.partitions``; the per-partition
    offsets (one row per partition) are broadcast back to the rows."""
    spark = df.sparkSession
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = _pin(tied.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie"))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = sorted((r["_pid"], r["n"], r["first"]) for r in tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect())
    rows, total = [], start
    for pid, n, first in sizes:
        rows.append((pid, total, first))
        total += n
    offsets = spark.createDataFrame(rows, "_pid int, _offset bigint, _first bigint")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_mid", "_offset", "_first"))


def extend_index(ids: DataFrame, existing: DataFrame | None = None, id_col: str = "user_id",
                 idx_col: str = "idx") -> DataFrame:
    """Dense int indexes for the distinct ids of ``ids``.

    Ids already in ``existing`` keep their index; new ids take the next free values
    in ascending id order, so the same input always gives the same mapping."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    start = 0
    if existing is not None:
        distinct = distinct.join(existing.select(id_col), id_col, "left_anti")
        top = existing.agg(F.max(idx_col).alias("m")).first()["m"]
        start = 0 if top is None else int(top) + 1
    fresh = with_positions(distinct, [id_col], idx_col, start)
    fresh = fresh.select(id_col, F.col(idx_col).cast("int").alias(idx_col))
    if existing is None:
        return fresh
    return existing.select(id_col, F.col(idx_col).cast("int")).unionByName(fresh)


def new_index_rows(ids: DataFrame, existing: DataFrame, id_col: str = "user_id",
                   idx_col: str = "idx") -> DataFrame:
    """Only the rows ``extend_index`` adds to ``existing``: new ids with the next free indexes."""
    full = extend_index(ids, existing, id_col, idx_col)
    top = existing.agg(F.max(idx_col).alias("m")).first()["m"]
    return full.where(F.col(idx_col) > F.lit(-1 if top is None else int(top)))


def check_fits_int32(index: DataFrame, idx_col: str = "idx") -> None:
    top = index.agg(F.max(idx_col).alias("m")).first()["m"]
    if top is not None and top > INT32_MAX:
        raise OverflowError("more ids than a 32-bit index can hold")
