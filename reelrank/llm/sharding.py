"""Contiguous shards of nearly equal byte size.

Documents keep the order of their ids. Every partition's bytes are totalled and the
totals summed up in order; with them each document knows how many bytes come before it
in the whole corpus, and shards are cut where that running sum passes equal targets.
A document belongs to the shard that its middle byte falls into, so a shard is off its
target by less than its first and last document, and no shard is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import boxed, pinned, table
from reelrank.llm.running import with_positions

SHARDS = 40
ROW_BYTES = 16  # what a stored row costs beside its text
BLOCK_ROWS = 1024


def assign_shards(sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``sized`` (doc_id, size, any other columns) plus ``shard`` (from 0) and ``slot``, the
    gapless place in it.

    Missing doc_ids come first; rows with equal doc_ids follow one another. An empty table
    gives an empty result, and a document larger than a target leaves shards empty."""
    sized = sized.drop("shard", "slot")
    placed = with_positions(boxed(sized, "doc_id", "size"), ["doc_id", "size"])
    placed = pinned(placed.withColumn("_block", F.floor(F.col("position") / BLOCK_ROWS)))
    # Sums of short blocks, so that no window spans more than one block of rows.
    blocks = placed.groupBy("part", "_block").agg(F.sum("size").alias("bytes"))
    parts = blocks.groupBy("part").agg(F.sum("bytes").alias("bytes"))
    part_start = parts.select("part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("_part_start"),
                              F.sum("bytes").over(Window.partitionBy()).alias("_total"))
    block_start = (blocks.join(F.broadcast(part_start), "part")
                   .withColumn("_start", F.col("_part_start") - F.col("bytes")
                               + F.sum("bytes").over(Window.partitionBy("part").orderBy("_block")))
                   .select("part", "_block", "_start", "_total"))
    in_block = Window.partitionBy("part", "_block").orderBy("position")
    cut = (placed.withColumn("_run", F.sum("size").over(in_block))
           .join(block_start, ["part", "_block"])
           .withColumn("_middle", F.col("_start") + F.col("_run") - F.col("size") / 2)
           .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("_middle") * shards / F.col("_total"))).cast("int")))
    cut = pinned(cut.drop("_start", "_run", "_middle", "_total", "_block", "part"))
    firsts = cut.groupBy("shard").agg(F.min("position").alias("_first"))
    return (cut.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("position") - F.col("_first"))
            .select("_row.*", "shard", "slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Writes ``docs`` (unique doc_ids) as one folder ``shard=N`` per shard, rows in slot order.

    Each shard is written by several tasks, each taking a stretch of its slots."""
    placed = docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot, with its size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return assign_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
