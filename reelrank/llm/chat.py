"""Chat logs to training texts: cumulative snapshots collapsed, then rendered with turn marks.

A chat client logs the whole conversation again after each turn, so one conversation
leaves many rows that are beginnings of one another. Every turn gets a rolling hash of
the conversation up to it. A conversation whose last hash is an inner hash of another is
a beginning of that longer one and is left out by an anti-join; of equal conversations
the smallest conv_id stays. Equal conversations are first reduced to one row, so a
conversation that was logged by everybody is a single key in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import pinned, table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
HASHES = ["h", "h2"]


def _hashed(turns: DataFrame) -> DataFrame:
    """Per turn: its number ``k`` (from 1), the 128-bit hash of all turns so far, and whether it is the last."""
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.withColumn("k", F.row_number().over(so_far))
            .select("conv_id", "k", F.lead("k").over(so_far.orderBy("k")).isNull().alias("last"),
                    # Each turn is hashed with its number, so an exclusive-or over them keeps their order.
                    F.bit_xor(F.xxhash64("k", "role", "text")).over(so_far.orderBy("k")).alias("h"),
                    F.bit_xor(F.xxhash64("text", "role", "k")).over(so_far.orderBy("k")).alias("h2")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that are no beginning of a longer one."""
    hashed = pinned(_hashed(turns))
    whole = (hashed.where("last").groupBy(*HASHES)
             .agg(F.min("conv_id").alias("conv_id"), F.max("k").alias("n_turns"), F.count(F.lit(1)).alias("n_copies")))
    inner = hashed.where("not last").select(*HASHES).distinct()
    return whole.join(inner, HASHES, "left_anti").drop(*HASHES)


def _plain(text: Column) -> Column:
    """``text`` with turn marks broken up, so that a turn cannot pose as several."""
    return F.replace(F.replace(text, F.lit(TURN_START), F.lit("< |im_start|>")), F.lit(TURN_END), F.lit("< |im_end|>"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies, text) per maximal conversation of (conv_id, turn, role, text).

    Exactly repeated rows are one turn; turns of one number follow each other by role and text.
    A missing role or text is empty; rows without a conv_id form one conversation."""
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).distinct()
    chosen = maximal_conversations(turns).withColumnRenamed("conv_id", "_id")
    return (turns.join(chosen, F.col("conv_id").eqNullSafe(F.col("_id")))
            .groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .withColumn("text", F.array_join(F.transform("turns", lambda t: F.concat(
                F.lit(TURN_START), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(TURN_END + "\n"))), ""))
            .drop("turns"))


def format_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render_conversations(table(spark, base, "conversations"))
