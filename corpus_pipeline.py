"""The corpus pipeline: from raw documents to token ids in mixed order.

Each stage takes (spark, docs, base), where ``docs`` has the columns of the table
``documents`` and ``base`` is the folder of the tables, and returns what it keeps.
``run`` writes each stage's result as Parquet in the shared checkpoint folder and reads
it back for the next, so that a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import line_dedup, mixing, pieces, quality_rules, simhash
from reelrank.llm.common import new_folder, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out what the quality rules reject."""
    return quality_rules.keep_good(docs, table(spark, base, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Removes lines that many documents share; ``n_chars`` follows the text."""
    return line_dedup.clean_documents(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Puts the documents in the order in which sources alternate by weight."""
    return mixing.in_mixed_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Adds the token ids of every text and ``mix_place``, which rises in the order of the mix.

    ``docs`` must be read from the files that hold the mix: the number in a file's name and
    the row's index in it are its place. The result is in that order too."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = docs.withColumn("mix_place", F.shiftleft(part, 40) + F.col("_metadata.row_index"))
    return pieces.encode_texts(placed, order="mix_place")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents`` under ``base``."""
    docs = table(spark, base, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
