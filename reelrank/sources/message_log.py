"""The rating-request message log as a stream source.

Records carry ``topic``, ``shard`` and ``seq`` (the position within the topic's
shard), a key and a text value, the producer's ``created_at`` and the log's
``logged_at``. Two transports are supported:

- a Kafka topic list, through Spark's Kafka source (shard = partition,
  seq = offset, logged_at = the record timestamp); the connector must be on the
  classpath;
- a folder of Parquet files with the log's columns, read as a file stream, new
  files being picked up as they land.

Progress is kept by Structured Streaming in the writer's checkpoint folder, so
a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

REQUEST_TOPICS = "rating-requests,rating-requests-retry"


def _topics(topics: str | list[str]) -> list[str]:
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t.strip()]


def read_log_folder(spark: SparkSession, path: str, topics: str | list[str] = REQUEST_TOPICS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of log records from a folder of Parquet files, restricted to ``topics``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("topic").isin(_topics(topics)))


def read_kafka(spark: SparkSession, bootstrap_servers: str,
               topics: str | list[str] = REQUEST_TOPICS,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream of log records from Kafka topics, with the log's column names."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(_topics(topics)))
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic",
        F.col("partition").alias("shard"),
        F.col("offset").alias("seq"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("created_at"),
        F.col("timestamp").alias("logged_at"),
    )


def read_log_table(spark: SparkSession, path: str,
                   topics: str | list[str] = REQUEST_TOPICS) -> DataFrame:
    """The same records as a batch DataFrame, for backfills and checks."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).where(F.col("topic").isin(_topics(topics)))


def write_log(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a log folder, ordered by (logged_at, topic, shard, seq) within files."""
    (records.select(*LOG_SCHEMA.fieldNames())
     .sortWithinPartitions("logged_at", "topic", "shard", "seq")
     .write.mode(mode).parquet(path))
