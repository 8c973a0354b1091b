"""The message topic: Kafka records as landed rows, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsbeat.functions.text import decode_utf8
from newsbeat.sources.tables import read_table, stream_glob, table_path

# Spark's Kafka source columns; the landed table has the same schema.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_KEY = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed message records as a batch DataFrame."""
    return read_table(spark, data_dir, "messages")


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files (a folder, a glob or one file) as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def read_landed_stream(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return read_message_stream(spark, table_path(data_dir, "messages"), max_files_per_trigger)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the live topic (needs the spark-sql-kafka connector).

    The start offset is a parameter and the stream is meant to run on a stable
    checkpoint, so a restart resumes where the last run stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): landed copies count once.

    The landing guarantees that rows equal in (topic, partition, offset) are
    identical copies, so a plain ``distinct`` over the selected columns is the
    same as deduplicating on the key.  It plans as a hash aggregate with a
    map-side combine, where a key-only deduplication keeping other columns
    would need a sort-based aggregate (its buffers are not fixed-width).
    Select only the columns a job needs before calling this; streaming
    inputs deduplicate on the key with state instead.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_KEY)
    return df.distinct()


def with_text(df: DataFrame, name: str = "text") -> DataFrame:
    """Add the decoded message text (invalid UTF-8 as U+FFFD, null kept)."""
    return df.withColumn(name, decode_utf8("value"))


def decode_messages(df: DataFrame) -> DataFrame:
    """Record text with its time and position; key bytes and time type dropped."""
    return df.select(decode_utf8("value").alias("text"), "timestamp", "topic",
                     "partition", "offset")


def record_id(topic: str = "topic", partition: str = "partition",
              offset: str = "offset") -> F.Column:
    """Stable id of a record: equal for equal positions, distinct otherwise."""
    return F.sha2(F.to_json(F.struct(F.col(topic).alias("t"), F.col(partition).alias("p"),
                                     F.col(offset).alias("o"))), 256)
