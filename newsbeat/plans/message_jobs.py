"""Jobs over the landed message topic: decoding, validation, volumes and term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions.time import utc_day
from newsbeat.operators import monitoring as M
from newsbeat.operators import terms as TR
from newsbeat.operators import vectorize as V
from newsbeat.plans.bundle import load_vectorizer
from newsbeat.session import fresh_dir
from newsbeat.sinks.topic import append_lines
from newsbeat.sources.messages import MESSAGE_SCHEMA, RECORD_KEY, distinct_records
from newsbeat.sources.messages import decode_messages as decode
from newsbeat.sources.messages import read_messages
from newsbeat.sources.tables import table_path


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text, timestamp, topic, partition, offset) for every landed row."""
    landed = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "messages"))
    return decode(landed)


def keyword_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct texts and blank records per (keyword, UTC day)."""
    return M.keyword_volume_daily(read_messages(spark, data_dir))


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct texts per (keyword, UTC day), without a record shuffle."""
    return M.approx_distinct_texts(read_messages(spark, data_dir))


def message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact records and approximate median and 95th-percentile text length per keyword."""
    return M.message_length_quantiles(read_messages(spark, data_dir))


def repost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts published at least twice under one keyword, with copies and first and last times."""
    return M.repost_counts(read_messages(spark, data_dir))


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct offsets, offset range and time range per topic partition."""
    return M.partition_summary(read_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing between each partition's first and last landed offset."""
    return M.offset_gaps(read_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than an hour behind the latest timestamp of an earlier offset in their partition."""
    return M.late_messages(read_messages(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record positions landed more than once, with copy counts and whether the copies agree."""
    return M.duplicate_records(read_messages(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """(topic, partition, offset, reason) per record; records other than ok are also
    appended, whole and with their reason, to a quarantine table."""
    messages = read_messages(spark, data_dir)
    checked = M.quarantine_messages(messages)
    target = quarantine_path or fresh_dir(spark, "message-quarantine")
    messages.withColumn("reason", M.quarantine_reason()).where(F.col("reason") != "ok").distinct().write.mode("append").parquet(target)
    return checked


def strip_source_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source tag, fetcher name and body text of every record."""
    return M.strip_source_tag(read_messages(spark, data_dir))


def source_mix_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (keyword, source tag); untagged records have a null source."""
    return M.source_mix_per_key(read_messages(spark, data_dir))


def top_terms_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent content terms of each keyword's records."""
    return TR.top_terms_per_key(read_messages(spark, data_dir))


def trending_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten terms whose counts rose most against the previous day."""
    return TR.trending_terms_daily(read_messages(spark, data_dir))


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate twenty most frequent terms over all records, in one pass."""
    return TR.approx_heavy_terms(read_messages(spark, data_dir))


def write_lines(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """'Printer: ' lines for every landed row with a value, appended to a text folder."""
    lines = M.write_lines(read_messages(spark, data_dir))
    append_lines(lines, lines_path or fresh_dir(spark, "printer-lines"))
    return lines


def vocabulary_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how many tokens of the messages the topic model's vocabulary knows.

    Records without any known term are counted apart: their category rests on
    nothing they say, and when they become more, the model is due for retraining.
    """
    terms = V.count_terms(decode_messages(spark, data_dir), load_vectorizer(spark, data_dir))
    records = distinct_records(terms.select(*RECORD_KEY, utc_day("timestamp").alias("day"), "tokens", "known_tokens"))
    return records.groupBy("day").agg(
        F.count("*").alias("records"), F.sum("tokens").alias("tokens"), F.sum("known_tokens").alias("known_tokens"),
        F.count_if(F.col("known_tokens") == 0).alias("unknown_records"))
