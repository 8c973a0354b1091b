"""Monitoring of the landed message topic: volumes, gaps, lateness, copies.

Ordered scans within a topic partition (gaps, lateness) are done in offset
blocks: each block is ordered on its own, and a short per-partition pass over
block summaries carries state across blocks.  No task ever holds a whole
topic partition, even when one keyword sends a third of all records to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.time import utc_day
from newsbeat.functions.text import (TAG_PATTERN, code_points, decode_utf8, has_no_visible_char,
                                     is_blank, normalize_keyword, tag_body, tag_name, tag_source)
from newsbeat.sources.messages import RECORD_KEY, distinct_records

# Offsets per ordering block: bounds the rows one window task sorts, while
# keeping the per-partition pass over block summaries short.
OFFSET_BLOCK = 1 << 20
HOUR_MICROS = 3_600_000_000


def keyword_day_records(messages: DataFrame, with_text: bool = True) -> DataFrame:
    """Distinct records with keyword, UTC day, timestamp (and decoded text)."""
    cols = [*RECORD_KEY, "key", "timestamp"] + (["value"] if with_text else [])
    rec = distinct_records(messages.select(*cols))
    out = rec.select(*RECORD_KEY, normalize_keyword("key").alias("keyword"),
                     utc_day("timestamp").alias("day"), "timestamp",
                     *([decode_utf8("value").alias("text")] if with_text else []))
    return out


def keyword_volume_daily(messages: DataFrame) -> DataFrame:
    """Records, distinct texts and blank records per (keyword, day).

    Record counts deduplicate only (position, keyword, day, blank flag), so
    the text is not shuffled for them; distinct texts need no record
    deduplication at all (copies repeat a text), so the text is shuffled
    once, partially aggregated per (keyword, day, text), which also spreads
    a hot keyword over many tasks.
    """
    keyword = normalize_keyword("key").alias("keyword")
    day = utc_day("timestamp").alias("day")
    text = decode_utf8("value")
    per_record = (distinct_records(messages.select(*RECORD_KEY, keyword, day,
                                                   has_no_visible_text(text).alias("blank")))
                  .groupBy("keyword", "day")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.sum(F.col("blank").cast("long")).alias("blank_records")))
    per_text = (messages.select(keyword, day, text.alias("text")).where(F.col("text").isNotNull())
                .groupBy("keyword", "day", "text").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("distinct_texts"))
                .withColumnRenamed("keyword", "t_keyword").withColumnRenamed("day", "t_day"))
    joined = per_record.join(per_text, (F.col("keyword").eqNullSafe(F.col("t_keyword")))
                             & (F.col("day") == F.col("t_day")), "left")
    return joined.select("keyword", "day", "records",
                         F.coalesce("distinct_texts", F.lit(0)).cast("long").alias("distinct_texts"),
                         "blank_records")


def has_no_visible_text(text: str | Column) -> Column:
    """Null or no character above U+0020."""
    return has_no_visible_char(text)


def approx_distinct_texts(messages: DataFrame, lg_nominal: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct texts per (keyword, day).

    A theta sketch keeps up to 2^lg_nominal hashed values, so it counts
    exactly below that many distinct texts and has a relative standard error
    of about 1/sqrt(2^lg_nominal) (0.8% at the default) above it.  Landed
    copies do not change a distinct count, so no record shuffle is needed:
    sketches are built per map task and merged per group.
    """
    # The sketch ignores empty strings, so every text gets a one-character
    # prefix; the mapping is injective and keeps nulls null.
    rows = messages.select(normalize_keyword("key").alias("keyword"),
                           utc_day("timestamp").alias("day"),
                           F.concat(F.lit("t"), decode_utf8("value")).alias("text"))
    return (rows.groupBy("keyword", "day")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("text", lg_nominal))
                 .cast("double").alias("distinct_texts")))


def message_length_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact record count and approximate p50, p95 of text length per keyword.

    Lengths are computed before deduplication, so only (position, keyword,
    length) is shuffled, never the text.
    """
    rec = distinct_records(messages.where(F.col("value").isNotNull())
                           .select(*RECORD_KEY, normalize_keyword("key").alias("keyword"),
                                   code_points(decode_utf8("value")).alias("length")))
    return (rec.groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.percentile_approx("length", [0.5, 0.95], accuracy).alias("q"))
            .select("keyword", "records", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95")))


def repost_counts(messages: DataFrame) -> DataFrame:
    """(keyword, text) published at least twice, with copies and first/last time."""
    rec = keyword_day_records(messages).where(F.col("text").isNotNull())
    return (rec.groupBy("keyword", "text")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .where(F.col("copies") >= 2))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Landed rows, distinct offsets, offset and time range per topic partition.

    Rows are first reduced per record key (well spread), then per partition.
    """
    per_offset = (messages.groupBy(*RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("tmin"),
                       F.max("timestamp").alias("tmax")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("tmin").alias("min_time"), F.max("tmax").alias("max_time")))


def _blocked(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("block", F.floor(F.col("offset") / F.lit(block)).cast("long"))


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last offset."""
    offs = _blocked(messages.select(*RECORD_KEY).distinct(), block)
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    with_prev = offs.withColumn("prev", F.lag("offset").over(in_block))
    blocks = (offs.groupBy("topic", "partition", "block").agg(F.max("offset").alias("bmax"))
              .withColumn("prev_block_max",
                          F.lag("bmax").over(Window.partitionBy("topic", "partition").orderBy("block")))
              .drop("bmax"))
    firsts = (with_prev.where(F.col("prev").isNull())
              .join(blocks, ["topic", "partition", "block"])
              .select(*RECORD_KEY, F.col("prev_block_max").alias("prev")))
    inner = with_prev.where(F.col("prev").isNotNull()).select(*RECORD_KEY, "prev")
    steps = inner.unionByName(firsts).where(F.col("prev").isNotNull())
    return (steps.where(F.col("offset") - F.col("prev") > 1)
            .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev") - 1).alias("missing")))


def late_messages(messages: DataFrame, lag_micros: int = HOUR_MICROS,
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Records more than ``lag_micros`` behind the latest timestamp of any
    earlier offset in their partition, with the lag in whole seconds."""
    rec = _blocked(distinct_records(messages.select(*RECORD_KEY, "timestamp")), block)
    in_block = (Window.partitionBy("topic", "partition", "block").orderBy("offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    rec = rec.withColumn("prev_in_block", F.max("timestamp").over(in_block))
    blocks = (rec.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("bmax"))
              .withColumn("prev_blocks",
                          F.max("bmax").over(Window.partitionBy("topic", "partition").orderBy("block")
                                             .rowsBetween(Window.unboundedPreceding, -1)))
              .drop("bmax"))
    joined = rec.join(blocks, ["topic", "partition", "block"])
    prior = F.greatest("prev_in_block", "prev_blocks")
    lag = F.unix_micros(prior) - F.unix_micros("timestamp")
    return (joined.withColumn("lag", lag).where(F.col("lag") > lag_micros)
            .select(*RECORD_KEY, "timestamp",
                    F.floor(F.col("lag") / 1_000_000).cast("long").alias("lateness_seconds")))


def duplicate_records(messages: DataFrame) -> DataFrame:
    """Record keys landed more than once, with copies and whether all copies agree."""
    cols = messages.columns
    variants = messages.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy(*RECORD_KEY)
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
            .select(*RECORD_KEY, "copies", (F.col("variants") == 1).alias("identical")))


def quarantine_reason(key: str | Column = "key", value: str | Column = "value") -> Column:
    """null_value, bad_utf8, blank, no_key, no_tag or ok (first that applies)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    raw = v.cast("string")
    text = decode_utf8(v)
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(raw), F.lit("bad_utf8"))
            .when(is_blank(text), F.lit("blank"))
            .when(k.isNull(), F.lit("no_key"))
            .when(~text.rlike(TAG_PATTERN), F.lit("no_tag"))
            .otherwise(F.lit("ok")))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, reason) for every record.

    The reason is derived before deduplication (copies are identical rows),
    so only positions and reasons are shuffled.
    """
    return distinct_records(messages.select(*RECORD_KEY, quarantine_reason().alias("reason")))


def strip_source_tag(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, source, name, body) for every record."""
    rec = distinct_records(messages.select(*RECORD_KEY, "value"))
    text = decode_utf8("value")
    return rec.select(*RECORD_KEY, tag_source(text).alias("source"), tag_name(text).alias("name"),
                      tag_body(text).alias("body"))


def source_mix_per_key(messages: DataFrame) -> DataFrame:
    """Records per (keyword, source tag); untagged records have a null source.

    Keyword and tag are derived before deduplication, so no text is shuffled.
    """
    rec = distinct_records(messages.select(*RECORD_KEY, normalize_keyword("key").alias("keyword"),
                                           tag_source(decode_utf8("value")).alias("source")))
    return rec.groupBy("keyword", "source").agg(F.count(F.lit(1)).alias("records"))


def write_lines(messages: DataFrame, prefix: str = "Printer: ") -> DataFrame:
    """One prefixed line per landed row with a value (copies included)."""
    return (messages.where(F.col("value").isNotNull())
            .select(F.concat(F.lit(prefix), decode_utf8("value")).alias("line")))


def windowed_volume(records: DataFrame, width: str = "1 hour") -> DataFrame:
    """Records per (keyword, window start) for fixed windows aligned to the hour."""
    return (records.groupBy(F.window("timestamp", width).alias("w"), "keyword")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("keyword", F.col("w.start").alias("window_start"), "records"))
