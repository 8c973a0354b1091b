"""Term reports over message records: top terms, trends and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.time import utc_day
from newsbeat.functions.text import content_tokens, decode_utf8, normalize_keyword
from newsbeat.sources.messages import RECORD_KEY, distinct_records


def record_terms(messages: DataFrame, keep: tuple[str, ...] = ("keyword",)) -> DataFrame:
    """One row per token of every distinct record (tag included, null as empty)."""
    cols = {"keyword": normalize_keyword("key").alias("keyword"),
            "day": utc_day("timestamp").alias("day")}
    # Copies of a record give the same values, so only what is counted is shuffled to find them.
    rec = distinct_records(messages.select(*RECORD_KEY, "value", *[cols[k] for k in keep]))
    return rec.select(*keep, F.explode(content_tokens(decode_utf8("value"))).alias("term"))


def top_terms_per_key(messages: DataFrame, n: int = 10) -> DataFrame:
    """(keyword, rank, term, occurrences): the n most frequent terms per keyword.

    Term counts are aggregated per (keyword, term), which spreads a hot
    keyword across tasks; the rank filter becomes a per-task group limit
    before the ranking shuffle.
    """
    counts = (record_terms(messages, ("keyword",)).groupBy("keyword", "term")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("keyword").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("keyword", "rank", "term", "occurrences"))


def trending_terms_daily(messages: DataFrame, n: int = 10, min_count: int = 5) -> DataFrame:
    """(day, rank, term, occurrences, previous, score): terms that rose most.

    score = (c + 1) / (p + 1) for today's count c and the previous day's p;
    only terms with c >= min_count, on days after the first day of data.
    """
    counts = (record_terms(messages, ("day",)).groupBy("day", "term")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    first_day = messages.select(F.min(utc_day("timestamp"))).scalar()
    by_day = Window.partitionBy("term").orderBy("day")  # one row a day, however frequent the term
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("occurrences").over(by_day))
    scored = (counts.withColumn("previous", F.coalesce(before, F.lit(0)).cast("long"))
              .where((F.col("occurrences") >= min_count) & (F.col("day") > first_day))
              .withColumn("score", (F.col("occurrences") + 1.0) / (F.col("previous") + 1.0)))
    w = Window.partitionBy("day").orderBy(F.col("score").desc(), F.col("occurrences").desc(),
                                          F.col("term").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("day", "rank", "term", "occurrences", "previous", "score"))


def approx_heavy_terms(messages: DataFrame, n: int = 20, counters: int = 10_000) -> DataFrame:
    """(rank, term, occurrences): approximate top-n terms in one pass.

    Each task keeps a sketch of at most ``counters`` terms, and only the
    sketches are shuffled, however many distinct terms the data holds.
    """
    top = record_terms(messages, ()).agg(
        F.expr(f"approx_top_k(term, {n}, {counters})").alias("top")).select(F.explode("top").alias("t"))
    by_count = Window.orderBy(F.col("t.count").desc(), F.col("t.item").asc())
    return top.select(F.row_number().over(by_count).cast("int").alias("rank"), F.col("t.item").alias("term"),
                      F.col("t.count").cast("double").alias("occurrences"))
