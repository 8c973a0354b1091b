"""Sessions of a keyword's records, kept up to date as records arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import normalize_keyword
from newsbeat.sinks.results import table_exists

SESSION_SCHEMA = "keyword string, session_start timestamp, session_end timestamp, records long"
MINUTE = 60_000_000  # microseconds


def session_pieces(records: DataFrame) -> DataFrame:
    """First and last time (microseconds) and number of records per keyword and minute.

    Records of one minute are never a session apart.  So a keyword that holds a third
    of all records shrinks to one row a minute before its rows come together.
    """
    at = F.unix_micros("timestamp")
    return (records.groupBy(normalize_keyword("key").alias("keyword"), F.floor(at / MINUTE).alias("minute"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("records")).drop("minute"))


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The table of sessions, replaced ones (without records) included."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.parquet(path).select("keyword", "session_start", "session_end", "records")


def changed_sessions(pieces: DataFrame, known: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions that new pieces start, extend or join, and those that disappear in others, with 0 records.

    Known sessions of other keywords, or out of reach of all pieces, are not looked at.
    """
    gap = gap_minutes * MINUTE
    reach = pieces.agg(F.min("first").alias("reach_start"), (F.max("last") + gap).alias("reach_end"))
    keywords = pieces.select(F.col("keyword").alias("wanted")).distinct()
    first = F.unix_micros("session_start")
    old = (known.filter("records > 0").join(keywords, F.col("keyword").eqNullSafe(F.col("wanted")), "left_semi")
           .select("keyword", first.alias("first"), (F.unix_micros("session_end") - gap).alias("last"), "records", first.alias("old"))
           .join(F.broadcast(reach), (F.col("last") + gap > F.col("reach_start")) & (F.col("first") < F.col("reach_end")), "left_semi"))
    by_time = Window.partitionBy("keyword").orderBy("first", "last", "old")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    rows = pieces.withColumn("old", F.lit(None).cast("long")).unionByName(old)
    session = F.sum(F.when(F.col("first") - before < gap, 0).otherwise(1)).over(by_time)
    joined = (rows.withColumn("session", session).groupBy("keyword", "session")
              .agg(F.min("first").alias("first"), (F.max("last") + gap).alias("end"), F.sum("records").alias("records"),
                   F.count_if(F.col("old").isNull()).alias("new"), F.collect_list("old").alias("old")).filter("new > 0"))
    now = F.struct("first", "end", "records")
    replaced = F.transform(F.filter("old", lambda o: o != F.col("first")), lambda o: F.struct(
        o.alias("first"), o.alias("end"), F.lit(0).cast("long").alias("records")))
    return joined.select("keyword", F.explode(F.concat(F.array(now), replaced)).alias("s")).select(
        "keyword", F.timestamp_micros("s.first").alias("session_start"), F.timestamp_micros("s.end").alias("session_end"), "s.records")


def sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each keyword; one ends where the next record is ``gap_minutes`` or more later."""
    return changed_sessions(session_pieces(records), records.sparkSession.createDataFrame([], SESSION_SCHEMA), gap_minutes)
