"""Jobs that score message records: sentiment, category, keywords and the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.functions.time import utc_day
from newsbeat.functions.text import normalize_keyword
from newsbeat.operators import sentiment as S
from newsbeat.operators.enrich import enrich, replay_scorer
from newsbeat.operators.vectorize import FEATURES, resolve_terms, top_indices
from newsbeat.plans.bundle import load_bundle
from newsbeat.session import cut_lineage, fresh_dir
from newsbeat.sinks.results import append_results, replace_days
from newsbeat.sources.messages import RECORD_KEY, distinct_records, read_messages
from newsbeat.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [*RECORD_KEY, "value", "timestamp", *extra]
    return distinct_records(read_messages(spark, data_dir).select(*cols))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_replies")


def sentiment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset, snippet, payload) for every non-blank record.

    Snippets are cut before deduplication, so at most 512 code points of each
    text are shuffled; the JSON payload is built afterwards.
    """
    rec = snippet_records(spark, data_dir).where(F.col("snippet").isNotNull())
    return rec.select(*RECORD_KEY, "snippet",
                      F.to_json(F.struct(F.col("snippet").alias("inputs"))).alias("payload"))


def score_sentiment_remote(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """(topic, partition, offset, snippet, status, body, latency_ms): one sentiment
    request per non-blank record.

    Pass ``http_transport`` factories to call the hosted model; without a
    transport the logged replies answer, as the service did.
    """
    requests = sentiment_requests(spark, data_dir)
    scored = S.score_requests(requests, transport or S.ReplyArchive(_replies(spark, data_dir)))
    return scored.select(*RECORD_KEY, "snippet", "status", "body", "latency_ms")


def decode_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and score of every logged sentiment reply, with the neutral fallback."""
    return S.decode_sentiment(_replies(spark, data_dir))


def sentiment_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per (UTC day, outcome)."""
    replies = _replies(spark, data_dir)
    return (replies.select(utc_day("replied_at").alias("day"),
                           S.reply_outcome("status", "body").alias("outcome"))
            .groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("replies")))


def sentiment_latency_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Exact reply count and approximate p50, p90, p99 latency per status class."""
    replies = _replies(spark, data_dir).where(F.col("status").isNotNull()
                                              & F.col("latency_ms").isNotNull())
    cls = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    return (replies.groupBy(cls.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("status_class", "replies", *[F.col("q")[i].cast("double").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])]))


def snippet_records(spark: SparkSession, data_dir: str, *derived) -> DataFrame:
    """Distinct records as (position, snippet, derived columns).

    The snippet (or null for blank text) and any derived columns are
    computed before deduplication: copies are identical rows, so they give
    identical values, and at most 512 code points of text are shuffled
    instead of the whole message.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    rows = read_messages(spark, data_dir).select(
        *RECORD_KEY, S.request_snippet(text).alias("snippet"), *derived)
    return distinct_records(rows)


def score_sentiment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset, sentiment_label, sentiment_score) per record."""
    scored = S.replay_by_snippet(snippet_records(spark, data_dir), _replies(spark, data_dir), "snippet")
    return scored.select(*RECORD_KEY, "sentiment_label", "sentiment_score")


def keyword_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and mean score per (keyword, UTC day, sentiment label)."""
    rec = snippet_records(spark, data_dir, normalize_keyword("key").alias("keyword"),
                          utc_day("timestamp").alias("day"))
    scored = S.replay_by_snippet(rec, _replies(spark, data_dir), "snippet")
    return (scored.groupBy("keyword", "day", "sentiment_label")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("sentiment_score").alias("avg_score")))


def _decoded_landed(spark: SparkSession, data_dir: str, *extra) -> DataFrame:
    """Every landed row with its position, time, decoded text and ``extra`` columns."""
    rows = read_messages(spark, data_dir)
    return rows.select(*RECORD_KEY, "timestamp", *extra,
                       F.make_valid_utf8(F.col("value").cast("string")).alias("text"))


def classified_records(spark: SparkSession, data_dir: str, *extra) -> DataFrame:
    """Distinct records as (position, category, extra columns).

    Classification is deterministic per row and copies are identical rows,
    so records are classified before deduplication and only positions and
    categories are shuffled, never texts.
    """
    model = load_bundle(spark, data_dir)
    rows = _decoded_landed(spark, data_dir, *extra)
    extra_names = [c for c in rows.columns if c not in (*RECORD_KEY, "timestamp", "text")]
    pred = model.predict(rows)
    return distinct_records(pred.select(*RECORD_KEY, *extra_names, "category"))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset, category) with the whole-corpus classifier."""
    return classified_records(spark, data_dir).select(*RECORD_KEY, "category")


def message_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset, keywords): top-3 TF-IDF terms per record.

    Keyword indexes are ranked per row before deduplication, so only
    positions and three small integers are shuffled; terms are resolved
    afterwards against the (size-checked, broadcast) vocabulary.
    """
    model = load_bundle(spark, data_dir)
    vec = model.featurize(_decoded_landed(spark, data_dir))
    ranked = distinct_records(vec.select(*RECORD_KEY, top_indices(FEATURES).alias("kw_idx")))
    return resolve_terms(ranked, "kw_idx", model.vectorizer, spark).select(*RECORD_KEY, "keywords")


def category_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (UTC day, predicted category)."""
    rec = classified_records(spark, data_dir, utc_day("timestamp").alias("day"))
    return rec.groupBy("day", "category").agg(F.count(F.lit(1)).alias("records"))


def category_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (predicted category, replayed sentiment label)."""
    snippet = S.request_snippet(F.make_valid_utf8(F.col("value").cast("string"))).alias("snippet")
    scored = S.replay_by_snippet(classified_records(spark, data_dir, snippet), _replies(spark, data_dir), "snippet")
    return scored.groupBy("category", "sentiment_label").agg(F.count(F.lit(1)).alias("records"))


def enriched(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    """The seven-column result of every distinct record, with the saved bundle."""
    model = load_bundle(spark, data_dir)
    return enrich(_records(spark, data_dir), model, replay_scorer(_replies(spark, data_dir)), spark,
                  keep_position)


def enrich_messages(spark: SparkSession, data_dir: str, results_path: str | None = None) -> DataFrame:
    """Enrich every record and append the rows to a results table.

    The rows are materialised once (a lineage cut in the shared folder), so
    the expensive plan runs a single time for the write and the returned
    DataFrame.  The table is partitioned by ``event_date`` (UTC day of the
    record time) so readers prune by day; an empty input writes nothing.
    """
    target = results_path or fresh_dir(spark, "results")
    rows = enriched(spark, data_dir)
    staged = cut_lineage(rows)
    if not staged.isEmpty():
        append_results(with_event_date(staged), target, partition_by=["event_date"])
    return staged


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_day("event_time"))


def replace_results_days(spark: SparkSession, data_dir: str, first_day: str, last_day: str,
                         results_path: str) -> DataFrame:
    """Backfill: recompute the days from ``first_day`` to ``last_day`` and replace their
    partitions in the folder of results by day.  Returns the folder.

    The days are compared with the raw timestamp, so the scan skips other files.
    """
    start, end = F.lit(first_day).cast("date"), F.date_add(F.lit(last_day).cast("date"), 1)
    in_range = (F.col("timestamp") >= start.cast("timestamp")) & (F.col("timestamp") < end.cast("timestamp"))
    days = distinct_records(read_messages(spark, data_dir).select(*RECORD_KEY, "value", "timestamp").where(in_range))
    scorer = replay_scorer(_replies(spark, data_dir))
    replace_days(spark, with_event_date(enrich(days, load_bundle(spark, data_dir), scorer, spark)), results_path)
    return spark.read.parquet(results_path)


def keyword_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (keyword, UTC day, predicted category): which topics a brand is
    discussed in, day by day."""
    rec = classified_records(spark, data_dir, normalize_keyword("key").alias("keyword"),
                             utc_day("timestamp").alias("day"))
    return rec.groupBy("keyword", "day", "category").agg(F.count(F.lit(1)).alias("records"))


def reply_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: records needing no request (blank), records whose snippet has a
    logged reply, and records without one (scored neutral by the fallback)."""
    keyed = snippet_records(spark, data_dir, utc_day("timestamp").alias("day"))
    replied = _replies(spark, data_dir).select(F.col("inputs").alias("snippet")).distinct() \
        .withColumn("has_reply", F.lit(True))
    joined = keyed.join(replied, "snippet", "left")
    state = (F.when(F.col("snippet").isNull(), F.lit("blank"))
             .when(F.col("has_reply"), F.lit("replied")).otherwise(F.lit("unreplied")))
    return (joined.groupBy("day")
            .agg(*[F.sum((state == s).cast("long")).alias(f"{s}_records")
                   for s in ("blank", "replied", "unreplied")],
                 F.count(F.lit(1)).alias("records")))


def repair_sentiment(spark: SparkSession, data_dir: str, corrections_path: str | None = None,
                     pending_path: str | None = None) -> DataFrame:
    """Records whose first sentiment call failed, so that a false 'neutral' was stored.

    Those with a later successful reply go to the corrections table; the others
    still need a request and are set aside as pending.
    """
    repairs = S.reply_repairs(_replies(spark, data_dir))
    rows = cut_lineage(snippet_records(spark, data_dir).join(repairs, "snippet").drop("snippet"))
    repaired = F.col("sentiment_label").isNotNull()
    rows.where(repaired).write.mode("append").parquet(corrections_path or fresh_dir(spark, "sentiment-corrections"))
    rows.where(~repaired).write.mode("append").parquet(pending_path or fresh_dir(spark, "sentiment-pending"))
    return rows


def brand_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's share of a week's records and of praise and criticism, beside the week before.

    Windows run over one row per keyword and week, never over records.
    """
    rec = snippet_records(spark, data_dir, normalize_keyword("key").alias("keyword"),
                          F.trunc(utc_day("timestamp"), "week").alias("week_start"))
    label = F.col("sentiment_label")
    weekly = (S.replay_by_snippet(rec, _replies(spark, data_dir), "snippet").groupBy("keyword", "week_start")
              .agg(F.count(F.lit(1)).alias("records"), F.avg((label == "POS").cast("int")).alias("pos_share"),
                   F.avg((label == "NEG").cast("int")).alias("neg_share")))
    shares = weekly.withColumn("voice_share", F.col("records") / F.sum("records").over(Window.partitionBy("week_start")))
    by_week = Window.partitionBy("keyword").orderBy("week_start")
    adjacent = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    return shares.select("keyword", "week_start", "records", "voice_share", "pos_share", "neg_share",
                         *[F.when(adjacent, F.lag(c).over(by_week)).alias(f"previous_{c}")
                           for c in ("voice_share", "neg_share")])
