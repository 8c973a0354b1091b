"""Structured Streaming jobs over the message topic and the response archive.

Every job reads its source as a stream, keeps its progress in a checkpoint
folder that must stay stable across restarts, and either runs every 10
seconds or processes all available input and stops (backfill).  Sinks are
idempotent per micro-batch: a batch is written to its own ``batch_id=N``
folder with overwrite, so a batch replayed after a failure replaces its
earlier output instead of appending it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.functions.text import decode_utf8, normalize_keyword
from newsbeat.operators import ingest as I
from newsbeat.operators.monitoring import windowed_volume
from newsbeat.operators.enrich import Scorer, add_topics, decode_records, replay_scorer
from newsbeat.plans.bundle import bundle_path, load_bundle, load_saved
from newsbeat.functions.time import utc_day
from newsbeat.session import cut_lineage, fresh_dir, job_dir
from newsbeat.sinks.results import merge_by_key
from newsbeat.sinks.topic import publish_messages
from newsbeat.sources import fetch
from newsbeat.sources.messages import RECORD_KEY, read_landed_stream, read_message_stream
from newsbeat.sources.tables import read_table, stream_glob, table_path
from newsbeat.streaming.ledger import ReplyLedger, write_once
from newsbeat.streaming.sessions import changed_sessions, read_sessions, session_pieces

PROCESSING_TIME = "10 seconds"  # the process program's micro-batch interval


def start(writer, trigger: str | None) -> StreamingQuery:
    """Start with a processing-time trigger (``PROCESSING_TIME`` in production),
    or process all available input and stop when ``trigger`` is ``None``."""
    writer = writer.trigger(availableNow=True) if trigger is None else \
        writer.trigger(processingTime=trigger)
    return writer.start()


def batch_writer(path: str, on_batch: Callable[[int, int], None] | None = None,
                 save: Callable[[DataFrame, int], None] | None = None):
    """foreachBatch function handing each non-empty batch to ``save``, else writing ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.count()
            if rows and save:
                save(batch, batch_id)
            elif rows:
                batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            if on_batch:
                on_batch(batch_id, rows)
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows a batch sink wrote, without the batch folder column."""
    try:
        df = spark.read.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def distinct_record_stream(spark: SparkSession, data_dir: str, cols: tuple[str, ...],
                           max_files_per_trigger: int | None = None,
                           messages_path: str | None = None) -> DataFrame:
    """Landed records as a stream, one row per (topic, partition, offset).

    ``messages_path`` (a folder of landed message files) overrides the data
    folder's table.  No watermark is set: a copy landed long after its first
    copy is still recognised, and no record is ever dropped as late.
    """
    stream = (read_message_stream(spark, messages_path, max_files_per_trigger) if messages_path
              else read_landed_stream(spark, data_dir, max_files_per_trigger))
    return stream.select(*RECORD_KEY, *cols).dropDuplicates(RECORD_KEY)


RESULT_SCHEMA = ("id string, event_time timestamp, text string, sentiment_label string, "
                 "sentiment_score double, category string, keywords array<string>")


def enrich_stream(spark: SparkSession, data_dir: str, results_path: str | None = None,
                  checkpoint: str | None = None, trigger: str | None = None,
                  max_files_per_trigger: int | None = None,
                  on_batch: Callable[[int, int], None] | None = None,
                  messages_path: str | None = None,
                  source: DataFrame | None = None, model_path: str | None = None,
                  scorer: Scorer | None = None,
                  save: Callable[[DataFrame, int], None] | None = None,
                  keep_status: bool = False, ledger_path: str | None = None) -> StreamingQuery:
    """Enrich records as they arrive and append each non-empty batch to the results.

    ``model_path`` names a saved bundle, so nothing is trained; without it one
    is fitted to the corpus of ``data_dir``.  ``scorer`` can call the live
    service (``remote_scorer``); without it the logged replies answer.
    With ``keep_status``, rows say how their sentiment call ended, so a failed
    call can be told from a neutral text.
    ``save`` (batch, batch id) replaces the results folder as the sink; it sees
    a batch again after a failure, so it should be idempotent by batch id.
    Answers are kept below ``ledger_path`` (default: beside the checkpoint), and a
    repeated batch sends no request again; see ``streaming.ledger``.
    Messages come from ``source`` (any stream with the Kafka columns, such as
    ``read_kafka_stream``), else ``messages_path``, else the data folder.
    """
    model = load_saved(model_path) if model_path else load_bundle(spark, data_dir)
    scorer = scorer or replay_scorer(read_table(spark, data_dir, "sentiment_replies"), store=True)
    if source is not None:
        records = source.select(*RECORD_KEY, "value", "timestamp").dropDuplicates(RECORD_KEY)
    else:
        records = distinct_record_stream(spark, data_dir, ("value", "timestamp"),
                                         max_files_per_trigger, messages_path)
    target = results_path or job_dir(spark, "results-stream")
    checkpoint = checkpoint or f"{target}/_checkpoint"
    ledger = ReplyLedger(spark, ledger_path or f"{checkpoint}-answers")

    def write(batch: DataFrame, batch_id: int) -> None:
        scored, rows = ledger.answered(batch, batch_id, lambda records: scorer(decode_records(records)))
        if rows:
            enriched = add_topics(scored, model, spark, keep_status=keep_status)
            if save:
                save(enriched, batch_id)
            else:
                enriched.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        if on_batch:
            on_batch(batch_id, rows)

    return start(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def enrich_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill run of the streaming enrichment; returns the results table."""
    target = fresh_dir(spark, "results-stream")
    start_q = enrich_stream(spark, data_dir, f"{target}/table", f"{target}/checkpoint")
    start_q.awaitTermination()
    return read_batches(spark, f"{target}/table", RESULT_SCHEMA)


def process_live(spark: SparkSession, data_dir: str, model_path: str | None = None, service: Scorer | None = None,
                 results_path: str | None = None, checkpoint: str | None = None, **options) -> DataFrame:
    """The process program as deployed: a saved bundle, live sentiment calls and a sink of one's own.

    Works off all messages that have arrived and returns the results with the
    status of each sentiment call.  Without ``service``, the service's logged
    replies answer.  A run with the ``results_path`` and ``checkpoint`` of an
    earlier one goes on where that stopped; other options are those of ``enrich_stream``.
    """
    target = fresh_dir(spark, "live-results")
    results = results_path or f"{target}/table"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")

    enrich_stream(spark, data_dir, checkpoint=checkpoint or f"{target}/checkpoint", scorer=service, keep_status=True,
                  model_path=model_path or bundle_path(spark, data_dir, holdout=False),
                  **{"save": deliver} | options).awaitTermination()
    return read_batches(spark, results, f"{RESULT_SCHEMA}, sentiment_status int")


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, sentiment requests, failures and first texts of every batch, as the enrichment itself saw them."""
    target = fresh_dir(spark, "results-stream")
    enrich_stream(spark, data_dir, f"{target}/table", f"{target}/checkpoint", ledger_path=f"{target}/ledger").awaitTermination()
    return ReplyLedger(spark, f"{target}/ledger").metrics()


def ingest_stream(spark: SparkSession, data_dir: str, topic_path: str | None = None,
                  checkpoint: str | None = None, trigger: str | None = None,
                  max_files_per_trigger: int | None = None,
                  responses_path: str | None = None,
                  kafka_servers: str | None = None, kafka_topic: str | None = None) -> StreamingQuery:
    """Flatten archived responses into messages as they arrive (specs are static).

    Responses come from ``responses_path`` (a folder) when given, else the
    data folder's table.  Messages go to ``topic_path`` (one folder per
    micro-batch, replaced on replay) or, with ``kafka_servers``, to a Kafka
    topic; Kafka delivery is at-least-once when a batch is replayed.
    """
    schema = read_table(spark, data_dir, "api_responses").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(responses_path or stream_glob(table_path(data_dir, "api_responses")))
    messages = I.ingest_messages(responses, read_table(spark, data_dir, "fetch_specs"))
    target = topic_path or job_dir(spark, "message-topic-stream")
    if kafka_servers:
        def publish(batch: DataFrame, batch_id: int) -> None:
            if not batch.isEmpty():
                publish_messages(batch, kafka_servers=kafka_servers, topic=kafka_topic)

        sink = publish
    else:
        sink = batch_writer(target)
    writer = (messages.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint or f"{target}/_checkpoint"))
    return start(writer, trigger)


def ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_dir(spark, "message-topic-stream")
    ingest_stream(spark, data_dir, f"{target}/topic", f"{target}/checkpoint").awaitTermination()
    return read_batches(spark, f"{target}/topic",
                        "response_id long, pos int, key string, value string")


def poll_sources(spark: SparkSession, data_dir: str, topic_path: str | None = None, checkpoint: str | None = None,
                 ticks_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the poll timer: what every fetcher published at each of its firings.

    Each firing polls every fetch spec, and the archive answers as of that moment.
    A run with the ``topic_path`` and ``checkpoint`` of an earlier one repeats no firing.
    """
    target = fresh_dir(spark, "polled-topic")
    topic, specs = topic_path or f"{target}/topic", read_table(spark, data_dir, "fetch_specs")
    reader = spark.readStream.schema("tick_id long, ticked_at timestamp")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    archive = fetch.ArchiveTransport(read_table(spark, data_dir, "api_responses"))
    fetch.poll_sources(reader.parquet(ticks_path or stream_glob(table_path(data_dir, "poll_ticks"))),
                       I.plan_requests(specs, F.current_date()), archive, specs, checkpoint or f"{target}/checkpoint",
                       topic, trigger=None, catch_up=True).awaitTermination()
    return read_batches(spark, topic, "response_id long, pos int, key string, value string, spec_id long, polled_at timestamp")


def first_reposts(stream: DataFrame) -> DataFrame:
    """Pass each (keyword bytes, text bytes) group on once.

    Landed copies share key and value, so deduplicating on both also removes
    them.  Every group is remembered, so a repost is recognised however late it
    arrives; the state holds SHA-256 digests, not the messages.
    """
    digests = {f"{c}_digest": F.sha2(c, 256) for c in ("key", "value")}
    rows = stream.select(*RECORD_KEY, "key", "value").withColumns(digests).dropDuplicates(list(digests))
    return rows.select(*RECORD_KEY, decode_utf8("key").alias("key"), decode_utf8("value").alias("text"))


def dedup_reposts_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None, trigger: str | None = None,
                         messages_path: str | None = None) -> DataFrame:
    """Pass each (keyword bytes, text bytes) group on once; returns what was emitted.

    A run with the ``output`` and ``checkpoint`` of an earlier one goes on where it stopped.
    """
    target = fresh_dir(spark, "reposts-stream")
    output, checkpoint = output or f"{target}/out", checkpoint or f"{target}/checkpoint"
    firsts = first_reposts(read_message_stream(spark, messages_path or table_path(data_dir, "messages")))
    q = start(firsts.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint), trigger)
    q.awaitTermination()
    return spark.read.parquet(output)


WINDOW_DAY = "window_day"


def window_merge_writer(spark: SparkSession, path: str, keys: list[str]):
    """foreachBatch function merging updated window rows into ``path``.

    Windows never merge, so in update mode each batch carries only the
    windows it changed; they replace their earlier rows by key, and only
    the window days touched are rewritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                merge_by_key(spark, batch.withColumn(WINDOW_DAY, utc_day("window_start")), path, keys,
                             [WINDOW_DAY], unique_keys=True)
        finally:
            batch.unpersist()

    return write


def _update_job(spark: SparkSession, kind: str, result: DataFrame, keys: list[str], output: str | None,
                checkpoint: str | None) -> DataFrame:
    target = fresh_dir(spark, kind)
    output, checkpoint = output or f"{target}/out", checkpoint or f"{target}/checkpoint"
    q = start(result.writeStream.outputMode("update")
              .foreachBatch(window_merge_writer(spark, output, keys))
              .option("checkpointLocation", checkpoint), None)
    q.awaitTermination()
    return spark.read.parquet(output).drop(WINDOW_DAY)


def windowed_key_volume(spark: SparkSession, data_dir: str, messages_path: str | None = None,
                        max_files_per_trigger: int | None = None, output: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Records per (keyword, hour); late records count in their own hour.

    A run with the ``output`` and ``checkpoint`` of an earlier one adds what has arrived since.
    """
    rec = distinct_record_stream(spark, data_dir, ("key", "timestamp"), max_files_per_trigger,
                                 messages_path)
    counts = windowed_volume(rec.withColumn("keyword", normalize_keyword("key")), "1 hour")
    return _update_job(spark, "key-volume-stream", counts, ["keyword", "window_start"], output, checkpoint)


def sliding_sentiment_trend(spark: SparkSession, data_dir: str, messages_path: str | None = None,
                            output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Six-hour windows every hour per keyword: records, POS and NEG records.

    A run with the ``output`` and ``checkpoint`` of an earlier one adds what has arrived since.
    """
    rec = distinct_record_stream(spark, data_dir, ("key", "value", "timestamp"), messages_path=messages_path)
    decoded = rec.select(*RECORD_KEY, "key", "timestamp", decode_utf8("value").alias("text"))
    scored = replay_scorer(read_table(spark, data_dir, "sentiment_replies"), store=True)(decoded)
    counts = (scored.groupBy(F.window("timestamp", "6 hours", "1 hour").alias("w"),
                             normalize_keyword("key").alias("keyword"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum((F.col("sentiment_label") == "POS").cast("long")).alias("pos_records"),
                   F.sum((F.col("sentiment_label") == "NEG").cast("long")).alias("neg_records"))
              .select("keyword", F.col("w.start").alias("window_start"), "records", "pos_records",
                      "neg_records"))
    return _update_job(spark, "sentiment-trend-stream", counts, ["keyword", "window_start"], output, checkpoint)


def key_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, messages_path: str | None = None,
                 max_files_per_trigger: int | None = None, output: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Sessions of records per keyword separated by quiet gaps of at least ``gap_minutes``.

    The sessions found so far are a table, and a micro-batch rewrites only the days
    in which it changes one.  A late record can bridge two sessions: the later one
    is then kept with no records, which marks it as replaced.
    A run with the ``output`` and ``checkpoint`` of an earlier one adds what has arrived since.
    """
    target = fresh_dir(spark, "key-sessions-stream")
    output, checkpoint = output or f"{target}/out", checkpoint or f"{target}/checkpoint"
    records = distinct_record_stream(spark, data_dir, ("key", "timestamp"), max_files_per_trigger, messages_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Sessions are added up, so the changes of a batch are worked out once and only put in place again.
        def find(batch: DataFrame) -> DataFrame:
            return changed_sessions(cut_lineage(session_pieces(batch)), read_sessions(spark, output), gap_minutes)

        changes = write_once(batch, f"{checkpoint}-changes/batch_id={batch_id}", find)
        if not changes.isEmpty():
            merge_by_key(spark, changes.withColumn(WINDOW_DAY, utc_day("session_start")), output,
                         ["keyword", "session_start"], [WINDOW_DAY], unique_keys=True)

    start(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), None).awaitTermination()
    return read_sessions(spark, output).filter("records > 0")
