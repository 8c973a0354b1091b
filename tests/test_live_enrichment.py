"""Live sentiment, saved bundles and chosen sinks in the stream; reports on replies and articles."""

from __future__ import annotations

import datetime as dt
import io
import json
import tempfile
import threading
import time
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from newsbeat.functions.json import parse_json
from newsbeat.operators import ingest, sentiment
from newsbeat.operators.enrich import remote_scorer
from newsbeat.plans import enrich_jobs
from newsbeat.plans.bundle import bundle_path
from newsbeat.streaming import jobs
from tests.conftest import data_dir, rows_of


def test_stream_with_saved_bundle_live_service_and_chosen_sink(spark):
    folder, scratch = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    asked = Path(scratch) / "asked"
    asked.mkdir()

    def service():
        # A made-up service: every text is praised, and every request leaves a file.
        def send(payloads):
            for p in payloads:
                assert json.loads(p)["inputs"].strip()
                (asked / uuid.uuid4().hex).touch()
            return [(200, '[[{"label": "POS", "score": 0.75}]]', 1) for _ in payloads]
        return send

    model = bundle_path(spark, folder, holdout=False)
    landed = spark.read.parquet(f"{folder}/messages.parquet")
    for i, piece in enumerate(landed.randomSplit([1.0, 1.0], seed=3)):
        piece.coalesce(1).write.parquet(f"{scratch}/landing/f{i}")
    received = {}

    def save(batch, batch_id):
        assert batch_id not in received
        received[batch_id] = [(r.id, r.sentiment_label) for r in batch.select("id", "sentiment_label").collect()]

    for _ in range(2):  # the second run finds nothing new
        jobs.enrich_stream(spark, "no such folder", f"{scratch}/results", f"{scratch}/checkpoint",
                           max_files_per_trigger=1, messages_path=f"{scratch}/landing/*", model_path=model,
                           scorer=remote_scorer(service), save=save).awaitTermination()
    rows = [r for batch in received.values() for r in batch]
    assert len(received) == 2 and all(received.values())
    assert len(rows) == len(set(rows)) == landed.select("topic", "partition", "offset").distinct().count()
    requests = enrich_jobs.sentiment_requests(spark, folder).count()
    assert len(list(asked.iterdir())) == requests == sum(label == "POS" for _, label in rows)


def test_a_replayed_batch_sends_no_request_again(spark):
    folder, scratch = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    asked = Path(scratch) / "asked"
    asked.mkdir()

    def service():
        # A made-up service that fails on texts with an odd number of characters.
        def send(payloads):
            for _ in payloads:
                (asked / uuid.uuid4().hex).touch()
            return [(503, "busy", 1) if len(json.loads(p)["inputs"]) % 2 else (200, '[[{"label": "NEG", "score": 0.5}]]', 1)
                    for p in payloads]
        return send

    def broken(batch, batch_id):
        raise OSError("the sink is full")

    run = {"service": remote_scorer(service), "results_path": f"{scratch}/out", "checkpoint": f"{scratch}/checkpoint"}
    with pytest.raises(StreamingQueryException):
        jobs.process_live(spark, folder, save=broken, **run)
    sent = len(list(asked.iterdir()))
    rows = jobs.process_live(spark, folder, **run).collect()
    assert jobs.process_live(spark, folder, **run).count() == len(rows)
    assert len(list(asked.iterdir())) == sent == enrich_jobs.sentiment_requests(spark, folder).count()
    whole = {r.id: r for r in enrich_jobs.enriched(spark, folder).collect()}
    assert len(rows) == len(whole) and {r.id for r in rows} == set(whole)
    snippets = {r.id: r.snippet for r in spark.createDataFrame(rows).select(
        "id", sentiment.request_snippet("text").alias("snippet")).collect()}
    for r in rows:
        snippet = snippets[r.id]
        want = (None, "neutral") if snippet is None else (503, "neutral") if len(snippet) % 2 else (200, "NEG")
        assert (r.sentiment_status, r.sentiment_label) == want
        assert (r.category, r.keywords, r.text) == (whole[r.id].category, whole[r.id].keywords, whole[r.id].text)


def test_logged_replies_tell_failed_calls_from_neutral_texts(spark):
    folder = data_dir("sf0.01")
    rows = jobs.process_live(spark, folder)
    replies = {r.inputs: r for r in spark.read.parquet(f"{folder}/sentiment_replies.parquet").orderBy("replied_at", "request_id").collect()}
    got = rows.select("sentiment_status", sentiment.request_snippet("text").alias("snippet")).collect()
    statuses = {r.sentiment_status for r in got}
    assert statuses >= {None, 200} and any(s and s >= 500 for s in statuses)
    assert all(r.sentiment_status == (replies[r.snippet].status if r.snippet in replies else None) for r in got)
    cols = ["id", "event_time", "text", "sentiment_label", "sentiment_score", "category", "keywords"]
    assert rows_of(rows, cols) == rows_of(enrich_jobs.enriched(spark, folder), cols)


def test_requests_overlap_within_their_bound():
    lock, now, most = threading.Lock(), [0], [0]

    class Reply(io.BytesIO):
        status = 200

    def opener(request, timeout):
        # A made-up slow service that returns what it was sent.
        with lock:
            now[0] += 1
            most[0] = max(most[0], now[0])
        time.sleep(0.02)
        with lock:
            now[0] -= 1
        return Reply(request.data)

    send = sentiment.http_transport("http://service.invalid", "made-up token", opener=opener, in_flight=4)
    payloads = [str(i) for i in range(40)]
    start = time.perf_counter()
    assert [(status, body) for status, body, _ in send(payloads)] == [(200, p) for p in payloads]
    assert most[0] == 4 and time.perf_counter() - start < 40 * 0.02
    assert send([]) == []


def test_json_is_one_value_and_nothing_else(spark):
    texts = {'{"a": 1}': True, ' [1, 2] ': True, "null": True, '{"a": 1, "a": 2}': True, '{"a": 1}xyz': False, '{"a": 1} {"a": 2}': False,
             "1, 2": False, "1]": False, '1], ["': False, "": False, '{"a"': False, "<html>": False}
    frame = spark.createDataFrame([(t,) for t in texts], "body string")
    assert {r.body: r.valid for r in frame.select("body", parse_json("body").isNotNull().alias("valid")).collect()} == texts
    twice = frame.filter("""body = '{"a": 1, "a": 2}'""").select(F.try_variant_get(parse_json("body"), "$.a", "int").alias("a"))
    assert twice.first().a == 2
    response = ingest.response_outcome(F.lit(200), F.lit('{"articles": [{}]}xyz'), F.lit("news"))
    reply = sentiment.reply_outcome(F.lit(200), F.lit('[[{"label": "POS"}]] trailing'))
    assert tuple(spark.range(1).select(response, reply).first()) == ("not_json", "not_json")


def test_failed_first_calls_are_repaired_by_the_latest_success(spark):
    # Made-up replies.
    def ok(label):
        return json.dumps([[{"label": label, "score": 0.5}]])
    day = dt.datetime(2026, 11, 3)
    calls = [("a", 503, None), ("a", 200, ok("POS")), ("a", 200, ok("NEG")), ("a", None, None),
             ("b", 200, ok("POS")), ("b", 500, None), ("c", 200, "<html>"), (None, 500, None)]
    replies = spark.createDataFrame([(i, *c, day) for i, c in enumerate(calls)],
                                    "request_id long, inputs string, status int, body string, replied_at timestamp")
    got = {r.snippet: tuple(r)[1:] for r in sentiment.reply_repairs(replies).collect() if r.snippet}
    assert got == {"a": ("http_error", "NEG", 0.5), "c": ("not_json", None, None)}


def test_article_catalog_keeps_the_latest_description(spark):
    # Made-up articles.
    def body(*articles):
        return json.dumps({"articles": articles})
    rows = [(1, 7, dt.datetime(2026, 11, 1), body({"url": "u", "title": "old", "source": {"name": "Paper"}}, {"url": ""}, {})),
            (2, 8, dt.datetime(2026, 11, 2), body({"url": "u", "title": 5, "publishedAt": "2026-10-31T23:59:58Z"},
                                                  {"url": "v", "publishedAt": "2026-02-30T00:00:00Z"})),
            (3, 8, dt.datetime(2026, 11, 3), '{"articles": [{"url"')]
    responses = spark.createDataFrame(rows, "response_id long, spec_id long, fetched_at timestamp, body string") \
        .withColumn("endpoint", F.lit("news"))
    got = {r.url: r for r in ingest.article_catalog(responses)
           .withColumn("published_at", F.col("published_at").cast("string")).collect()}
    assert set(got) == {"u", "v"}
    assert (got["u"].outlet, got["u"].title, got["u"].published_at, got["u"].specs) == (None, None, "2026-10-31 23:59:58", 2)
    assert got["u"].first_seen == rows[0][2] and got["u"].last_seen == rows[1][2] and got["v"].published_at is None


def test_weekly_voice_shares_add_up(spark):
    report = enrich_jobs.brand_report_weekly(spark, data_dir("sf0.001")).toPandas()
    assert (report.groupby("week_start").voice_share.sum().sub(1).abs() < 1e-9).all()
    assert all(day.weekday() == 0 for day in report.week_start)
    before = {(r.keyword, r.week_start + dt.timedelta(7)): r.voice_share for r in report.itertuples()}
    for r in report.itertuples():
        want = before.get((r.keyword, r.week_start))
        assert r.previous_voice_share == want or (want is None and r.previous_voice_share != r.previous_voice_share)
