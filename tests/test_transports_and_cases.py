"""Transports, polling and hand-computed response, reply and request cases."""

from __future__ import annotations

import io
import json
import tempfile
import time
import urllib.error
import urllib.parse
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsbeat.functions.text import is_blank, make_snippet, tag_source
from newsbeat.operators import ingest as I
from newsbeat.operators import sentiment as S
from newsbeat.plans import ingest_jobs
from newsbeat.sources import fetch as FE
from newsbeat.sources.tables import read_table
from newsbeat.sources.ticks import TickSource
from newsbeat.streaming import jobs as stream_jobs
from tests.conftest import data_dir


class FakeResponse(io.BytesIO):
    def __init__(self, status: int, body: str):
        super().__init__(body.encode("utf-8"))
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_builds_requests_and_records_failures():
    seen = []
    script = iter([FakeResponse(200, '{"articles": []}'), "503", FakeResponse(200, "{}"), "down"])

    def opener(req, timeout):
        seen.append(req.full_url)
        step = next(script)
        if step == "503":
            raise urllib.error.HTTPError(req.full_url, 503, "busy", {}, io.BytesIO(b"<html>"))
        if step == "down":
            raise urllib.error.URLError("no route")
        return step

    t = FE.HttpTransport({"news": "https://api.example.invalid/search"}, api_key="k-test",
                         key_param="apiKey", retries=1, opener=opener)
    first = t.call(t.url("news", {"q": "acme corp", "pageSize": "3", "from": None}))
    assert first[0] == 200 and first[1] == '{"articles": []}' and first[2] >= 0
    query = urllib.parse.parse_qs(urllib.parse.urlparse(seen[0]).query)
    assert query == {"q": ["acme corp"], "pageSize": ["3"], "apiKey": ["k-test"]}
    retried = t.call(t.url("news", {"q": "x"}))
    assert retried[0] == 200 and len(seen) == 3
    failed = FE.HttpTransport({"news": "https://api.example.invalid"}, "k", retries=0, opener=opener)
    assert failed.call("https://api.example.invalid") == (None, None, None)


def test_http_fetch_runs_in_tasks(spark):
    def opener(req, timeout):
        q = urllib.parse.parse_qs(urllib.parse.urlparse(req.full_url).query)
        return FakeResponse(200, json.dumps({"articles": [{"title": q["q"][0], "description": "d"}]}))

    requests = spark.createDataFrame(
        [(1, "news", "n1", "acme", "2024-01-01T00:00:00Z", "2024-01-10T00:00:00Z", 3),
         (2, "video", "v1", "acme", "2024-01-01T00:00:00Z", "2024-01-10T00:00:00Z", 2)],
        "spec_id long, source string, name string, query string, published_after string, "
        "published_before string, max_results int")
    t = FE.HttpTransport({"news": "https://news.example.invalid"}, "k", opener=opener, partitions=2)
    rows = FE.fetch_news(requests, t).collect()
    assert len(rows) == 1 and rows[0].status == 200
    assert json.loads(rows[0].body)["articles"][0]["title"] == "acme"


def test_remote_sentiment_scoring_sends_one_authenticated_post_per_row(spark):
    def opener(req, timeout):
        # The fake service runs inside the task; it echoes what it received.
        echo = {"auth": req.get_header("Authorization"), "sent": json.loads(req.data)}
        return FakeResponse(200, json.dumps([[{"label": "POS", "score": 0.9, "echo": echo}]]))

    records = spark.createDataFrame([(1, "  great launch\n"), (2, " \t "), (3, None)], "id int, text string")
    requests = S.sentiment_requests(records)
    def factory():
        return S.http_transport("https://model.example.invalid", "t-test", opener=opener)

    out = S.score_remote(requests, factory).collect()
    assert [r.id for r in out] == [1] and out[0].status == 200
    scored = S.score_remote(requests, factory).select(S.decode_reply("status", "body").alias("d"))
    assert scored.first().d.label == "POS"
    echo = json.loads(out[0].body)[0][0]["echo"]
    assert echo == {"auth": "Bearer t-test", "sent": {"inputs": "great launch"}}


def test_archive_replay_fetches_one_response_per_request(spark):
    path = data_dir("sf0.01")
    specs = read_table(spark, path, "fetch_specs")
    news = ingest_jobs.fetch_news(spark, path).collect()
    assert len(news) == specs.where(F.col("source") == "news").count()
    responses = read_table(spark, path, "api_responses")
    latest = (responses.where(F.col("endpoint") == "news").groupBy("spec_id")
              .agg(F.max(F.struct("fetched_at", "response_id")).alias("k"))
              .select("spec_id", F.col("k.response_id").alias("rid"))
              .join(responses.select(F.col("response_id").alias("rid"), "body"), "rid"))
    want = {r.spec_id: r.body for r in latest.collect()}
    assert {r.spec_id: r.body for r in news if r.body is not None} == want


def test_poll_sources_republishes_on_every_tick(spark):
    path = data_dir("sf0.001")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    requests = ingest_jobs.plan_requests(spark, path, as_of="2026-12-01")
    transport = FE.ArchiveTransport(read_table(spark, path, "api_responses"))
    specs = read_table(spark, path, "fetch_specs")
    spark.dataSource.register(TickSource)
    ticks = spark.readStream.format("ticks").option("seconds", 2).load()
    q = FE.poll_sources(ticks, requests, transport, specs, f"{scratch}/ckpt", f"{scratch}/out", trigger="2 seconds")
    deadline = time.time() + 90
    while time.time() < deadline and len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(1)
    q.stop()
    out = spark.read.parquet(f"{scratch}/out")
    polls = [r.polled_at for r in out.select("polled_at").distinct().collect()]
    assert len(polls) >= 2 and all(p.second % 2 == 0 and p.microsecond == 0 for p in polls)
    per_poll = [sorted((r.key, r.value) for r in out.where(F.col("polled_at") == p).collect()) for p in polls]
    assert all(p == per_poll[0] for p in per_poll) and per_poll[0]


def test_ticks_resume_without_repeats():
    reader = TickSource({"seconds": "5", "after": "100"}).streamReader(None)
    assert reader.initialOffset() == {"tick": 100}
    parts = [p for start, end in ((100, 102), (102, 102), (102, 105)) for p in reader.partitions({"tick": start}, {"tick": end})]
    got = [row for part in parts for row in reader.read(part)]
    assert [tick for tick, _ in got] == [101, 102, 103, 104, 105]
    assert all(at.timestamp() == 5 * tick for tick, at in got)
    assert TickSource({}).streamReader(None).initialOffset()["tick"] == pytest.approx(time.time() / 10, abs=2)


def test_replayed_ticks_see_the_archive_of_their_time(spark):
    folder, scratch = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ticks = spark.read.parquet(f"{folder}/poll_ticks.parquet")
    run = {"topic_path": f"{scratch}/topic", "checkpoint": f"{scratch}/ckpt", "ticks_path": f"{scratch}/ticks/*"}
    for i in range(2):
        ticks.where(f"tick_id % 2 = {i}").coalesce(1).write.parquet(f"{scratch}/ticks/f{i}")
        got = stream_jobs.poll_sources(spark, folder, **run)
    # For each firing and fetcher, the messages of the latest responses until then, looked up one by one.
    at = defaultdict(list)
    for r in read_table(spark, folder, "api_responses").orderBy("fetched_at", "response_id").collect():
        at[r.spec_id, r.endpoint, r.video_id].append(r)
    messages, specs = defaultdict(list), {r.spec_id: r for r in read_table(spark, folder, "fetch_specs").collect()}
    for m in ingest_jobs.I.ingest_messages(read_table(spark, folder, "api_responses"), read_table(spark, folder, "fetch_specs")).collect():
        messages[m.response_id].append((m.key, m.value))
    videos = defaultdict(list)
    for r in ingest_jobs.extract_video_ids(spark, folder).collect():
        videos[r.response_id].append((r.pos, r.video_id))
    want = Counter()
    for tick in ticks.collect():
        def latest(*key):
            return next((r for r in reversed(at[key]) if r.fetched_at <= tick.ticked_at), None)
        for spec in specs.values():
            answers = [latest(spec.spec_id, "news", None)] if spec.source == "news" else []
            search = latest(spec.spec_id, "search", None) if spec.source == "video" else None
            for pos, video in videos[search.response_id] if search else []:
                if spec.max_results is None or pos <= spec.max_results:
                    answers.append(latest(spec.spec_id, "comments", video))
            for a in filter(None, answers):
                want.update((tick.ticked_at, spec.spec_id, *m) for m in messages[a.response_id])
    assert Counter((r.polled_at, r.spec_id, r.key, r.value) for r in got.collect()) == want and want


# Made-up replies covering every shape the service produced or could produce.
REPLIES = [
    (1, 200, '[[{"label":"POS","score":0.2},{"label":"NEG","score":0.8}]]', "POS", 0.2, "ok"),
    (2, 200, '[{"label":"NEG","score":0.7}]', "NEG", 0.7, "ok"),
    (3, 200, '[{"score":1}]', "neutral", 1.0, "ok"),
    (4, 200, '[{"label":"x"}]', "x", 0.0, "ok"),
    (5, 200, "[]", "neutral", 0.0, "no_result"),
    (6, 200, "[[]]", "neutral", 0.0, "no_result"),
    (7, 200, '{"error":"loading"}', "neutral", 0.0, "error_object"),
    (8, 200, '{"label":"a","score":0.5}', "neutral", 0.0, "no_result"),
    (9, 503, '[{"label":"NEG","score":0.7}]', "neutral", 0.0, "http_error"),
    (10, 200, "<html>", "neutral", 0.0, "not_json"),
    (11, None, None, "neutral", 0.0, "transport_error"),
    (12, 200, '[[{"label":"P","score":1e-3}]]', "P", 0.001, "ok"),
    (13, 200, '[{"label":5,"score":"0.4"}]', "neutral", 0.0, "ok"),
    (14, 204, '[[{"label":"NEU","score":0.5}]', "neutral", 0.0, "not_json"),
]


def test_reply_decoding_cases(spark):
    df = spark.createDataFrame([r[:3] for r in REPLIES], "request_id int, status int, body string")
    got = {r.request_id: (r.label, round(r.score, 9), r.outcome) for r in df.select(
        "request_id", S.decode_reply("status", "body")["label"].alias("label"),
        S.decode_reply("status", "body")["score"].alias("score"),
        S.reply_outcome("status", "body").alias("outcome")).collect()}
    assert got == {r[0]: (r[3], r[4], r[5]) for r in REPLIES}


def test_request_text_cases(spark):
    # Made-up texts: padding with tabs and newlines, long ASCII, emoji, and quotes.
    texts = ["\t\tHello\n\n", "a" * 600, "\U0001F600" * 300, 'say "hi" \\ \x01 end', "　", " "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = {r.i: r for r in df.select("i", make_snippet("text").alias("s"),
                                      is_blank("text").alias("b")).collect()}
    assert rows[0].s == "Hello" and len(rows[1].s) == 512 and len(rows[2].s) == 300
    assert rows[4].b and not rows[5].b
    payload = S.sentiment_requests(df).where("i = 3").first().payload
    assert json.loads(payload) == {"inputs": 'say "hi" \\ \x01 end'}


def test_response_flattening_cases(spark):
    # Made-up API bodies shaped like the archived ones.
    rows = [
        (1, 7, "news", None, '{"articles":[{"title":"T","description":"D"},{"title":"T2","description":null},{}]}'),
        (2, 7, "news", None, '{"status":"error"}'),
        (3, 8, "search", None, '{"items":[{"id":{"kind":"youtube#video","videoId":"v1"}},'
                               '{"id":{"kind":"youtube#channel","channelId":"c"}},'
                               '{"id":{"kind":"youtube#video","videoId":""}}]}'),
        (4, 8, "comments", "v1", '{"items":[{"snippet":{"topLevelComment":{"snippet":{"textOriginal":"nice"}}}},'
                                 '{"snippet":{"topLevelComment":{"snippet":{"textOriginal":""}}}},'
                                 '{"snippet":{"topLevelComment":{"snippet":{"textOriginal":" "}}}},'
                                 '{"snippet":{"topLevelComment":{"snippet":{}}}}]}'),
        (5, 8, "news", None, '{"articles": [{"title": "cut'),
    ]
    responses = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], None, 200, r[4]) for r in rows],
        "response_id long, spec_id long, endpoint string, video_id string, fetched_at timestamp, "
        "status int, body string")
    assert [r.text for r in I.extract_articles(responses).orderBy("response_id", "pos").collect()] == \
        ["T \n D", "T2 \n ", " \n "]
    assert [(r.pos, r.video_id) for r in I.extract_video_ids(responses).collect()] == [(1, "v1")]
    assert [(r.pos, r.text) for r in I.extract_comments(responses).orderBy("pos").collect()] == \
        [(1, "nice"), (3, " ")]
    specs = spark.createDataFrame([(7, "a", "news", "acme", 40, 30, 2), (8, "a", "video", "acme", 10, 1, None)],
                                  "spec_id long, name string, source string, query string, "
                                  "from_days_ago int, to_days_ago int, max_results int")
    msgs = I.ingest_messages(responses, specs).orderBy("response_id", "pos").collect()
    assert [(m.key, m.value) for m in msgs] == [("acme", "[NEWS a] T \n D"), ("acme", "[NEWS a] T2 \n "),
                                                ("acme", "[YTB a] nice"), ("acme", "[YTB a]  ")]
    planned = I.plan_requests(specs, "2024-01-31").orderBy("spec_id").collect()
    assert (planned[1].published_after, planned[1].published_before) == \
        ("2024-01-21T00:00:00Z", "2024-01-30T00:00:00Z")
    assert [r.s for r in spark.createDataFrame([("[YTB a] nice",), ("[NEWS ] x",), ("nope",)], "t string")
            .select(tag_source("t").alias("s")).collect()] == ["YTB", None, None]


def test_line_terminators_are_not_blank_and_not_trimmed(spark):
    from newsbeat.functions.text import has_no_visible_char, normalize_keyword
    # NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR are line terminators, not
    # blank characters, and they are above U+0020.
    texts = ["\x85", "\u2028", "\u2029", "abc \x85", " \u2028", "ok\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = {r.i: r for r in df.select("i", is_blank("t").alias("b"), make_snippet("t").alias("s"),
                                      has_no_visible_char("t").alias("v"),
                                      normalize_keyword(df.t.cast("binary")).alias("k")).collect()}
    assert [rows[i].b for i in range(6)] == [False, False, False, False, False, False]
    assert [rows[i].v for i in range(6)] == [False, False, False, False, False, False]
    assert rows[3].s == "abc \x85" and rows[4].s == "\u2028" and rows[5].s == "ok"
    assert rows[3].k == "abc \x85"
