"""Message-topic jobs against plain-Python recomputations over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from newsbeat.functions.text import STOP_WORDS
from newsbeat.plans import enrich_jobs, message_jobs
from tests.conftest import assert_close_rows, assert_same_rows, data_dir, norm, rows_of

FOLDERS = ["sf0.01", "odd"]
STOP = set(STOP_WORDS)
TAG = re.compile(r"^\[(NEWS|YTB) ([^\]]+)\] ")
# Blank text: U+0009..U+000D, U+001C..U+001F and the Unicode space
# separators except the no-break spaces U+00A0, U+2007 and U+202F.
BLANK = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x1680, *range(0x2000, 0x2007),
                          *range(0x2008, 0x200B), 0x205F, 0x3000]}


def landed(folder: str) -> list[dict]:
    table = pq.read_table(f"{data_dir(folder)}/messages.parquet").to_pylist()
    for row in table:
        ts = row["timestamp"]
        row["timestamp"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    return table


def records(folder: str) -> list[dict]:
    seen, out = set(), []
    for row in landed(folder):
        k = (row["topic"], row["partition"], row["offset"])
        if k not in seen:
            seen.add(k)
            out.append(row)
    return out


def text_of(row) -> str | None:
    return None if row["value"] is None else row["value"].decode("utf-8", "replace")


def keyword_of(row) -> str | None:
    return None if row["key"] is None else row["key"].decode("utf-8", "replace").strip(" ").lower()


def tokens(text: str | None) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]+", (text or "").lower()) if t and t not in STOP]


def no_visible(text: str | None) -> bool:
    return text is None or all(ord(c) <= 0x20 for c in text)


def is_blank(text: str | None) -> bool:
    return text is None or all(c in BLANK for c in text)


def snippet(text: str) -> str:
    i, j = 0, len(text)
    while i < j and ord(text[i]) <= 0x20:
        i += 1
    while j > i and ord(text[j - 1]) <= 0x20:
        j -= 1
    return text[i:j][:512]


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_volume_daily(spark, folder):
    groups = defaultdict(list)
    for r in records(folder):
        groups[(keyword_of(r), r["timestamp"].date())].append(text_of(r))
    want = Counter()
    for (kw, day), texts in groups.items():
        want[(kw, day.isoformat(), len(texts), len({t for t in texts if t is not None}),
              sum(no_visible(t) for t in texts))] += 1
    got = rows_of(message_jobs.keyword_volume_daily(spark, data_dir(folder)),
                  ["keyword", "day", "records", "distinct_texts", "blank_records"])
    assert_same_rows(got, want, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repost_counts(spark, folder):
    groups = defaultdict(list)
    for r in records(folder):
        if r["value"] is not None:
            groups[(keyword_of(r), text_of(r))].append(r["timestamp"])
    want = Counter((k, t, len(ts), norm(min(ts)), norm(max(ts)))
                   for (k, t), ts in groups.items() if len(ts) >= 2)
    got = rows_of(message_jobs.repost_counts(spark, data_dir(folder)),
                  ["keyword", "text", "copies", "first_time", "last_time"])
    assert_same_rows(got, want, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_strip_source_tag_and_source_mix(spark, folder):
    want, mix = Counter(), Counter()
    for r in records(folder):
        t = text_of(r)
        m = TAG.match(t) if t is not None else None
        src, name, body = (m.group(1), m.group(2), t[m.end():]) if m else (None, None, t)
        want[(r["topic"], r["partition"], r["offset"], src, name, body)] += 1
        mix[(keyword_of(r), src)] += 1
    got = rows_of(message_jobs.strip_source_tag(spark, data_dir(folder)),
                  ["topic", "partition", "offset", "source", "name", "body"])
    assert_same_rows(got, want, folder)
    got_mix = rows_of(message_jobs.source_mix_per_key(spark, data_dir(folder)),
                      ["keyword", "source", "records"])
    assert_same_rows(got_mix, Counter((k, s, n) for (k, s), n in mix.items()), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons(spark, folder):
    want = Counter()
    for r in records(folder):
        v = r["value"]
        if v is None:
            reason = "null_value"
        else:
            try:
                v.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            t = v.decode("utf-8", "replace")
            if not valid:
                reason = "bad_utf8"
            elif is_blank(t):
                reason = "blank"
            elif r["key"] is None:
                reason = "no_key"
            elif not TAG.match(t):
                reason = "no_tag"
            else:
                reason = "ok"
        want[(r["topic"], r["partition"], r["offset"], reason)] += 1
    got = rows_of(message_jobs.quarantine_messages(spark, data_dir(folder)),
                  ["topic", "partition", "offset", "reason"])
    assert_same_rows(got, want, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sentiment_requests_payloads_round_trip(spark, folder):
    want = Counter()
    for r in records(folder):
        t = text_of(r)
        if not is_blank(t):
            want[(r["topic"], r["partition"], r["offset"], snippet(t))] += 1
    df = enrich_jobs.sentiment_requests(spark, data_dir(folder))
    rows = df.collect()
    for row in rows:
        assert json.loads(row.payload) == {"inputs": row.snippet}
    got = Counter((r.topic, r.partition, r.offset, r.snippet) for r in rows)
    assert_same_rows(got, want, folder)


def decoded_reply(status, body):
    if status is None or not 200 <= status <= 299 or body is None:
        return "neutral", 0.0
    try:
        v = json.loads(body)
    except ValueError:
        return "neutral", 0.0
    obj = None
    if isinstance(v, list) and v:
        if isinstance(v[0], list) and v[0] and isinstance(v[0][0], dict):
            obj = v[0][0]
        elif isinstance(v[0], dict):
            obj = v[0]
    if obj is None:
        return "neutral", 0.0
    label = obj.get("label")
    score = obj.get("score")
    return (label if isinstance(label, str) else "neutral",
            float(score) if isinstance(score, (int, float)) and not isinstance(score, bool) else 0.0)


def replayed(folder: str) -> dict:
    latest = {}
    for rep in pq.read_table(f"{data_dir(folder)}/sentiment_replies.parquet").to_pylist():
        key = (rep["replied_at"], rep["request_id"])
        cur = latest.get(rep["inputs"])
        if cur is None or key > cur[0]:
            latest[rep["inputs"]] = (key, decoded_reply(rep["status"], rep["body"]))
    return {k: v[1] for k, v in latest.items()}


def sentiment_of(row, replies) -> tuple[str, float]:
    t = text_of(row)
    if is_blank(t):
        return "neutral", 0.0
    return replies.get(snippet(t), ("neutral", 0.0))


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_sentiment_replay(spark, folder):
    replies = replayed(folder)
    want = Counter()
    for r in records(folder):
        label, score = sentiment_of(r, replies)
        want[(r["topic"], r["partition"], r["offset"], label, round(score, 6))] += 1
    got = rows_of(enrich_jobs.score_sentiment_replay(spark, data_dir(folder)),
                  ["topic", "partition", "offset", "sentiment_label", "sentiment_score"])
    assert_same_rows(got, want, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_sentiment_daily(spark, folder):
    replies = replayed(folder)
    groups = defaultdict(list)
    for r in records(folder):
        label, score = sentiment_of(r, replies)
        groups[(keyword_of(r), r["timestamp"].date().isoformat(), label)].append(score)
    want = [(k, d, lab, len(s), sum(s) / len(s)) for (k, d, lab), s in groups.items()]
    got = [(r.keyword, r.day.isoformat(), r.sentiment_label, r.records, r.avg_score)
           for r in enrich_jobs.keyword_sentiment_daily(spark, data_dir(folder)).collect()]
    assert_close_rows(got, want, 3, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_terms_per_key(spark, folder):
    counts = defaultdict(Counter)
    for r in records(folder):
        counts[keyword_of(r)].update(tokens(text_of(r)))
    want = Counter()
    for kw, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (term, n) in enumerate(ranked, 1):
            want[(kw, i, term, n)] += 1
    got = rows_of(message_jobs.top_terms_per_key(spark, data_dir(folder)),
                  ["keyword", "rank", "term", "occurrences"])
    assert_same_rows(got, want, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trending_terms_daily(spark, folder):
    per_day = defaultdict(Counter)
    for r in records(folder):
        per_day[r["timestamp"].date()].update(tokens(text_of(r)))
    first = min(per_day)
    want = Counter()
    for day, c in per_day.items():
        if day == first:
            continue
        prev = per_day.get(day - dt.timedelta(days=1), Counter())
        scored = [(t, n, prev.get(t, 0), (n + 1) / (prev.get(t, 0) + 1)) for t, n in c.items() if n >= 5]
        scored.sort(key=lambda x: (-x[3], -x[1], x[0]))
        for i, (t, n, p, s) in enumerate(scored[:10], 1):
            want[(day.isoformat(), i, t, n, p, round(s, 6))] += 1
    got = rows_of(message_jobs.trending_terms_daily(spark, data_dir(folder)),
                  ["day", "rank", "term", "occurrences", "previous", "score"])
    assert_same_rows(got, want, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_heavy_terms_within_bounds(spark, folder):
    exact = Counter()
    for r in records(folder):
        exact.update(tokens(text_of(r)))
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    rows = message_jobs.approx_heavy_terms(spark, data_dir(folder)).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    listed = {r.term for r in rows}
    for r in rows:
        assert abs(r.occurrences - exact[r.term]) <= 0.001 * total
        assert exact[r.term] >= kth - 0.002 * total
    for term, n in exact.items():
        if n > kth + 0.002 * total:
            assert term in listed


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_texts_within_five_percent(spark, folder):
    groups = defaultdict(set)
    for r in landed(folder):
        groups[(keyword_of(r), r["timestamp"].date().isoformat())].add(text_of(r))
    got = {(r.keyword, r.day.isoformat()): r.distinct_texts
           for r in message_jobs.approx_distinct_texts(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for k, texts in groups.items():
        exact = len({t for t in texts if t is not None})
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


def _rank_ok(values: list[int], v: float, q: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_length_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in records(folder):
        t = text_of(r)
        if t is not None:
            groups[keyword_of(r)].append(len(t))
    rows = message_jobs.message_length_quantiles(spark, data_dir(folder)).collect()
    assert {r.keyword for r in rows} == set(groups)
    for r in rows:
        lengths = groups[r.keyword]
        assert r.records == len(lengths)
        assert _rank_ok(lengths, r.p50, 0.5) and _rank_ok(lengths, r.p95, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_write_lines_and_decode(spark, folder):
    rows = landed(folder)
    want = Counter(("Printer: " + text_of(r),) for r in rows if r["value"] is not None)
    assert_same_rows(rows_of(message_jobs.write_lines(spark, data_dir(folder)), ["line"]), want, folder)
    decoded = Counter((text_of(r), norm(r["timestamp"]), r["topic"], r["partition"], r["offset"])
                      for r in rows)
    got = rows_of(message_jobs.decode_messages(spark, data_dir(folder)),
                  ["text", "timestamp", "topic", "partition", "offset"])
    assert_same_rows(got, decoded, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reply_coverage_daily(spark, folder):
    inputs = {r["inputs"] for r in pq.read_table(f"{data_dir(folder)}/sentiment_replies.parquet").to_pylist()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in records(folder):
        t = text_of(r)
        c = want[r["timestamp"].date().isoformat()]
        c[0 if is_blank(t) else (1 if snippet(t) in inputs else 2)] += 1
        c[3] += 1
    got = rows_of(enrich_jobs.reply_coverage_daily(spark, data_dir(folder)),
                  ["day", "blank_records", "replied_records", "unreplied_records", "records"])
    assert_same_rows(got, Counter((d, *v) for d, v in want.items()), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_reports_add_up(spark, folder):
    path = data_dir(folder)
    by_key = enrich_jobs.keyword_category_daily(spark, path).groupBy("day", "category").sum("records")
    per_day = Counter({(r.day.isoformat(), r.category): r["sum(records)"] for r in by_key.collect()})
    volume = Counter({(r.day.isoformat(), r.category): r.records
                      for r in enrich_jobs.category_volume_daily(spark, path).collect()})
    assert per_day == volume
    assert sum(volume.values()) == len(records(folder))
    mix = enrich_jobs.category_sentiment_mix(spark, path).collect()
    replies = replayed(folder)
    labels = Counter(sentiment_of(r, replies)[0] for r in records(folder))
    summed = Counter()
    for r in mix:
        summed[r.sentiment_label] += r.records
    assert summed == labels


@pytest.mark.parametrize("folder", FOLDERS)
def test_replayed_service_calls_decode_to_replayed_sentiment(spark, folder):
    path = data_dir(folder)
    calls = enrich_jobs.score_sentiment_remote(spark, path)
    from newsbeat.operators.sentiment import decode_reply
    decoded = calls.select("topic", "partition", "offset", decode_reply("status", "body").alias("d"))
    got = rows_of(decoded.select("topic", "partition", "offset", "d.label", "d.score"),
                  ["topic", "partition", "offset", "label", "score"])
    replay = enrich_jobs.score_sentiment_replay(spark, path)
    non_blank = {(r.topic, r.partition, r.offset) for r in calls.select("topic", "partition", "offset").collect()}
    want = Counter((r.topic, r.partition, r.offset, r.sentiment_label, round(r.sentiment_score, 6))
                   for r in replay.collect() if (r.topic, r.partition, r.offset) in non_blank)
    assert got == want
    assert calls.count() == enrich_jobs.sentiment_requests(spark, path).count()
