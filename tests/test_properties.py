"""Generated inputs: column functions against plain-Python definitions, and
results that must not depend on how the input is partitioned."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsbeat.functions.text import (STOP_WORDS, content_tokens, is_blank, make_snippet,
                                     normalize_keyword, tag_body, tag_name, tag_source)
from newsbeat.operators.enrich import enrich, replay_scorer
from newsbeat.operators.sentiment import decode_reply
from newsbeat.operators.vectorize import fit_vocabulary, tokenize_documents
from newsbeat.plans.bundle import corpus, load_bundle
from newsbeat.sources.messages import RECORD_KEY, distinct_records, read_messages
from newsbeat.sources.tables import read_table
from tests.conftest import data_dir, rows_of

STOP = set(STOP_WORDS)
BLANK = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x1680, *range(0x2000, 0x2007),
                          *range(0x2008, 0x200B), 0x205F, 0x3000]}
TAG = re.compile(r"^\[(NEWS|YTB) ([^\]]+)\] ")

# Generated texts mix letters, digits, punctuation, control characters, odd
# spaces, accents, emoji and tag-like prefixes.
pieces = st.sampled_from(["a", "Z", "9", "_", " ", "\t", "\n", "\r", "\x01", "\x1f", " ",
                          " ", "　", " ", "é", "ß", "İ", "\U0001F600", "'", "]", "[",
                          "[NEWS x] ", "[YTB ] ", "[YTB a b] ", "the", "The", "don't", "café_2",
                          "ＡＢ", "​"])
texts = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=40).map("".join),
                           st.text(max_size=30)), min_size=1, max_size=60)


def py_snippet(t: str) -> str:
    i, j = 0, len(t)
    while i < j and ord(t[i]) <= 0x20:
        i += 1
    while j > i and ord(t[j - 1]) <= 0x20:
        j -= 1
    return t[i:j][:512]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_text_functions_match_their_definitions(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", content_tokens("t").alias("tok"), is_blank("t").alias("blank"),
                     make_snippet("t").alias("snip"), tag_source("t").alias("src"),
                     tag_name("t").alias("name"), tag_body("t").alias("body"),
                     normalize_keyword(df.t.cast("binary")).alias("kw")).collect()
    for r in rows:
        t = values[r.i]
        want_tokens = [x for x in re.split(r"[^A-Za-z0-9_]+", (t or "").lower()) if x and x not in STOP]
        assert r.tok == want_tokens, t
        assert r.blank == (t is None or all(c in BLANK for c in t)), repr(t)
        if t is not None:
            assert r.snip == py_snippet(t), repr(t)
            m = TAG.match(t)
            assert (r.src, r.name, r.body) == ((m.group(1), m.group(2), t[m.end():]) if m else (None, None, t))
            assert r.kw == t.strip("".join(BLANK)).lower(), repr(t)


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10, 10), st.floats(allow_nan=False, allow_infinity=False,
                                                                          width=32),
              st.sampled_from(["POS", "NEG", "x", ""])),
    lambda inner: st.one_of(st.lists(inner, max_size=3),
                            st.dictionaries(st.sampled_from(["label", "score", "error", "k"]), inner, max_size=3)),
    max_leaves=8)


def py_reply(status, body):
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
    label, score = obj.get("label"), obj.get("score")
    return (label if isinstance(label, str) else "neutral",
            float(score) if isinstance(score, (int, float)) and not isinstance(score, bool) else 0.0)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([200, 204, 299, 300, 404, 503, None]),
                          st.one_of(json_values.map(json.dumps), st.sampled_from(["<html>", "", "[", None]))),
                min_size=1, max_size=40))
def test_reply_decoding_matches_its_definition(spark, replies):
    df = spark.createDataFrame([(i, s, b) for i, (s, b) in enumerate(replies)], "i int, s int, b string")
    for r in df.select("i", decode_reply("s", "b").alias("d")).collect():
        label, score = py_reply(*replies[r.i])
        assert r.d.label == label and abs(r.d.score - score) <= 1e-6 * max(1.0, abs(score)), replies[r.i]


def test_vocabulary_does_not_depend_on_partitioning(spark):
    docs = corpus(spark, data_dir("sf0.01"))
    cols = ["idx", "term", "cf", "df"]
    one = rows_of(fit_vocabulary(tokenize_documents(docs.repartition(1))), cols)
    seven = rows_of(fit_vocabulary(tokenize_documents(docs.repartition(7))), cols)
    assert one == seven


def test_enrichment_does_not_depend_on_partitioning(spark):
    path = data_dir("sf0.001")
    model = load_bundle(spark, path)
    scorer = replay_scorer(read_table(spark, path, "sentiment_replies"))
    landed = read_messages(spark, path).select(*RECORD_KEY, "value", "timestamp")
    cols = ["id", "event_time", "text", "sentiment_label", "sentiment_score", "category", "keywords"]
    one = rows_of(enrich(distinct_records(landed.repartition(1)), model, scorer, spark), cols)
    seven = rows_of(enrich(distinct_records(landed.repartition(7)), model, scorer, spark), cols)
    assert one == seven


# Generated API bodies: made-up articles, search hits and comment threads,
# plus bodies that are not JSON or lack the result array.
_missing = object()
_strings = st.sampled_from(["", " ", "T", "é \n x", "\U0001F600", "youtube#video", "youtube#channel", "v1"])
_field = st.one_of(st.just(_missing), st.none(), _strings)
_odd_field = st.one_of(_field, st.integers(-3, 3))


def _obj(**fields):
    return {k: v for k, v in fields.items() if v is not _missing}


articles = st.builds(lambda t, d: _obj(title=t, description=d), _field, _field)
hits = st.builds(lambda k, v: {"id": _obj(kind=k, videoId=v)}, _odd_field, _odd_field)
threads = st.builds(lambda t: {"snippet": {"topLevelComment": {"snippet": _obj(textOriginal=t)}}}, _odd_field)


def _body(array_name, elements):
    return st.one_of(st.lists(elements, max_size=5).map(lambda xs: json.dumps({array_name: xs})),
                     st.sampled_from(['{"status": "error"}', "<html>", '{"items": {}}', "[]", None]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_body("articles", articles), min_size=1, max_size=15),
       st.lists(_body("items", hits), min_size=1, max_size=15),
       st.lists(_body("items", threads), min_size=1, max_size=15))
def test_response_flattening_matches_its_definition(spark, news, searches, comments):
    from newsbeat.operators import ingest as I
    rows = ([(i, "news", None, b) for i, b in enumerate(news)]
            + [(100 + i, "search", None, b) for i, b in enumerate(searches)]
            + [(200 + i, "comments", "v", b) for i, b in enumerate(comments)])
    df = spark.createDataFrame(rows, "response_id long, endpoint string, video_id string, body string")

    def elements(body, name):
        try:
            v = json.loads(body) if body is not None else None
        except ValueError:
            return []
        return v.get(name) if isinstance(v, dict) and isinstance(v.get(name), list) else []

    want_articles = sorted((rid, pos, (a.get("title") or "") + " \n " + (a.get("description") or ""))
                           for rid, ep, _, b in rows if ep == "news"
                           for pos, a in enumerate(elements(b, "articles"), 1))
    got_articles = sorted((r.response_id, r.pos, r.text) for r in I.extract_articles(df).collect())
    assert got_articles == want_articles

    want_ids = sorted((rid, pos, h["id"]["videoId"]) for rid, ep, _, b in rows if ep == "search"
                      for pos, h in enumerate(elements(b, "items"), 1)
                      if h["id"].get("kind") == "youtube#video" and isinstance(h["id"].get("videoId"), str)
                      and h["id"]["videoId"] != "")
    assert sorted((r.response_id, r.pos, r.video_id) for r in I.extract_video_ids(df).collect()) == want_ids

    def text_of(t):
        return t["snippet"]["topLevelComment"]["snippet"].get("textOriginal")

    want_comments = sorted((rid, pos, text_of(t)) for rid, ep, _, b in rows if ep == "comments"
                           for pos, t in enumerate(elements(b, "items"), 1)
                           if isinstance(text_of(t), str) and text_of(t) != "")
    assert sorted((r.response_id, r.pos, r.text) for r in I.extract_comments(df).collect()) == want_comments
