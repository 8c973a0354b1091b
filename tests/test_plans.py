"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from newsbeat.operators import ingest
from newsbeat.plans import corpus_jobs, enrich_jobs, message_jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def message_read_schemas(plan: str) -> list[str]:
    return [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "offset" in m]


def test_enrichment_stays_in_the_jvm_and_prunes_columns(spark):
    plan = plan_of(enrich_jobs.enriched(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("BroadcastHashJoin") >= 3
    for schema in message_read_schemas(plan):
        assert "key:" not in schema and "timestampType" not in schema


def test_reports_shuffle_no_text_when_they_do_not_need_it(spark):
    for job in (message_jobs.late_messages, message_jobs.partition_summary, message_jobs.offset_gaps):
        plan = plan_of(job(spark, data_dir("sf0.01")))
        for schema in message_read_schemas(plan):
            assert "value:" not in schema and "key:" not in schema
    plan = plan_of(enrich_jobs.predict_category(spark, data_dir("sf0.01")))
    exchanges = re.findall(r"Exchange[^\n]*\nInput \[\d+\]: \[([^\]]*)\]", plan)
    hashed = [cols for cols in exchanges if "category" in cols]
    assert hashed and all("text" not in cols and "value" not in cols for cols in hashed)


def test_top_n_per_group_limits_before_the_shuffle(spark):
    plan = plan_of(message_jobs.top_terms_per_key(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_corpus_keywords_rank_inside_rows(spark):
    plan = plan_of(corpus_jobs.corpus_top_keywords(spark, data_dir("sf0.01")))
    assert "Window" not in plan and "BroadcastHashJoin" in plan


def test_video_comments_are_joined_without_a_broadcast(spark):
    # Made-up responses: one search that finds one video, and the comments fetched for it a second later.
    at = dt.datetime(2026, 11, 1, 12)
    found = '{"items": [{"id": {"kind": "youtube#video", "videoId": "v1"}}]}'
    thread = '{"items": [{"snippet": {"topLevelComment": {"snippet": {"textOriginal": "nice"}}}}]}'
    responses = spark.createDataFrame(
        [(1, 7, "search", None, at, found), (2, 7, "comments", "v1", at + dt.timedelta(seconds=1), thread)],
        "response_id long, spec_id long, endpoint string, video_id string, fetched_at timestamp, body string")
    pairs = ingest.video_comments(responses)
    assert [tuple(r) for r in pairs.collect()] == [(1, 1, "v1", 2, 1, "nice")]
    assert "Broadcast" not in plan_of(pairs)
