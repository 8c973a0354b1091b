"""Enrichment: sentiment, topic category and top keywords for every record.

One function serves batch and streaming inputs.  The plan is a narrow chain
(decode, sentiment lookup, vectorize, classify, keyword lookup) whose only
shuffle is the reply lookup; the vectorizer, classifier and vocabulary are
small, bounded and shared by every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions.text import tag_body
from newsbeat.operators.classify import TopicModel
from newsbeat.operators.sentiment import (Transport, decode_reply, latest_replies, look_up_replies, request_snippet,
                                          score_remote)
from newsbeat.operators.vectorize import FEATURES, attach_keywords
from newsbeat.session import cut_lineage
from newsbeat.sources.messages import RECORD_KEY, decode_utf8, record_id

RESULT_COLUMNS = ["id", "event_time", "text", "sentiment_label", "sentiment_score", "category",
                  "keywords"]

# Adds sentiment_label, sentiment_score and sentiment_status (of the call; null if there was none or no reply).
Scorer = Callable[[DataFrame], DataFrame]


def replay_scorer(replies: DataFrame, store: bool = False) -> Scorer:
    """A scorer that looks sentiment up in logged service replies.

    With ``store`` the latest reply of each text is decoded and stored right away, so
    a stream does not read and decode all replies again for every micro-batch.
    """
    latest = cut_lineage(latest_replies(replies)) if store else latest_replies(replies)

    def score(df: DataFrame) -> DataFrame:
        return look_up_replies(df.withColumn("_snippet", request_snippet("text")), latest, "_snippet").drop("_snippet")

    return score


def remote_scorer(transport_factory: Callable[[], Transport]) -> Scorer:
    """A scorer that sends one request per record with text to the sentiment service."""
    def score(df: DataFrame) -> DataFrame:
        snippet = request_snippet("text")
        payload = F.when(snippet.isNotNull(), F.to_json(F.struct(snippet.alias("inputs"))))
        reply = decode_reply("status", "body")
        return (score_remote(df.withColumn("payload", payload), transport_factory)
                .withColumns({"sentiment_label": reply["label"], "sentiment_score": reply["score"]})
                .withColumnRenamed("status", "sentiment_status").drop("payload", "body", "latency_ms"))

    return score


def decode_records(records: DataFrame) -> DataFrame:
    """Record position, time and decoded text (null kept, tag kept, not truncated)."""
    return records.select(*RECORD_KEY, "timestamp", decode_utf8("value").alias("text"))


def enrich(records: DataFrame, model: TopicModel, scorer: Scorer, spark: SparkSession,
           keep_position: bool = False, strip_tag: bool = False) -> DataFrame:
    """The seven-column result table for distinct message records.

    ``records`` must already hold one row per (topic, partition, offset).
    By default the source tag stays in the text the models see, so source
    and fetcher name count as terms; ``strip_tag`` classifies and extracts
    keywords from the message body only.  Sentiment always uses the text as
    sent to the service, and ``text`` in the result is never altered.
    """
    return add_topics(scorer(decode_records(records)), model, spark, keep_position, strip_tag)


def add_topics(scored: DataFrame, model: TopicModel, spark: SparkSession, keep_position: bool = False,
               strip_tag: bool = False, keep_status: bool = False) -> DataFrame:
    """The result table for decoded records that have their sentiment; see ``enrich``."""
    model_text = tag_body("text") if strip_tag else F.col("text")
    featurized = model.featurize(scored.withColumn("_model_text", model_text), "_model_text")
    classified = model.classify(featurized.drop("_model_text"), "category")
    with_kw = attach_keywords(classified, model.vectorizer, spark, FEATURES).drop(FEATURES)
    cols = [record_id().alias("id"), F.col("timestamp").alias("event_time"), "text",
            "sentiment_label", "sentiment_score", "category", "keywords"]
    return with_kw.select(*(RECORD_KEY if keep_position else []), *cols, *(["sentiment_status"] if keep_status else []))
