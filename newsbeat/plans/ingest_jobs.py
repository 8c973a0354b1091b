"""Ingest jobs: requests, response flattening, caps, health and incremental publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.operators import ingest as I
from newsbeat.session import cut_lineage, fresh_dir
from newsbeat.sinks.results import table_exists
from newsbeat.sinks.topic import publish_messages
from newsbeat.sources import fetch as FE
from newsbeat.sources.tables import read_table


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_specs")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def plan_requests(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Dated requests of every fetch spec for ``as_of`` (default: today, UTC)."""
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    return I.plan_requests(_specs(spark, data_dir), day)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per article of every archived news response."""
    return I.extract_articles(_responses(spark, data_dir))


def article_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct news articles behind all polls, and when and by how many fetchers they were found."""
    return I.article_catalog(_responses(spark, data_dir))


def extract_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video ids found by archived video searches (channels, playlists and empty ids skipped)."""
    return I.extract_video_ids(_responses(spark, data_dir))


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per non-empty top-level comment of every archived comment-thread response."""
    return I.extract_comments(_responses(spark, data_dir))


def video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each found video paired with the comments fetched for it right after its search."""
    return I.video_comments(_responses(spark, data_dir))


def cap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-array length of every parseable response before and after its spec's cap."""
    return I.cap_results(_responses(spark, data_dir), _specs(spark, data_dir))


def validate_responses(spark: SparkSession, data_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Outcome of every archived response; failures are set aside in a quarantine table."""
    responses = _responses(spark, data_dir)
    failed = responses.withColumn("outcome", I.response_outcome()).where(F.col("outcome") != "ok")
    failed.write.mode("append").parquet(quarantine_path or fresh_dir(spark, "response-quarantine"))
    return I.validate_responses(responses)


def response_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived responses per (spec, endpoint, UTC day, outcome)."""
    return I.response_health_daily(_responses(spark, data_dir))


def ingest_messages(spark: SparkSession, data_dir: str, topic_path: str | None = None) -> DataFrame:
    """(response_id, pos, key, value) messages, also published to a message folder."""
    messages = I.ingest_messages(_responses(spark, data_dir), _specs(spark, data_dir))
    publish_messages(messages, path=topic_path or fresh_dir(spark, "message-topic"))
    return messages


def _origin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ingest_messages(_responses(spark, data_dir), _specs(spark, data_dir), with_origin=True)


def incremental_ingest(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Messages emitted for the first time by their spec, across polls and runs.

    Specs and SHA-256 digests of emitted messages live in a state table; a run emits
    the earliest occurrence of every new pair and appends it to the state, so
    re-running over the same responses emits nothing.
    """
    state = state_path or fresh_dir(spark, "ingest-state")
    digest = F.sha2("value", 256)
    first = I.first_emissions(_origin_messages(spark, data_dir))
    if table_exists(spark, state):
        seen = spark.read.parquet(state).select("spec_id", "digest")
        first = first.withColumn("digest", digest).join(seen, ["spec_id", "digest"], "left_anti")
    new = cut_lineage(first.select("response_id", "pos", "spec_id", "key", "value"))
    new.select("spec_id", digest.alias("digest")).write.mode("append").parquet(state)
    return new


def repeated_poll_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a fetcher republished on several polls, with first and last poll times."""
    return I.repeated_poll_items(_origin_messages(spark, data_dir))


def spec_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and ingested messages per fetch spec, including specs without responses."""
    return I.spec_yield(_specs(spark, data_dir), _responses(spark, data_dir),
                        _origin_messages(spark, data_dir))


def video_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per found video: times found, distinct finding specs and extracted comments."""
    return I.video_fanout(_responses(spark, data_dir))


def _replay(spark: SparkSession, data_dir: str) -> FE.ArchiveTransport:
    return FE.ArchiveTransport(_responses(spark, data_dir))


def fetch_news(spark: SparkSession, data_dir: str, transport=None, as_of: str | None = None) -> DataFrame:
    """One article-search response per planned news request.

    Without a transport the archived responses are replayed (the latest one
    per spec); pass ``fetch.HttpTransport`` to call the live API.
    """
    requests = plan_requests(spark, data_dir, as_of)
    return FE.fetch_news(requests, transport or _replay(spark, data_dir))


def fetch_videos(spark: SparkSession, data_dir: str, transport=None, as_of: str | None = None) -> DataFrame:
    """One first-page video-search response per planned video request."""
    requests = plan_requests(spark, data_dir, as_of)
    return FE.fetch_videos(requests, transport or _replay(spark, data_dir))


def fetch_comments(spark: SparkSession, data_dir: str, transport=None, as_of: str | None = None) -> DataFrame:
    """One comment-thread response per video found by the fetched searches."""
    t = transport or _replay(spark, data_dir)
    return FE.fetch_comments(fetch_videos(spark, data_dir, t, as_of), t)
