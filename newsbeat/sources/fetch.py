"""The fetch stage of ingest: one API request per planned request, raw body kept.

Requests are rows; their query parameters are built as a map column in
Spark.  Two transports answer them:

* ``HttpTransport`` sends real GET requests from inside ``mapInPandas``: one
  client per task, bounded retries, and a failed call recorded as a row with
  a null status instead of stopping the job.  Spread requests with
  ``partitions`` to bound per-task latency and total concurrency.
* ``ArchiveTransport`` replays archived responses with a join, for offline
  runs, backfills and tests; it needs no network.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsbeat.operators.ingest import cap, ingest_messages, result_array, video_id_of
from newsbeat.session import cut_lineage
from newsbeat.sinks.topic import publish_messages

RESPONSE_FIELDS = "status:int,body:string,fetched_at:timestamp,latency_ms:int"


def news_params(requests: DataFrame) -> DataFrame:
    """Article search: keyword, date window and page size (one page, never paginated)."""
    return requests.withColumn("endpoint", F.lit("news")).withColumn("params", F.create_map(
        F.lit("q"), F.col("query"), F.lit("from"), F.col("published_after"),
        F.lit("to"), F.col("published_before"), F.lit("pageSize"), F.col("max_results").cast("string")))


def video_search_params(requests: DataFrame) -> DataFrame:
    """Video search: snippet part, keyword, result cap and publication window; first page only."""
    return requests.withColumn("endpoint", F.lit("search")).withColumn("params", F.create_map(
        F.lit("part"), F.lit("snippet"), F.lit("q"), F.col("query"),
        F.lit("maxResults"), F.col("max_results").cast("string"),
        F.lit("publishedAfter"), F.col("published_after"),
        F.lit("publishedBefore"), F.col("published_before")))


def comment_thread_params(videos: DataFrame) -> DataFrame:
    """Comment threads of one video; the date window applies to videos, not comments."""
    return videos.withColumn("endpoint", F.lit("comments")).withColumn("params", F.create_map(
        F.lit("part"), F.lit("snippet"), F.lit("videoId"), F.col("video_id"),
        F.lit("maxResults"), F.col("max_results").cast("string")))


@dataclass
class HttpTransport:
    """GET requests against ``base_urls[endpoint]`` with an API key parameter."""

    base_urls: dict[str, str]
    api_key: str
    key_param: str = "key"
    timeout_s: float = 30.0
    retries: int = 2
    partitions: int | None = None
    opener: Callable | None = field(default=None, repr=False)

    def url(self, endpoint: str, params: dict) -> str:
        query = {k: v for k, v in params.items() if v is not None}
        query[self.key_param] = self.api_key
        return f"{self.base_urls[endpoint]}?{urllib.parse.urlencode(query)}"

    def call(self, url: str) -> tuple[int | None, str | None, int | None]:
        open_ = self.opener or urllib.request.urlopen
        result: tuple[int | None, str | None, int | None] = (None, None, None)
        for _ in range(self.retries + 1):
            start = time.perf_counter()
            try:
                with open_(urllib.request.Request(url, headers={"Accept": "application/json"}),
                           timeout=self.timeout_s) as resp:
                    result = (int(resp.status), resp.read().decode("utf-8", "replace"),
                              int((time.perf_counter() - start) * 1000))
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", "replace") if err.fp else ""
                result = (int(err.code), body, int((time.perf_counter() - start) * 1000))
            except (urllib.error.URLError, OSError):
                result = (None, None, None)
            if result[0] is not None and result[0] < 500:
                break
        return result

    def fetch(self, requests: DataFrame) -> DataFrame:
        src = requests.repartition(self.partitions) if self.partitions else requests
        schema = src.schema.simpleString()[len("struct<"):-1] + "," + RESPONSE_FIELDS
        transport = self

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                out = []
                for endpoint, params in zip(pdf["endpoint"], pdf["params"]):
                    status, body, ms = transport.call(transport.url(endpoint, dict(params or {})))
                    out.append((status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ms))
                pdf = pdf.copy()
                pdf["status"] = pd.array([o[0] for o in out], dtype="Int32")
                pdf["body"] = [o[1] for o in out]
                pdf["fetched_at"] = pd.to_datetime([o[2] for o in out])
                pdf["latency_ms"] = pd.array([o[3] for o in out], dtype="Int32")
                yield pdf

        return src.mapInPandas(run, schema)


@dataclass
class ArchiveTransport:
    """Answer each request from an ``api_responses`` table of archived responses.

    A request gets the latest response of its spec (and video, for comment
    threads), as of its ``asked_at`` where it has one.
    """

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        keys = ["spec_id", "endpoint"] + (["video_id"] if "video_id" in requests.columns else [])
        archived = self.responses.select(*keys, "response_id", "status", "body", "fetched_at")
        order = F.struct("fetched_at", "response_id")
        if "asked_at" in requests.columns:
            latest = self._as_of(requests.select(*keys, "asked_at").distinct(), archived.select(*keys, order.alias("k")), keys)
            keys = [*keys, "asked_at"]
        else:
            latest = archived.groupBy(*keys).agg(F.max(order).alias("k"))
        picked = latest.select(*keys, "k.response_id").join(
            archived.select("response_id", "status", "body", "fetched_at"), "response_id")
        return (requests.join(picked, keys, "left")
                .withColumn("latency_ms", F.lit(None).cast("int")).drop("response_id"))

    @staticmethod
    def _as_of(asked: DataFrame, archived: DataFrame, keys: list[str]) -> DataFrame:
        """The latest response of each key at each time it was asked for.

        Responses between two times are reduced to their latest one first, so
        what is sorted per key grows with the times, not with the responses.
        The times are those of one micro-batch of ticks, and few.
        """
        times = sorted({r.asked_at for r in asked.select("asked_at").distinct().collect()})
        next_time = F.array_min(F.filter(F.array(*map(F.lit, times)), lambda t: t >= F.col("k.fetched_at")))
        between = archived.withColumn("asked_at", next_time).filter("asked_at is not null") \
            .groupBy(*keys, "asked_at").agg(F.max("k").alias("k"))
        so_far = Window.partitionBy(*keys).orderBy("asked_at")
        return asked.join(between, [*keys, "asked_at"], "full").withColumn("k", F.max("k").over(so_far))


def fetch_news(requests: DataFrame, transport) -> DataFrame:
    """One article-search response per planned news request."""
    return transport.fetch(news_params(requests.where(F.col("source") == "news")))


def fetch_videos(requests: DataFrame, transport) -> DataFrame:
    """One first-page video-search response per planned video request."""
    return transport.fetch(video_search_params(requests.where(F.col("source") == "video")))


def _poll_columns(requests: DataFrame) -> list[str]:
    """Which tick a request belongs to and when it was asked, for requests that are polls."""
    return [c for c in ("tick_id", "asked_at") if c in requests.columns]


def found_videos(searches: DataFrame) -> DataFrame:
    """(spec_id, name, query, max_results, video_id) for every video hit of fetched searches."""
    kept = ["spec_id", "name", "query", "max_results", *_poll_columns(searches)]
    hits = searches.select(*kept, F.explode(cap(result_array("body", "endpoint"), "max_results")).alias("item"))
    return (hits.select(*kept, video_id_of(F.col("item")).alias("video_id"))
            .where(F.col("video_id").isNotNull()))


def fetch_comments(searches: DataFrame, transport) -> DataFrame:
    """One comment-thread response per video found by a fetched search."""
    return transport.fetch(comment_thread_params(found_videos(searches)))



def fetch_all(requests: DataFrame, transport) -> DataFrame:
    """News and video-search responses for planned requests, plus comment
    threads of the videos found, with the columns ingest needs.

    The searches are stored before their videos are looked up, so each is sent
    once and the comments belong to the stored reply.
    """
    news = fetch_news(requests, transport)
    searches = cut_lineage(fetch_videos(requests, transport))
    comments = fetch_comments(searches, transport)
    cols = ["spec_id", "endpoint", "video_id", "status", "body", "fetched_at", *_poll_columns(requests)]
    return (news.withColumn("video_id", F.lit(None).cast("string")).select(*cols)
            .unionByName(searches.withColumn("video_id", F.lit(None).cast("string")).select(*cols))
            .unionByName(comments.select(*cols)))


def poll_sources(ticks: DataFrame, requests: DataFrame, transport, specs: DataFrame, checkpoint: str,
                 topic_path: str | None = None, kafka_servers: str | None = None, kafka_topic: str | None = None,
                 trigger: str | None = "10 seconds", catch_up: bool = False) -> StreamingQuery:
    """Send every planned request again on every tick and publish the messages.

    ``ticks`` is a stream of (tick_id, ticked_at), such as ``sources.ticks``.  A
    micro-batch that holds several ticks, as after a pause, polls for the last of
    them only; with ``catch_up`` it polls for each, which suits an archive that can
    answer as of any time.  Windows never move, so the same items are
    republished on every poll.

    Messages go to the Kafka topic or to ``topic_path/batch_id=N``, which a
    repeated micro-batch replaces.  Without a trigger, all ticks that have
    arrived are worked off and the stream stops.
    """
    def poll(batch: DataFrame, batch_id: int) -> None:
        due = batch.select("tick_id", F.col("ticked_at").alias("asked_at"))
        due = cut_lineage(due if catch_up else due.orderBy(F.desc("asked_at"), F.desc("tick_id")).limit(1))
        if due.isEmpty():
            return
        # Every tick asks every fetcher: that is what polling means.
        asked = requests.withColumn("tick", F.explode(F.array(*[
            F.struct(F.lit(t.tick_id).alias("tick_id"), F.lit(t.asked_at).alias("asked_at")) for t in due.collect()])))
        fetched = fetch_all(asked.select("*", "tick.*").drop("tick"), transport)
        messages = ingest_messages(fetched.withColumns({
            "response_id": F.xxhash64("tick_id", "spec_id", "endpoint", "video_id"), "fetched_at": F.col("asked_at")}), specs, with_origin=True)
        if kafka_servers:
            publish_messages(messages, kafka_servers=kafka_servers, topic=kafka_topic)
        else:
            messages.withColumnRenamed("fetched_at", "polled_at").write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")

    writer = ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()
