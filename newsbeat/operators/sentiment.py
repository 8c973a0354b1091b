"""Sentiment: request building, reply decoding, offline replay and remote scoring.

Everything except the remote call is a column expression.  Replies are
decoded with Spark's variant JSON functions, which reject bare objects and
invalid bodies instead of coercing them, so every odd shape falls back to
('neutral', 0.0).
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.json import parse_json
from newsbeat.functions.text import is_blank, make_snippet

NEUTRAL = "neutral"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_success(status: str | Column) -> Column:
    s = _c(status)
    return F.coalesce((s >= 200) & (s <= 299), F.lit(False))


def first_result(body: str | Column) -> Column:
    """The first object of ``[[{...}, ...]]`` or ``[{...}, ...]``, else null."""
    v = parse_json(body)
    nested = F.try_variant_get(v, "$[0][0]", "variant")
    flat = F.try_variant_get(v, "$[0]", "variant")
    return F.when(is_object(nested), nested).when(is_object(flat), flat)


def _member(obj: Column, name: str) -> tuple[Column, Column]:
    value = F.try_variant_get(obj, f"$.{name}", "variant")
    return value, F.schema_of_variant(value)


def decode_reply(status: str | Column, body: str | Column) -> Column:
    """struct<label, score> of one reply; failures and odd shapes give neutral, 0.0.

    The first object is taken, not the highest score; a missing or non-string
    label and a missing or non-numeric score default independently.
    """
    obj = F.when(is_success(status), first_result(body))
    label_v, label_t = _member(obj, "label")
    score_v, score_t = _member(obj, "score")
    label = F.when(label_t == "STRING", F.try_variant_get(label_v, "$", "string"))
    numeric = score_t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    score = F.when(numeric, F.try_variant_get(score_v, "$", "double"))
    return F.struct(F.coalesce(label, F.lit(NEUTRAL)).alias("label"),
                    F.coalesce(score, F.lit(0.0)).alias("score"))


def reply_outcome(status: str | Column, body: str | Column) -> Column:
    """transport_error, http_error, not_json, error_object, ok or no_result."""
    s, b = _c(status), _c(body)
    v = parse_json(b)
    error_member = F.try_variant_get(v, "$.error", "variant")
    return (F.when(s.isNull(), F.lit("transport_error"))
            .when(~is_success(s), F.lit("http_error"))
            .when(v.isNull(), F.lit("not_json"))
            .when(is_object(v) & error_member.isNotNull(), F.lit("error_object"))
            .when(first_result(b).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("no_result")))


def decode_sentiment(replies: DataFrame) -> DataFrame:
    """(request_id, label, score) for every logged reply."""
    d = decode_reply("status", "body")
    return replies.select("request_id", d["label"].alias("label"), d["score"].alias("score"))


def sentiment_requests(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Records that need scoring, with ``snippet`` and JSON ``payload``.

    Blank texts get no request.  The payload is ``{"inputs": snippet}``;
    Spark's JSON writer escapes quotes, backslashes and control characters.
    """
    snippet = make_snippet(text_col)
    return (records.where(~is_blank(text_col))
            .withColumn("snippet", snippet)
            .withColumn("payload", F.to_json(F.struct(F.col("snippet").alias("inputs")))))


def latest_replies(replies: DataFrame) -> DataFrame:
    """(inputs, label, score, reply_status): the decoded reply with the latest
    replied_at, then the larger request_id, for every distinct input.

    Replies are decoded before the shuffle, and the pick is a partially
    aggregated max_by, so a hot input costs one row per map task.
    """
    d = decode_reply("status", "body")
    order = F.struct("replied_at", "request_id")
    picked = (replies.select("inputs", order.alias("o"),
                             F.struct(d["label"].alias("label"), d["score"].alias("score"),
                                      F.col("status").alias("reply_status")).alias("r"))
              .groupBy("inputs").agg(F.max_by("r", "o").alias("r")))
    return picked.select("inputs", "r.*")


def request_snippet(text: str | Column) -> Column:
    """The snippet a record is scored by, or null for blank text (no request)."""
    return F.when(~is_blank(text), make_snippet(text))


def look_up_replies(df: DataFrame, latest: DataFrame, snippet_col: str) -> DataFrame:
    """Add sentiment_label, sentiment_score and sentiment_status from ``latest_replies``.

    A null snippet (blank text) is neutral without a lookup; others match a
    reply whose inputs equal the snippet exactly.  The join is a plain
    equi-join, so adaptive execution may broadcast a small reply table or
    split a hot snippet's partition.
    """
    joined = df.join(latest.withColumnRenamed("inputs", snippet_col), on=snippet_col, how="left")
    return (joined.withColumn("sentiment_label", F.coalesce(F.col("label"), F.lit(NEUTRAL)))
            .withColumn("sentiment_score", F.coalesce(F.col("score"), F.lit(0.0)))
            .withColumn("sentiment_status", F.col("reply_status").cast("int"))
            .drop("label", "score", "reply_status"))


def replay_by_snippet(df: DataFrame, replies: DataFrame, snippet_col: str) -> DataFrame:
    """Add label and score for a column of request snippets from logged replies."""
    return look_up_replies(df, latest_replies(replies), snippet_col).drop("sentiment_status")


def reply_repairs(replies: DataFrame) -> DataFrame:
    """(snippet, failure, sentiment_label, sentiment_score) of snippets whose first call failed.

    Label and score come from the latest successful reply and are null
    without one; a later failure never undoes a success.
    """
    at, ok = F.struct("replied_at", "request_id"), F.col("outcome") == "ok"
    calls = replies.select("inputs", at.alias("at"), reply_outcome("status", "body").alias("outcome"),
                           decode_reply("status", "body").alias("result"))
    return (calls.groupBy(F.col("inputs").alias("snippet"))
            .agg(F.min_by("outcome", "at").alias("failure"), F.max_by("result", F.when(ok, F.col("at"))).alias("r"))
            .where(F.col("failure") != "ok")
            .select("snippet", "failure", F.col("r.label").alias("sentiment_label"),
                    F.col("r.score").alias("sentiment_score")))


# --- remote scoring -------------------------------------------------------

Transport = Callable[[list[str]], list[tuple[int | None, str | None, int | None]]]


def http_transport(endpoint: str, token: str, timeout_s: float = 30.0, retries: int = 2,
                   opener: Callable | None = None, in_flight: int = 8) -> Transport:
    """One authenticated JSON POST per payload, timed in whole milliseconds.

    A task waits for up to ``in_flight`` replies at once and returns them in the order
    of the payloads, so tasks times ``in_flight`` bounds the load on the service.
    Transport failures give a null status and body instead of failing the
    task; a bounded number of retries is made for them and for 5xx replies.
    """
    open_ = opener or urllib.request.urlopen

    def ask(payload: str) -> tuple[int | None, str | None, int | None]:
        result: tuple[int | None, str | None, int | None] = (None, None, None)
        for _ in range(retries + 1):
            req = urllib.request.Request(
                endpoint, data=payload.encode("utf-8"), method="POST",
                headers={"Authorization": f"Bearer {token}",
                         "Content-Type": "application/json", "Accept": "application/json"})
            start = time.perf_counter()
            try:
                with open_(req, timeout=timeout_s) as resp:
                    body = resp.read().decode("utf-8", "replace")
                    result = (int(resp.status), body, int((time.perf_counter() - start) * 1000))
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", "replace") if err.fp else ""
                result = (int(err.code), body, int((time.perf_counter() - start) * 1000))
            except (urllib.error.URLError, OSError):
                result = (None, None, None)
            if result[0] is not None and result[0] < 500:
                break
        return result

    def send(payloads: list[str]) -> list[tuple[int | None, str | None, int | None]]:
        with ThreadPoolExecutor(in_flight) as pool:
            return list(pool.map(ask, payloads))

    return send


def score_remote(requests: DataFrame, transport_factory: Callable[[], Transport],
                 partitions: int | None = None) -> DataFrame:
    """Send every ``payload`` and keep status, body and latency_ms.

    Calls run inside ``mapInPandas``: one client per task, one request per
    row; a row with a null payload sends none.  ``partitions`` spreads the requests (and so the concurrency) evenly.
    """
    src = requests.repartition(partitions) if partitions else requests
    schema = src.schema.simpleString()[len("struct<"):-1] + ",status:int,body:string,latency_ms:int"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()
        for pdf in batches:
            asked = pdf["payload"].notna()
            answers = iter(send(pdf.loc[asked, "payload"].tolist()))
            results = [next(answers) if sent else (None, None, None) for sent in asked]
            pdf = pdf.copy()
            pdf["status"] = pd.array([r[0] for r in results], dtype="Int32")
            pdf["body"] = [r[1] for r in results]
            pdf["latency_ms"] = pd.array([r[2] for r in results], dtype="Int32")
            yield pdf

    return src.mapInPandas(call, schema)


class ReplyArchive:
    """Answer sentiment requests from logged replies instead of the live service.

    Each payload's snippet is matched exactly to a logged ``inputs``; the
    latest reply (then the larger request id) supplies status, body and
    latency.  A snippet that was never logged is recorded like a failed call:
    null status, body and latency.  This is a join, not a per-row lookup.
    """

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def score(self, requests: DataFrame) -> DataFrame:
        order = F.struct("replied_at", "request_id")
        reply = F.struct("status", "body", "latency_ms")
        latest = (self.replies.groupBy("inputs").agg(F.max_by(reply, order).alias("r"))
                  .select(F.col("inputs").alias("snippet"), "r.status", "r.body", "r.latency_ms"))
        return requests.join(latest, "snippet", "left")


def score_requests(requests: DataFrame, transport) -> DataFrame:
    """Status, body and latency for every request, from a live or archived service.

    ``transport`` is a ``ReplyArchive`` or a factory of HTTP transports (see
    ``http_transport``), which is called once per task.
    """
    if isinstance(transport, ReplyArchive):
        return transport.score(requests)
    return score_remote(requests, transport)
