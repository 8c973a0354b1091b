"""Ingest: plan dated requests, flatten archived API responses into messages.

Response bodies are parsed strictly; an invalid or
truncated body parses to null and simply yields no rows, so one bad response
never stops the job.  Arrays are exploded with their 1-based positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.json import parse_json
from newsbeat.functions.time import utc_day

ARTICLE_SEPARATOR = " \n "
COMMENT_WINDOW_SECONDS = 60


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plan_requests(specs: DataFrame, as_of: str | Column) -> DataFrame:
    """One dated request per fetch spec for the run date ``as_of`` (UTC).

    Window bounds are ``as_of`` minus the spec's day offsets, written as
    ``YYYY-MM-DDT00:00:00Z``; other settings are copied unchanged.
    """
    day = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of.cast("date")

    def bound(days: str) -> Column:
        return F.concat(F.date_format(F.date_sub(day, F.col(days)), "yyyy-MM-dd"), F.lit("T00:00:00Z"))

    return specs.select("spec_id", "source", "name", "query",
                        bound("from_days_ago").alias("published_after"),
                        bound("to_days_ago").alias("published_before"), "max_results")


def result_array(body: str | Column, endpoint: str | Column) -> Column:
    """The top-level result array of a body as array<variant>, null if absent or invalid."""
    v = parse_json(body)
    return F.when(_c(endpoint) == "news", F.try_variant_get(v, "$.articles", "array<variant>")) \
        .otherwise(F.try_variant_get(v, "$.items", "array<variant>"))


def cap(arr: Column, max_results: str | Column) -> Column:
    """The first ``max_results`` elements; a null cap keeps all."""
    m = _c(max_results)
    return F.when(m.isNull(), arr).otherwise(F.slice(arr, 1, F.greatest(m, F.lit(0))))


def _string_member(v: Column, path: str) -> tuple[Column, Column]:
    value = F.try_variant_get(v, path, "variant")
    return F.try_variant_get(value, "$", "string"), F.schema_of_variant(value)


def article_text(article: Column) -> Column:
    """title + ' \\n ' + description; a missing or null field is ''."""
    title = F.coalesce(F.try_variant_get(article, "$.title", "string"), F.lit(""))
    desc = F.coalesce(F.try_variant_get(article, "$.description", "string"), F.lit(""))
    return F.concat(title, F.lit(ARTICLE_SEPARATOR), desc)


def comment_text(item: Column) -> Column:
    """Top-level comment text when it is a non-empty string, else null."""
    text, kind = _string_member(item, "$.snippet.topLevelComment.snippet.textOriginal")
    return F.when((kind == "STRING") & (F.length(text) > 0), text)


def video_id_of(item: Column) -> Column:
    """id.videoId of a video hit with a non-empty id, else null."""
    kind, kind_t = _string_member(item, "$.id.kind")
    vid, vid_t = _string_member(item, "$.id.videoId")
    return F.when((kind_t == "STRING") & (kind == "youtube#video") & (vid_t == "STRING")
                  & (F.length(vid) > 0), vid)


def _explode_results(responses: DataFrame, endpoint: str, keep: list[str],
                     arr: Column | None = None) -> DataFrame:
    rows = responses.where(F.col("endpoint") == endpoint)
    arr = arr if arr is not None else result_array("body", "endpoint")
    return rows.select(*keep, F.posexplode(arr).alias("pos0", "item")) \
        .withColumn("pos", (F.col("pos0") + 1).cast("int")).drop("pos0")


def extract_articles(responses: DataFrame) -> DataFrame:
    """(response_id, pos, text) for every article of every news response."""
    ex = _explode_results(responses, "news", ["response_id"])
    return ex.select("response_id", "pos", article_text(F.col("item")).alias("text"))


def article_catalog(responses: DataFrame) -> DataFrame:
    """One row per article url, described as in its latest occurrence.

    ``specs`` counts the fetchers that found it.  Members that are not strings
    are null, and so is a publication time not written as UTC to the second.
    """
    def member(path: str) -> Column:
        value, kind = _string_member(F.col("item"), path)
        return F.when(kind == "STRING", value)

    published = member("$.publishedAt")
    found = _explode_results(responses, "news", ["response_id", "spec_id", "fetched_at"]).select(
        member("$.url").alias("url"), "spec_id", "fetched_at", F.struct("fetched_at", "response_id", "pos").alias("at"),
        F.struct(member("$.source.name").alias("outlet"), member("$.title").alias("title"),
                 member("$.description").alias("description"),
                 F.when(published.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"),
                        F.try_to_timestamp(published, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias("published_at"))
        .alias("article"))
    return (found.where(F.length("url") > 0).groupBy("url")
            .agg(F.max_by("article", "at").alias("article"), F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"), F.countDistinct("spec_id").alias("specs"))
            .select("url", "article.*", "first_seen", "last_seen", "specs"))


def extract_video_ids(responses: DataFrame, *keep: str) -> DataFrame:
    """(response_id, pos, video_id) for video hits of search responses, then the response's ``keep`` columns."""
    ex = _explode_results(responses, "search", ["response_id", *keep])
    return (ex.select("response_id", "pos", video_id_of(F.col("item")).alias("video_id"), *keep)
            .where(F.col("video_id").isNotNull()))


def extract_comments(responses: DataFrame) -> DataFrame:
    """(response_id, video_id, pos, text) for non-empty top-level comments."""
    ex = _explode_results(responses, "comments", ["response_id", "video_id"])
    return (ex.select("response_id", "video_id", "pos", comment_text(F.col("item")).alias("text"))
            .where(F.col("text").isNotNull()))


def cap_results(responses: DataFrame, specs: DataFrame) -> DataFrame:
    """(response_id, endpoint, n_items, n_kept): array length before and after the spec's cap."""
    arr = result_array("body", "endpoint")
    joined = responses.join(specs.select("spec_id", "max_results"), "spec_id")
    return (joined.select("response_id", "endpoint", F.size(arr).alias("n_items"), "max_results")
            .where(F.col("n_items") >= 0)
            .select("response_id", "endpoint", F.col("n_items").cast("int").alias("n_items"),
                    F.when(F.col("max_results").isNull(), F.col("n_items"))
                    .otherwise(F.least(F.col("n_items"), F.greatest(F.col("max_results"), F.lit(0))))
                    .cast("int").alias("n_kept")))


def tag(source: str | Column, name: str | Column, text: str | Column) -> Column:
    """'[NEWS name] text' or '[YTB name] text'."""
    return F.concat(F.lit("["), _c(source), F.lit(" "), _c(name), F.lit("] "), _c(text))


def ingest_messages(responses: DataFrame, specs: DataFrame, with_origin: bool = False) -> DataFrame:
    """(response_id, pos, key, value): keyword-keyed, source-tagged messages.

    Responses without a spec give nothing; status is ignored; every result
    array is cut to the spec's cap before items are filtered.  News gives one
    message per article, comment threads one per non-empty top-level comment,
    searches none.  With ``with_origin`` the spec_id and fetched_at of the
    response are kept for deduplication and monitoring.
    """
    joined = (responses.where(F.col("endpoint").isin("news", "comments"))
              .join(specs.select("spec_id", "name", "query", "max_results"), "spec_id"))
    arr = cap(result_array("body", "endpoint"), "max_results")
    ex = joined.select("response_id", "spec_id", "fetched_at", "endpoint", "name", "query",
                       F.posexplode(arr).alias("pos0", "item"))
    text = F.when(F.col("endpoint") == "news", article_text(F.col("item"))) \
        .otherwise(comment_text(F.col("item")))
    source = F.when(F.col("endpoint") == "news", F.lit("NEWS")).otherwise(F.lit("YTB"))
    out = (ex.withColumn("text", text).where(F.col("text").isNotNull())
           .select("response_id", (F.col("pos0") + 1).cast("int").alias("pos"),
                   F.col("query").alias("key"), tag(source, "name", "text").alias("value"),
                   "spec_id", "fetched_at"))
    return out if with_origin else out.drop("spec_id", "fetched_at")


def response_outcome(status: str | Column = "status", body: str | Column = "body",
                     endpoint: str | Column = "endpoint") -> Column:
    """transport_error, http_error, not_json, api_error, empty or ok."""
    s, b = _c(status), _c(body)
    parsed = parse_json(b)
    arr = result_array(b, endpoint)
    return (F.when(s.isNull(), F.lit("transport_error"))
            .when((s < 200) | (s > 299), F.lit("http_error"))
            .when(parsed.isNull(), F.lit("not_json"))
            .when(arr.isNull(), F.lit("api_error"))
            .when(F.size(arr) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def validate_responses(responses: DataFrame) -> DataFrame:
    """(response_id, endpoint, outcome) for every archived response."""
    return responses.select("response_id", "endpoint", response_outcome().alias("outcome"))


def response_health_daily(responses: DataFrame) -> DataFrame:
    """Responses per (spec, endpoint, UTC day, outcome)."""
    return (responses.select("spec_id", "endpoint", utc_day("fetched_at").alias("day"),
                             response_outcome().alias("outcome"))
            .groupBy("spec_id", "endpoint", "day", "outcome")
            .agg(F.count(F.lit(1)).alias("responses")))


def first_emissions(messages: DataFrame) -> DataFrame:
    """Earliest (fetched_at, response_id, pos) row of every (spec_id, value).

    A partially aggregated min over a struct, so a message republished on
    thousands of polls costs one row per map task before the shuffle.
    """
    order = F.struct("fetched_at", "response_id", "pos", "key")
    first = messages.groupBy("spec_id", "value").agg(F.min(order).alias("o"))
    return first.select(F.col("o.response_id").alias("response_id"), F.col("o.pos").alias("pos"),
                        "spec_id", F.col("o.key").alias("key"), "value",
                        F.col("o.fetched_at").alias("fetched_at"))


def repeated_poll_items(messages: DataFrame) -> DataFrame:
    """(spec_id, value) produced by more than one distinct response."""
    per_response = (messages.groupBy("spec_id", "value", "response_id")
                    .agg(F.min("fetched_at").alias("fetched_at")))
    return (per_response.groupBy("spec_id", "value")
            .agg(F.count(F.lit(1)).alias("polls"), F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"))
            .where(F.col("polls") > 1))


def spec_yield(specs: DataFrame, responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Responses and ingested messages per fetch spec (specs without responses kept)."""
    per_resp = responses.groupBy("spec_id").agg(F.count(F.lit(1)).alias("responses"))
    per_msg = messages.groupBy("spec_id").agg(F.count(F.lit(1)).alias("messages"))
    out = (specs.select("spec_id", "source").join(per_resp, "spec_id", "left")
           .join(per_msg, "spec_id", "left")
           .select("spec_id", "source", F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
                   F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))
    return out.withColumn("per_response", F.when(F.col("responses") > 0,
                                                 F.col("messages") / F.col("responses")))


def video_fanout(responses: DataFrame) -> DataFrame:
    """Per found video: times found, distinct finding specs, extracted comments."""
    found = (extract_video_ids(responses, "spec_id")
             .groupBy("video_id").agg(F.count(F.lit(1)).alias("times_found"),
                                      F.countDistinct("spec_id").alias("specs")))
    comments = extract_comments(responses).groupBy("video_id").agg(F.count(F.lit(1)).alias("comments"))
    return (found.join(comments, "video_id", "left")
            .select("video_id", "times_found", "specs",
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments")))


def video_comments(responses: DataFrame, window_seconds: int = COMMENT_WINDOW_SECONDS) -> DataFrame:
    """Pair each found video with the comments fetched for it right after the search.

    A video's comment response is the earliest 'comments' row of the same
    spec and video fetched in [search time, search time + window), ties to
    the smaller response id.  The range condition is turned into an equi-join
    on time buckets of the window's width (each search probes its own bucket
    and the next), so a video found by many searches never pairs every search
    with every comment response.  Both joins merge sorted partitions: their
    sides grow with the archive, so neither is collected for a broadcast.
    """
    micros = window_seconds * 1_000_000
    searches = extract_video_ids(responses, "spec_id", "fetched_at").select(
        F.col("response_id").alias("search_response_id"), F.col("pos").alias("video_pos"),
        "video_id", "spec_id", F.col("fetched_at").alias("search_at"))
    probes = searches.withColumn(
        "bucket", F.explode(F.array(F.floor(F.unix_micros("search_at") / micros),
                                    F.floor(F.unix_micros("search_at") / micros) + 1)))
    threads = (responses.where(F.col("endpoint") == "comments")
               .select(F.col("response_id").alias("comment_response_id"), "spec_id", "video_id",
                       F.col("fetched_at").alias("comment_at"))
               .withColumn("bucket", F.floor(F.unix_micros("comment_at") / micros)))
    pairs = (probes.join(threads.hint("merge"), ["spec_id", "video_id", "bucket"])
             .where((F.col("comment_at") >= F.col("search_at"))
                    & (F.unix_micros("comment_at") < F.unix_micros("search_at") + micros)))
    chosen = (pairs.groupBy("search_response_id", "video_pos", "video_id")
              .agg(F.min(F.struct("comment_at", "comment_response_id")).alias("c"))
              .select("search_response_id", "video_pos", "video_id",
                      F.col("c.comment_response_id").alias("comment_response_id")))
    comments = extract_comments(responses).select(F.col("response_id").alias("comment_response_id"),
                                                  "pos", "text")
    return chosen.hint("merge").join(comments, "comment_response_id").select(
        "search_response_id", "video_pos", "video_id", "comment_response_id", "pos", "text")

