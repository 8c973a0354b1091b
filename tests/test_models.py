"""Vectorizer, classifier and enrichment: parity with stock MLlib, laws and round trips."""

from __future__ import annotations

import math
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from newsbeat.functions.text import STOP_WORDS, content_tokens
from newsbeat.operators.classify import TopicModel, decode_category
from newsbeat.operators.vectorize import fit_vectorizer, long_form, top_indices
from newsbeat.plans import corpus_jobs, enrich_jobs
from newsbeat.plans.bundle import corpus, load_bundle
from newsbeat.session import fresh_dir
from newsbeat.sinks.results import merge_by_key, read_results, upsert_results
from newsbeat.sources.messages import RECORD_KEY, distinct_records, read_messages
from tests.conftest import data_dir, rows_of
from tests.test_message_reports import records, text_of

STOP = set(STOP_WORDS)


def test_stop_words_are_sparks_default_list(spark):
    assert STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(STOP_WORDS) == 181 and sum("'" in w for w in STOP_WORDS) == 50


def test_column_tokens_equal_stock_tokenizer(spark):
    docs = corpus(spark, data_dir("sf0.01")).select("path", "text")
    stock = StopWordsRemover(inputCol="raw", outputCol="stock").transform(
        RegexTokenizer(inputCol="text", outputCol="raw", pattern="\\W+").transform(docs))
    diff = stock.where(F.col("stock") != content_tokens("text")).count()
    assert diff == 0


# Made-up sentences for the test; one row mixes punctuation, an apostrophe
# and a non-ASCII word to show how tokens are split.
TINY = [
    ("1", "sport", "Goal goal match team news"),
    ("2", "sport", "The team won the match news"),
    ("3", "business", "Bank profit shares news"),
    ("4", "business", "Bank shares fell, profit news"),
    ("5", "tech", "Goal: don't patch the café_2 news"),
]


def test_tiny_corpus_vocabulary_weights_and_keywords(spark):
    docs = spark.createDataFrame(TINY, "path string, label string, text string")
    vec = fit_vectorizer(docs)
    assert vec.vocabulary == ["news", "goal", "bank", "match", "profit", "shares", "team"]
    idf = dict(zip(vec.vocabulary, vec.idf))
    assert idf["news"] == 0.0 and abs(idf["goal"] - math.log(2)) < 1e-12
    feats = vec.transform(docs)
    tops = {r.path: r.k for r in feats.select("path", top_indices("features").alias("k")).collect()}
    terms = {p: [vec.vocabulary[i] for i in k] for p, k in tops.items()}
    assert terms["1"] == ["goal", "match", "team"]
    assert terms["2"] == ["match", "team", "news"]
    assert terms["3"] == ["bank", "profit", "shares"]
    assert terms["5"] == ["goal", "news"]
    weights = {(r.path, r.term): r.weight for r in long_form(docs, vec, spark).collect()}
    assert abs(weights[("1", "goal")] - 2 * math.log(2)) < 1e-12
    empties = spark.createDataFrame([("a", "the zebra"), ("b", ""), ("c", None)], "path string, text string")
    assert all(r.k == [] for r in vec.transform(empties).select(top_indices("features").alias("k")).collect())


def test_decode_category_bounds(spark):
    df = spark.createDataFrame([(0.0,), (1.9,), (-0.5,), (2.0,), (float("nan"),)], "x double")
    got = [r.c for r in df.select(decode_category("x", ["a", "b"]).alias("c")).collect()]
    assert got == ["a", "b", "unknown", "unknown", "unknown"]


def python_keywords(text, vocab_idx, idf):
    counts = Counter(t for t in re.split(r"[^A-Za-z0-9_]+", (text or "").lower())
                     if t and t not in STOP and t in vocab_idx)
    scored = sorted(((-round(n * idf[t], 9), vocab_idx[t], t) for t, n in counts.items()))
    return [t for _, _, t in scored[:3]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_keywords_match_python_tfidf(spark, folder):
    path = data_dir(folder)
    vocab = {r.term: r.idx for r in corpus_jobs.fit_vocabulary(spark, path).collect()}
    idf = {r.term: r.idf for r in corpus_jobs.fit_idf(spark, path).collect()}
    want = Counter((r["topic"], r["partition"], r["offset"], tuple(python_keywords(text_of(r), vocab, idf)))
                   for r in records(folder))
    got = rows_of(enrich_jobs.message_keywords(spark, path), ["topic", "partition", "offset", "keywords"])
    assert got == want


def test_train_save_reload_and_holdout_accuracy(spark):
    path = data_dir("sf0.1")
    model_dir = fresh_dir(spark, "test-model")
    held = corpus_jobs.train_topic_model(spark, path, model_path=model_dir)
    rows = held.collect()
    assert len(rows) >= 200
    accuracy = sum(r.category == r.label for r in rows) / len(rows)
    assert accuracy >= 0.90
    reloaded = TopicModel.load(model_dir)
    docs = corpus(spark, path)
    name = F.element_at(F.split("path", "/"), -1)
    again = reloaded.predict(docs.where(name.endswith("0.txt") | name.endswith("5.txt")))
    assert {(r.path, r.category) for r in again.collect()} == {(r.path, r.category) for r in rows}
    train_labels = {r.label for r in docs.where(~(name.endswith("0.txt") | name.endswith("5.txt")))
                    .select("label").distinct().collect()}
    assert {r.category for r in rows} <= train_labels


def test_evaluate_holdout_and_confusion_matrix_agree(spark):
    path = data_dir("sf0.1")
    ev = corpus_jobs.evaluate_holdout(spark, path).first()
    cm = corpus_jobs.confusion_matrix(spark, path).collect()
    assert ev.holdout_files == sum(r.files for r in cm)
    assert ev.correct == sum(r.files for r in cm if r.label == r.category)
    assert ev.accuracy >= 0.90


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predict_category_laws(spark, folder):
    path = data_dir(folder)
    model = load_bundle(spark, path)
    pred = enrich_jobs.predict_category(spark, path).collect()
    labels = set(model.labels) | {"unknown"}
    assert {r.category for r in pred} <= labels
    keys = [(r.topic, r.partition, r.offset) for r in pred]
    assert len(keys) == len(set(keys)) == len(records(folder))
    by_text = defaultdict(set)
    cat = {(r.topic, r.partition, r.offset): r.category for r in pred}
    for r in records(folder):
        by_text[text_of(r) or ""].add(cat[(r["topic"], r["partition"], r["offset"])])
    assert all(len(v) == 1 for v in by_text.values())


def test_whole_corpus_model_recalls_its_files(spark):
    path = data_dir("sf0.1")
    docs = corpus(spark, path)
    pred = load_bundle(spark, path).predict(docs).collect()
    assert len(pred) >= 1000
    assert sum(r.category == r.label for r in pred) / len(pred) >= 0.90


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_messages_composes_the_parts(spark, folder):
    path = data_dir(folder)
    rows = enrich_jobs.enriched(spark, path, keep_position=True)
    parts = (enrich_jobs.score_sentiment_replay(spark, path)
             .join(enrich_jobs.predict_category(spark, path), RECORD_KEY)
             .join(enrich_jobs.message_keywords(spark, path), RECORD_KEY))
    cols = ["topic", "partition", "offset", "sentiment_label", "sentiment_score", "category", "keywords"]
    assert rows_of(rows, cols) == rows_of(parts, cols)
    ids = [r.id for r in rows.select("id").collect()]
    assert len(ids) == len(set(ids)) == len(records(folder))
    again = {r.id for r in enrich_jobs.enriched(spark, path).select("id").collect()}
    assert again == set(ids)
    assert rows.where(F.col("text").isNull()).count() == sum(1 for r in records(folder) if r["value"] is None)


def test_upsert_is_idempotent_and_complete(spark):
    path = data_dir("sf0.001")
    model = load_bundle(spark, path)
    from newsbeat.operators.enrich import enrich, replay_scorer
    from newsbeat.sources.tables import read_table
    scorer = replay_scorer(read_table(spark, path, "sentiment_replies"))
    landed = read_messages(spark, path).select(*RECORD_KEY, "value", "timestamp")
    first_half = landed.where(F.col("offset") % 2 == 0)
    table = fresh_dir(spark, "test-merge")
    for batch in (first_half, landed, first_half, landed):
        upsert_results(spark, enrich(distinct_records(batch), model, scorer, spark), table)
    cols = ["id", "event_time", "text", "sentiment_label", "sentiment_score", "category", "keywords"]
    assert rows_of(read_results(spark, table), cols) == rows_of(enrich_jobs.enriched(spark, path), cols)


def test_replace_results_days_only_touches_chosen_days(spark):
    path = data_dir("sf0.001")
    table = fresh_dir(spark, "test-results-by-day")
    before = enrich_jobs.with_event_date(enrich_jobs.enriched(spark, path)).where("event_date <> '2026-11-11'")
    before.write.partitionBy("event_date").parquet(table)
    out = enrich_jobs.replace_results_days(spark, path, "2026-11-10", "2026-11-12", table)
    cols = ["id", "event_time", "text", "sentiment_label", "sentiment_score", "category", "keywords"]
    assert rows_of(out, cols) == rows_of(enrich_jobs.enriched(spark, path), cols)
    assert out.where(F.col("event_date") != F.to_date("event_time")).count() == 0


def test_upsert_with_several_buckets_per_day(spark):
    path = data_dir("sf0.001")
    rows = enrich_jobs.enriched(spark, path)
    table = fresh_dir(spark, "test-merge-buckets")
    upsert_results(spark, rows.where(F.col("sentiment_label") != "neutral"), table, buckets=4)
    upsert_results(spark, rows, table, buckets=4)
    upsert_results(spark, rows.where(F.col("sentiment_label") == "neutral"), table, buckets=4)
    cols = ["id", "event_time", "text", "sentiment_label", "sentiment_score", "category", "keywords"]
    assert rows_of(read_results(spark, table), cols) == rows_of(rows, cols)


def test_incremental_ingest_emits_nothing_on_a_rerun(spark):
    from newsbeat.plans import ingest_jobs
    path = data_dir("sf0.01")
    state = fresh_dir(spark, "test-ingest-state")
    first = ingest_jobs.incremental_ingest(spark, path, state_path=state).count()
    assert first > 0
    assert ingest_jobs.incremental_ingest(spark, path, state_path=state).count() == 0


def test_enrich_messages_writes_nothing_for_empty_input(spark):
    import os
    import shutil
    import tempfile
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = data_dir("sf0.001")
    for name in ("corpus_files", "sentiment_replies", "fetch_specs", "api_responses"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    spark.read.parquet(os.path.join(src, "messages.parquet")).limit(0) \
        .write.parquet(os.path.join(scratch, "messages.parquet"))
    target = fresh_dir(spark, "test-empty-results")
    assert enrich_jobs.enrich_messages(spark, scratch, results_path=target).count() == 0
    assert not os.path.exists(target.replace("file:", ""))


def test_sentiment_latency_quantiles_rank_bounds(spark):
    import pyarrow.parquet as pq
    from collections import defaultdict as dd
    from tests.test_message_reports import _rank_ok
    groups = dd(list)
    for r in pq.read_table(f"{data_dir('sf0.01')}/sentiment_replies.parquet").to_pylist():
        if r["status"] is not None and r["latency_ms"] is not None:
            groups[str(r["status"])[0] + "xx"].append(r["latency_ms"])
    rows = enrich_jobs.sentiment_latency_quantiles(spark, data_dir("sf0.01")).collect()
    assert {r.status_class for r in rows} == set(groups)
    for r in rows:
        lat = groups[r.status_class]
        assert r.replies == len(lat)
        assert _rank_ok(lat, r.p50, 0.5) and _rank_ok(lat, r.p90, 0.9) and _rank_ok(lat, r.p99, 0.99)


def test_vocabulary_cap_keeps_the_most_frequent_terms(spark):
    from newsbeat.operators.vectorize import fit_vocabulary, tokenize_documents
    docs = spark.createDataFrame(TINY, "path string, label string, text string")
    tokens = tokenize_documents(docs)
    full = [r.term for r in fit_vocabulary(tokens).orderBy("idx").collect()]
    for cap in (1, 2, 3, 5, 7, 50):
        capped = fit_vocabulary(tokens, max_size=cap).orderBy("idx").collect()
        assert [r.term for r in capped] == full[:cap]
        assert [r.idx for r in capped] == list(range(len(capped)))


def test_strip_tag_changes_only_model_inputs(spark):
    from newsbeat.operators.enrich import enrich, replay_scorer
    from newsbeat.sources.tables import read_table
    path = data_dir("sf0.001")
    model = load_bundle(spark, path)
    scorer = replay_scorer(read_table(spark, path, "sentiment_replies"))
    recs = distinct_records(read_messages(spark, path).select(*RECORD_KEY, "value", "timestamp"))
    kept = {r.id: r for r in enrich(recs, model, scorer, spark).collect()}
    stripped = {r.id: r for r in enrich(recs, model, scorer, spark, strip_tag=True).collect()}
    assert kept.keys() == stripped.keys()
    for k, r in stripped.items():
        assert (r.text, r.sentiment_label, r.sentiment_score) == \
            (kept[k].text, kept[k].sentiment_label, kept[k].sentiment_score)
    tag = re.compile(r"^\[(NEWS|YTB) ([^\]]+)\] ")
    for r in stripped.values():
        body = tag.sub("", r.text or "", count=1)
        body_tokens = set(re.split(r"[^A-Za-z0-9_]+", body.lower()))
        assert set(r.keywords) <= body_tokens


def test_token_and_text_paths_give_the_same_features(spark):
    path = data_dir("sf0.01")
    model = load_bundle(spark, path)
    docs = corpus(spark, path).select("path", "text")
    from_text = {r.path: r.features for r in model.vectorizer.transform(docs).collect()}
    tokens = docs.select("path", content_tokens("text").alias("tokens"))
    from_tokens = {r.path: r.features for r in model.vectorizer.transform_tokens(tokens, "tokens").collect()}
    assert from_text == from_tokens


def test_coefficients_are_those_of_the_model(spark):
    from pyspark.ml.linalg import DenseMatrix, SparseMatrix, Vectors, VectorUDT, MatrixUDT
    from pyspark.sql import types as T

    from newsbeat.operators.classify import saved_coefficients
    path = data_dir("sf0.01")
    model = load_bundle(spark, path)
    matrix, terms = model.classifier.coefficientMatrix.toArray(), model.vectorizer.vocabulary
    got = {(r.class_idx, r.term): (r.label, r.intercept, r.coefficient) for r in corpus_jobs.fit_classifier(spark, path).collect()}
    assert got == {(k, terms[i]): (model.labels[k], model.classifier.interceptVector[k], matrix[k, i])
                   for k in range(len(matrix)) for i in range(len(terms)) if matrix[k, i]}
    # Each way a matrix can be stored: [[1, 0, 2], [0, 3, 0]].
    want = {(0, 0, 1.0), (0, 2, 2.0), (1, 1, 3.0)}
    schema = T.StructType([T.StructField("coefficientMatrix", MatrixUDT()), T.StructField("interceptVector", VectorUDT())])
    for stored in (DenseMatrix(2, 3, [1, 0, 0, 3, 2, 0]), DenseMatrix(2, 3, [1, 0, 2, 0, 3, 0], True),
                   SparseMatrix(2, 3, [0, 1, 2, 3], [0, 1, 0], [1, 3, 2]), SparseMatrix(2, 3, [0, 2, 3], [0, 2, 1], [1, 2, 3], True)):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.createDataFrame([(stored, Vectors.dense([7.0, 8.0]))], schema).write.parquet(f"{folder}/lr/data")
        rows = saved_coefficients(spark, folder).collect()
        assert {(r.class_idx, r.term_idx, r.coefficient) for r in rows} == want, stored
        assert all(r.intercept == 7.0 + r.class_idx for r in rows)


def test_training_from_a_folder(spark, tmp_path):
    docs = corpus(spark, data_dir("sf0.01")).collect()
    for i, d in enumerate(docs):
        (tmp_path / "in" / d.label).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / d.label / f"{i}.txt").write_bytes(d.text.encode())
    got = {r.label: r for r in corpus_jobs.train_from_folder(spark, str(tmp_path / "in"), str(tmp_path / "model")).collect()}
    assert {label: r.files for label, r in got.items()} == Counter(d.label for d in docs)
    predicted = load_bundle(spark, data_dir("sf0.01")).predict(corpus(spark, data_dir("sf0.01"))).where("category = label").count()
    assert sum(r.correct for r in got.values()) == predicted


def test_vocabulary_coverage_equals_a_plain_count(spark):
    from newsbeat.plans import enrich_jobs, message_jobs
    path = data_dir("odd")
    known = {r.term for r in corpus_jobs.fit_vocabulary(spark, path).collect()}
    tokens = message_jobs.decode_messages(spark, path).distinct().select(
        F.to_date("timestamp").alias("day"), content_tokens(F.coalesce("text", F.lit(""))).alias("tokens")).collect()
    want = {}
    for r in tokens:
        n = sum(t in known for t in r.tokens)
        want[r.day] = tuple(map(sum, zip(want.get(r.day, (0,) * 4), (1, len(r.tokens), n, n == 0))))
    got = {r.day: tuple(r)[1:] for r in message_jobs.vocabulary_coverage_daily(spark, path).collect()}
    assert got == want
    assert sum(v[3] for v in got.values()) == enrich_jobs.message_keywords(spark, path).where("size(keywords) = 0").count()


def test_vectorizer_is_fitted_without_a_classifier(spark, monkeypatch):
    from newsbeat.plans import bundle
    monkeypatch.setattr(bundle, "_SAVED", {})
    monkeypatch.setattr(bundle, "train_and_save", None)
    path = data_dir("sf0.001")
    for job in (corpus_jobs.corpus_top_keywords, corpus_jobs.tfidf_vectors, corpus_jobs.term_frequencies):
        assert job(spark, path).count() > 0


def test_merge_leaves_one_file_per_small_partition(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    old = spark.range(0, 800, numPartitions=8).select("id", F.lit("old").alias("state"), (F.col("id") % 4).alias("part"))
    new = spark.range(400, 1200, numPartitions=8).select("id", F.lit("new").alias("state"), (F.col("id") % 4).alias("part"))
    for batch in (old, new, new):
        merge_by_key(spark, batch, table, ["id"], ["part"], unique_keys=True)
        assert spark.read.parquet(table).select("_metadata.file_path").distinct().count() == 4
    merged = {r.id: r.state for r in spark.read.parquet(table).collect()}
    assert merged == {i: "old" if i < 400 else "new" for i in range(1200)}
    assert spark.read.parquet(table).count() == 1200
