"""Train, save and load the topic-model bundle of a data folder once per process."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.operators.classify import TopicModel, train_topic_model
from newsbeat.operators.vectorize import Vectorizer, fit_vectorizer
from newsbeat.session import fresh_dir
from newsbeat.sources.corpus import read_corpus
from newsbeat.sources.tables import read_table, table_path

_LOCK = threading.Lock()
_SAVED: dict[tuple, str] = {}
_LOADED: dict[str, TopicModel] = {}
_VECTORIZERS: dict[str, Vectorizer] = {}


def holdout_flag(path: str | Column = "path") -> Column:
    """Held-out files: names ending in '0.txt' or '5.txt'."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.element_at(F.split(p, "/"), -1)
    return name.endswith("0.txt") | name.endswith("5.txt")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted corpus files of a data folder."""
    return read_corpus(read_table(spark, data_dir, "corpus_files"))


def train_and_save(spark: SparkSession, docs: DataFrame, path: str) -> TopicModel:
    model = train_topic_model(docs)
    model.save(path)
    return model


def _corpus_key(spark: SparkSession, data_dir: str, kind: str) -> tuple:
    """What a saved model depends on: the corpus table, and the time and size of its files."""
    files = read_table(spark, data_dir, "corpus_files").groupBy("_metadata.file_path").agg(
        F.first("_metadata.file_modification_time").alias("at"), F.first("_metadata.file_size").alias("size"))
    state = files.agg(F.count("*"), F.max("at"), F.sum("size")).first()
    return spark.sparkContext.applicationId, table_path(data_dir, "corpus_files"), *state, kind


def _saved(spark: SparkSession, data_dir: str, kind: str, fit: Callable[[str], object]) -> str:
    """Folder that ``fit`` wrote for a corpus; it is called on first use and when the corpus has changed."""
    key = _corpus_key(spark, data_dir, kind)
    with _LOCK:
        if key not in _SAVED:
            path = fresh_dir(spark, f"topic-model-{hashlib.sha1(repr(key).encode()).hexdigest()[:10]}")
            fit(path)
            _SAVED[key] = path
        return _SAVED[key]


def bundle_path(spark: SparkSession, data_dir: str, holdout: bool) -> str:
    """Folder of the saved bundle for a corpus, training it on first use.

    The bundle is written below the shared folder and reused by every later
    job of this process until the corpus table changes.
    """
    docs = corpus(spark, data_dir)
    return _saved(spark, data_dir, "holdout" if holdout else "whole",
                  lambda path: train_and_save(spark, docs.where(~holdout_flag()) if holdout else docs, path))


def load_vectorizer(spark: SparkSession, data_dir: str) -> Vectorizer:
    """The vectorizer fitted on all accepted files, saved by itself: no classifier is trained for it."""
    path = _saved(spark, data_dir, "vectorizer", lambda path: fit_vectorizer(corpus(spark, data_dir)).pipeline.save(path))
    with _LOCK:
        if path not in _VECTORIZERS:
            _VECTORIZERS[path] = Vectorizer(PipelineModel.load(path))
        return _VECTORIZERS[path]


def load_saved(path: str) -> TopicModel:
    """Load a saved bundle once per process; later jobs reuse the loaded models."""
    with _LOCK:
        if path not in _LOADED:
            _LOADED[path] = TopicModel.load(path)
        return _LOADED[path]


def load_bundle(spark: SparkSession, data_dir: str, holdout: bool = False) -> TopicModel:
    """The saved bundle of ``data_dir`` (fitted on all accepted files unless ``holdout``)."""
    return load_saved(bundle_path(spark, data_dir, holdout))
