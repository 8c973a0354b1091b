"""The labelled training corpus: one text file per document, one folder per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions.text import has_no_visible_char

DEFAULT_ROOT = "file:/data/topic-corpus"


def _relative(path: Column, root: str) -> Column:
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def corpus_status(path: str | Column = "path", content: str | Column = "content",
                  root: str = DEFAULT_ROOT) -> Column:
    """'wrong_depth', 'not_txt', 'empty' or 'ok' for one listed file."""
    p = F.col(path) if isinstance(path, str) else path
    c = F.col(content) if isinstance(content, str) else content
    rel = _relative(p, root)
    parts = F.split(rel, "/", -1)
    good_depth = rel.isNotNull() & (F.size(parts) == 2) & (F.length(F.get(parts, 0)) > 0) \
        & (F.length(F.get(parts, 1)) > 0)
    return (F.when(~F.coalesce(good_depth, F.lit(False)), F.lit("wrong_depth"))
            .when(~F.get(parts, 1).endswith(".txt"), F.lit("not_txt"))
            .when(has_no_visible_char(c), F.lit("empty"))
            .otherwise(F.lit("ok")))


def validate_corpus(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """(path, status) for every listed file."""
    return files.select("path", corpus_status("path", "content", root).alias("status"))


def drop_incomplete(files: DataFrame) -> DataFrame:
    """Drop listed files without a path or content; empty strings are kept."""
    return files.na.drop(subset=["path", "content"])


def read_corpus(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """(path, label, text) for files exactly one folder below ``root`` named *.txt.

    The label is the folder name as stored (case kept); empty files and
    duplicate contents are kept.
    """
    status = corpus_status("path", "content", root)
    rel = _relative(F.col("path"), root)
    return (drop_incomplete(files).where(status.isin("ok", "empty"))
            .select("path", F.get(F.split(rel, "/", -1), 0).alias("label"),
                    F.col("content").alias("text")))


def list_corpus_files(spark: SparkSession, root: str, min_partitions: int | None = None) -> DataFrame:
    """(path, content) for every file one folder below ``root``, on any Hadoop file system.

    ``wholeTextFiles`` keeps empty files, which the DataFrame file readers
    skip (a zero-length file gets no split), and the document count used for
    IDF must include them.  A folder matched one level down is read without
    recursion, so files in deeper folders are listed too and rejected by
    ``read_corpus``.  Without ``min_partitions`` the files are dealt over all
    cores; Spark's own default is two partitions, whatever their number.
    """
    pattern = f"{root.rstrip('/')}/*/*"
    files = spark.sparkContext.wholeTextFiles(pattern, minPartitions=min_partitions or spark.sparkContext.defaultParallelism)
    return spark.createDataFrame(files, "path string, content string")


def folder_documents(spark: SparkSession, root: str) -> DataFrame:
    """(path, label, text) of every file in the subfolders of ``root``; the subfolder's name is the label."""
    return list_corpus_files(spark, root).select(
        "path", F.element_at(F.split("path", "/"), -2).alias("label"), F.col("content").alias("text"))
