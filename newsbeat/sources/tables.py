"""Read the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Every landed table is one Parquet dataset named <table>.parquet.
TABLES = ("fetch_specs", "api_responses", "poll_ticks", "messages", "sentiment_replies", "corpus_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; later selects and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source needs a folder or a glob; a single landed file is
    turned into a one-file glob by bracketing its last character.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path
