"""Result-table writers: append, merge by record id, replace event days, JDBC.

Tables are Parquet folders.  A keyed merge rewrites only the partitions a
batch touches (event day and id hash bucket for results), using dynamic
partition overwrite, so
re-running a batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from newsbeat.functions.time import utc_day
from newsbeat.session import cut_lineage

# Id hash buckets per event day.  Raise it for large tables so that one
# (day, bucket) partition stays around a few hundred megabytes; a merge then
# rewrites only the buckets its batch touches.
ID_BUCKETS = 1


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_results(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet results folder."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


MERGE_PARTITIONS = ["event_date", "id_bucket"]


def merge_by_key(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                 partition_cols: list[str], unique_keys: bool = False) -> None:
    """Upsert ``batch`` into the Parquet table at ``path``.

    Rows whose ``keys`` are already present are replaced, others inserted;
    one row per key is kept from the batch.  ``partition_cols`` must be
    functions of the keys, so a key never moves between partitions: only the
    partitions the batch touches are read and rewritten (dynamic partition
    overwrite), however large the table has grown.  Spark writes new files
    beside the old partitions and swaps them when all tasks are done, so the
    merge can read what it replaces; merging the same batch twice changes
    nothing.  Rows are gathered by partition first, or every task would leave
    a file in every partition for the next merge to open.  ``unique_keys`` skips the
    per-key deduplication for batches that already hold one row per key
    (such as aggregation output).
    """
    batch = batch if unique_keys else batch.dropDuplicates(keys)
    if not table_exists(spark, path):
        batch.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
        return
    incoming = cut_lineage(batch)
    current = spark.read.parquet(path)
    touched = incoming.select(*partition_cols).distinct()
    # Partition values as literals prune the files read; a plain join would read the whole table.
    for c in partition_cols:
        values = [r[0] for r in touched.select(c).distinct().collect()]
        listed = F.col(c).isin([v for v in values if v is not None])
        current = current.where(listed | F.col(c).isNull() if None in values else listed)
    key_match = [current[k].eqNullSafe(incoming[k]) for k in keys]
    kept = (current.join(touched, partition_cols, "left_semi")
            .join(incoming.select(*keys), key_match, "left_anti"))
    merged = kept.unionByName(incoming.select(*current.columns))
    (merged.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def upsert_results(spark: SparkSession, batch: DataFrame, path: str,
                   buckets: int = ID_BUCKETS) -> None:
    """Merge enriched rows into the results table at ``path`` keyed by ``id``.

    The table is partitioned by event day and id hash bucket; a record's day
    never changes, so a merge rewrites only the (day, bucket) partitions its
    batch touches.
    """
    keyed = (batch.withColumn("event_date", utc_day("event_time"))
             .withColumn("id_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")))
    merge_by_key(spark, keyed, path, ["id"], MERGE_PARTITIONS)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The result columns of a merged table, without its partition columns."""
    df = spark.read.parquet(path)
    return df.drop(*[c for c in MERGE_PARTITIONS if c in df.columns])


def replace_days(spark: SparkSession, recomputed: DataFrame, path: str,
                 day_col: str = "event_date") -> None:
    """Overwrite only the day partitions present in ``recomputed``."""
    (recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               keywords_as_json: bool = False, num_partitions: int | None = None) -> None:
    """Append result rows to a database table over JDBC.

    ``keywords_as_json`` stores the keyword array as JSON text for databases
    without array columns.
    """
    out = df.withColumn("keywords", F.to_json("keywords")) if keywords_as_json else df
    if num_partitions:
        out = out.coalesce(num_partitions)
    out.write.mode("append").jdbc(url, table, properties=properties)
