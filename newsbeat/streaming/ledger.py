"""Keep each micro-batch's sentiment answers, so that a replayed batch asks for none of them again.

A micro-batch runs again if anything after its requests fails: the sink, or the driver
before the batch was committed.  The ledger therefore stores the answered records of a
batch first, under the batch's id, and what follows reads them from there.  This is also
the only time that the batch is computed; its size and failures are observed on the way
and stored last, which marks the batch as complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsbeat.operators.sentiment import is_success, request_snippet
from newsbeat.sinks.results import table_exists

METRICS = "batch_id long, rows long, requests long, failed long, preview array<string>"
PREVIEW = 10  # texts shown of each batch


def read_through(batch: DataFrame) -> None:
    """Read a repeated batch without using it: a stream's state is only kept if its whole batch was read."""
    batch.write.format("noop").mode("overwrite").save()


def write_once(batch: DataFrame, folder: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``make`` returned for a batch when ``folder`` was first written in full; it is not called again."""
    spark, done = batch.sparkSession, f"{folder}/done"
    if table_exists(spark, done):
        read_through(batch)
    else:
        make(batch).write.mode("overwrite").parquet(f"{folder}/rows")
        spark.range(1).write.mode("overwrite").parquet(done)
    return spark.read.parquet(f"{folder}/rows")


class ReplyLedger:
    """Answered records and metrics of every micro-batch, in folders below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/batch_id={batch_id}"

    def answered(self, batch: DataFrame, batch_id: int, answer: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, int]:
        """The batch after ``answer``, from the ledger if it is there, and its number of rows."""
        records, metrics = self._folder("answers", batch_id), self._folder("metrics", batch_id)
        if table_exists(self.spark, metrics):
            read_through(batch)
        else:
            asked, seen = request_snippet("text").isNotNull(), Observation()
            failed = asked & ~is_success("sentiment_status")
            answer(batch).observe(seen, F.count("*").alias("rows"), F.count_if(asked).alias("requests"),
                                  F.count_if(failed).alias("failed")).write.mode("overwrite").parquet(records)
            preview = [r.text for r in self.spark.read.parquet(records).select("text").limit(PREVIEW).collect()]
            counts = seen.get
            row = (batch_id, counts["rows"], counts["requests"], counts["failed"], preview)
            self.spark.createDataFrame([row], METRICS).coalesce(1).write.mode("overwrite").parquet(metrics)
        return self.spark.read.parquet(records), self.spark.read.parquet(metrics).first().rows

    def metrics(self) -> DataFrame:
        """One row per micro-batch: rows, requests sent, requests that failed, and the first texts."""
        names = [field.split()[0] for field in METRICS.split(", ")]
        path = f"{self.path}/metrics"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], METRICS)
        return self.spark.read.schema(METRICS).parquet(path).select(*names)
