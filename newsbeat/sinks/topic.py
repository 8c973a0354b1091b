"""Publishing messages and plain-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, path: str | None = None,
                     kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Write (key, value) string messages to a Kafka topic or a message folder.

    Kafka needs the spark-sql-kafka connector on the classpath; the folder
    form appends Parquet files with the same two columns.
    """
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if kafka_servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    elif path:
        out.write.mode("append").parquet(path)
    else:
        raise ValueError("give a message folder or Kafka servers")


def append_lines(lines: DataFrame, path: str) -> None:
    """Append the single string column of ``lines`` to a text folder."""
    lines.write.mode("append").text(path)
