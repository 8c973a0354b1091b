"""Stable shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone.  The
hash walks forward from shard 0: standing on shard ``b``, it draws a number
from (id, b) and jumps to the next shard count at which the document would
move.  The last jump below the number of shards is the document's shard, so
appending a shard moves only the documents that land on it, and no table of
ring positions is kept.

A null id is hashed like any other value.  Rows that repeat an id share its
shard and get slots of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.session import cut_lineage


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards`` - 1."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("ahead"))

    def jump(acc: Column, _: Column) -> Column:
        # A uniform number in (0, 1] from 52 bits of the hash of key and position.
        draw = (F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("null")), acc["ahead"]), 12)
                + F.lit(1)) / F.lit(float(1 << 52))
        further = F.floor((acc["ahead"] + 1) / draw)
        return F.when(acc["ahead"] < shards, F.struct(acc["ahead"].alias("at"), further.cast("long").alias("ahead"))) \
            .otherwise(acc)

    # Every jump moves at least one shard ahead, so this many steps always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda acc: acc["at"].cast("int"))


def add_shards(docs: DataFrame, shards: int, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """The documents with their shard as one more column; an input column of that name is replaced."""
    return docs.withColumn(name, jump_shard(docs[key], shards))


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each in ``files_per_shard`` files of even size."""
    (add_shards(docs, shards)
     .withColumn("file", F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard)))
     .repartition(shards * files_per_shard, "shard", "file").drop("file")
     .write.partitionBy("shard").mode("errorifexists").parquet(path))


def number_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Rows are numbered within the input partition that holds them, and each
    partition starts where those before it end.  No task sees a whole shard.
    """
    # Ids are stored before they are used twice, so a repeated read cannot deal them anew.
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id())) \
        .withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "part").count() \
        .select(shard, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(shard, "part").orderBy("row")
    return rows.withColumn("slot", F.row_number().over(within) - 1).join(starts, [shard, "part"]) \
        .withColumn("slot", F.col("slot") + F.col("start")).drop("row", "part", "start")
