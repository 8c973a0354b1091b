"""Pieces that several document operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.session import cut_lineage
from newsbeat.sources.tables import read_table

# ASCII white space separates words; everything else, accents and symbols too, belongs to one.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, broadcast_rows: int = 500_000) -> DataFrame:
    """Left join of a lookup with one row per key; null keys match each other.

    The lookup is stored and counted first.  Up to ``broadcast_rows`` rows it
    is broadcast, so the large side is not shuffled; above that it is an
    ordinary join, whose hot keys adaptive execution splits.
    """
    lookup = cut_lineage(lookup).withColumnRenamed(key, "lookup_key")
    if lookup.count() <= broadcast_rows:
        lookup = F.broadcast(lookup)
    return rows.join(lookup, rows[key].eqNullSafe(lookup["lookup_key"]), "left").drop("lookup_key")
