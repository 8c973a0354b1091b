"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Whole copies of all its documents
are certain as long as they fit; what is left of the target is a fraction of
the source, drawn by Pareto order sampling: every document gets random odds
u / (1 - u), divided by the odds of its inclusion, and the documents with the
smallest quotients are taken until the target is met.  The random numbers come
from a hash of id and text size, so a rerun draws the same documents.

Null texts hold no words and are never needed.  A null source is a source of
its own, last in order.  Repeated rows are drawn one by one.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.llm.common import join_lookup, split_words
from newsbeat.session import cut_lineage

WEIGHTS = (5, 2, 1)
SHARE = 1.5        # words of the mix per word of the corpus
MAX_COPIES = 2     # no source grows beyond this many times its size
SLICE_ROWS = 20_000


def n_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: its words and its target.

    Weights repeat along the sources in code-point order.  A source whose share
    would exceed ``MAX_COPIES`` times its words stops there, and the excess goes
    to the others by weight.  Sorted by how soon they reach that limit, all
    sources before a certain one are full and the rest share one level per
    unit of weight, so one ordered pass over the sources gives every target.
    This pass sees a row per source, not per document.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.create_map(*chain.from_iterable((F.lit(i), F.lit(float(w)))
                                                            for i, w in enumerate(weights))), place)
    limit = F.col("source_size") * float(MAX_COPIES)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / open_weight
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level)
            # The level rises with every source that it overfills and falls from there on.
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target")))


def draw(sizes: DataFrame, source_targets: DataFrame) -> DataFrame:
    """``sizes`` (doc_id, source, size, odds) with ``taken``, the words the mix takes of each document.

    ``odds`` weighs a document's chance within its source; 1 for all gives equal chances.
    No task sorts a whole source: documents are cut into slices by their
    quotient, a running total over slices finds the one where the target is
    met, and only rows of one slice are put in order together.
    """
    rows = join_lookup(sizes, source_targets, "source")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - copies * F.col("source_size")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit("mix")), 12) + 0.5) / float(1 << 52)
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), rest / F.greatest("source_size", F.lit(1))))
    inclusion = F.col("odds") * chance / (1 - chance)
    quotient = uniform / (1 - uniform) / inclusion
    # The quotient, brought back to 0..1 at the odds of the source: equal chances spread evenly over the slices.
    even = quotient * chance / (1 - chance)
    slices = sizes.count() // SLICE_ROWS + 1
    rows = (rows.withColumn("copies", copies.cast("long")).withColumn("rest", rest)
            .withColumn("quotient", quotient)
            .withColumn("slice", F.floor(even / (1 + even) * slices)))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source", "slice").agg(F.sum("size").alias("words")) \
        .select(F.struct("source", "slice").alias("at"),
                F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("earlier"))
    rows = join_lookup(rows.withColumn("at", F.struct("source", "slice")), totals, "at")
    order = Window.partitionBy("source", "slice").orderBy("quotient", "doc_id", "size")
    earlier = F.col("earlier") + F.coalesce(
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The document on which the target falls is taken if more than half of it fits.
    once_more = (F.col("rest") - earlier) * 2 > F.col("size")
    return rows.withColumn("once_more", once_more) \
        .withColumn("copies", F.col("copies") + F.col("once_more").cast("long")) \
        .withColumn("taken", F.col("copies") * F.col("size")) \
        .drop("at", "earlier", "slice", "quotient", "rest", "once_more", "odds")


def mix(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken of every document."""
    sizes = cut_lineage(docs.select("doc_id", "source", n_words(docs["text"]).alias("size"),
                                    F.lit(1.0).alias("odds")))
    return draw(sizes, targets(sizes))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was drawn, with its columns as they came.

    Rows are matched to their draw by id and size; rows that share both are
    interchangeable to the draw, and each gets one of its outcomes.
    """
    drawn = mix(docs).groupBy("doc_id", "size").agg(F.sort_array(F.collect_list("copies")).alias("draws"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), n_words(docs["text"]).alias("words"))
    nth = F.row_number().over(Window.partitionBy("id", "words").orderBy(F.lit(0)))
    return (rows.join(drawn, rows["id"].eqNullSafe(drawn["doc_id"]) & (rows["words"] == drawn["size"]))
            .withColumn("copies", F.get("draws", nth - 1))
            .filter("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
