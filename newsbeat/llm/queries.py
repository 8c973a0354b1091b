"""Jobs over the landed documents and embeddings: each takes (spark, data_dir) and returns a DataFrame.

Jobs that need a tokenizer look for its file in the folder ``tokenizers``, by default the
one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm import (decontaminate, host_rules, mixture, near_lines, quality, secret_links, shards, simhash, substrings,
                          token_alignment, toxicity, whitening)
from newsbeat.llm.byte_pairs import BytePairs
from newsbeat.llm.common import documents
from newsbeat.llm.token_counts import token_count
from newsbeat.sources.tables import read_table

SHARDS = 8
MAX_TOKENS = 1024


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it stays, given how its host fares."""
    return host_rules.judge(documents(spark, data_dir))


def consistent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 8 shards, and its shard once a ninth is appended."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    docs = shards.add_shards(shards.add_shards(docs, SHARDS), SHARDS + 1, name="grown_shard")
    return shards.number_slots(docs).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    return mixture.mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document quote the benchmark, and which items."""
    found = decontaminate.find_quotes(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a digest of them, and all spans."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return secret_links.find_secrets(documents(spark, data_dir)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_links.span_text(F.col("base")), 256).alias("base_sha256"),
        secret_links.span_text(F.col("spans")).alias("spans"))


def _folded(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int) -> tuple[DataFrame, Column]:
    """Labels outside the held-out fold of ids, and whether a document is in that fold."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    return read_table(spark, data_dir, "labels").filter(~fold).select("doc_id", F.col(label).alias("label")), fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its nearest examples; a quarter of the ids is never learned from."""
    labels, held_out = _folded(spark, data_dir, "toxic", 4, 2)
    return toxicity.score_documents(documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "neighbours", "similarities")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is never learned from."""
    labels, held_out = _folded(spark, data_dir, "quality", 5, 0)
    return quality.score_documents(documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the rest."""
    words_left = F.when(F.col("kept") == "", 0).otherwise(F.length(F.regexp_replace("kept", "[^ ]+", "")) + 1)
    return substrings.remove_copied(documents(spark, data_dir)).select(
        "doc_id", "n_words", (F.col("n_words") - words_left).cast("long").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"), "factors")


def near_line_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every line of the documents: lines that are equal but for a few typing differences."""
    return near_lines.number_classes(documents(spark, data_dir))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    n = token_count(F.col("text"), BytePairs.read(_tokenizer(tokenizers, "byte_bpe_50k.json")))
    return documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def token_alignments(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document match, with a digest of the groups they share."""
    files = token_alignment.Tokenizers(_tokenizer(tokenizers, "byte_bpe_50k.json"), _tokenizer(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    return token_alignment.align_documents(documents(spark, data_dir), files, digest).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("alignment").alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every finite embedding, taken in steps of 1/64 up to 2^46."""
    def step(entry: Column) -> Column:
        scaled = F.greatest(F.lit(-2.0 ** 52), F.least(F.lit(2.0 ** 52), entry.cast("double") * 64))
        return F.floor(scaled) + 1_000_000

    finite = F.forall("embedding", lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))
    rows = read_table(spark, data_dir, "embeddings").filter(finite).select("vec_id", F.transform("embedding", step).alias("x"))
    return whitening.whiten(rows).select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
