"""Quality rules judged per document and per host.

Every document is measured against a few text rules.  Failures are then
counted per host (the ``source`` column), and each host's failure rate is
pulled towards the corpus-wide rate by a beta prior fitted to all hosts, so a
host with three documents is not condemned by one.  The verdict on the host
decides what happens to its documents:

- a host that mostly fails is rejected with everything it holds;
- an ordinary host loses the documents that fail a rule;
- a trusted host loses only those that fail a base rule (too short, or mostly repeated).

A null text has no words and fails as too short.  A null source is a host of
its own.  Repeated rows are judged and returned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.common import bind, join_lookup, split_words
from newsbeat.session import cut_lineage

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8          # words in a window that counts as repeated text
MIN_WORDS = 20
MAX_REPEATED = 30   # per cent of the words
MAX_SYMBOLS = 10    # per cent of the words
MAX_DUP_LINES = 30  # per cent of the lines
REJECT_ABOVE = 0.5  # failure rate of a rejected host
TRUST_BELOW = 0.02  # failure rate of a trusted host

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _covered(starts: Column) -> Column:
    """Number of words under windows that begin at these ascending positions."""
    state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts, state,
        lambda acc, at: F.struct((acc["words"] + at + WINDOW - F.greatest(at, acc["end"])).alias("words"),
                                 (at + WINDOW).alias("end")),
        lambda acc: acc["words"])


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the same text."""
    def starts(ranked: Column) -> Column:
        again = F.filter(ranked, lambda w, k: (F.get(ranked, k - 1)["hash"] == w["hash"])
                         | (F.get(ranked, k + 1)["hash"] == w["hash"]))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def count(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)) \
            .otherwise(bind(ranked, lambda r: _covered(starts(r))))

    def hashes(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(codes, i, WINDOW)))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bind(codes, lambda c: bind(hashes(c), count)))


def measure(text: Column) -> Column:
    """A struct of the measures of one text, and its number of lines with a word."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(split_words(text), lambda words: bind(lines, lambda kept: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS.replace("[", "[^") + "+", "")).cast("long").alias("n_symbols"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(kept).alias("n_lines"))))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def other_failed(m: Column) -> Column:
    return (100 * m["n_symbols"] > MAX_SYMBOLS * m["n_words"]) | (100 * m["n_dup_lines"] > MAX_DUP_LINES * m["n_lines"])


def measured(docs: DataFrame) -> DataFrame:
    """Rows of ``doc`` (all input columns), ``host``, ``measures`` and both failure flags."""
    row = docs.select(F.struct("*").alias("doc"), F.col("source").alias("host"),
                      measure(F.coalesce(F.col("text"), F.lit(""))).alias("measures"))
    m = F.col("measures")
    return row.withColumns({"base_failed": base_failed(m), "other_failed": other_failed(m)})


def host_rates(judged: DataFrame) -> DataFrame:
    """One row per host: documents, failures, and the failure rate after shrinking."""
    hosts = cut_lineage(judged.groupBy("host").agg(
        F.count("*").alias("n_docs"),
        F.sum((F.col("base_failed") | F.col("other_failed")).cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"),
                      F.var_pop(rate).alias("spread")).first()
    mean = (total["failed"] or 0) / (total["docs"] or 1)
    # Moments of a beta distribution; hosts that hardly differ give a strong prior.
    strength = min(1e4, max(1.0, mean * (1 - mean) / max(total["spread"] or 0.0, 1e-9) - 1))
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def verdict() -> Column:
    """Whether a document with its host's rate stays."""
    rate = F.col("host_rate")
    return ~F.col("base_failed") & (rate <= REJECT_ABOVE) & (~F.col("other_failed") | (rate <= TRUST_BELOW))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, host rate and verdict of every document, without its text."""
    rows = cut_lineage(measured(docs).select("doc.doc_id", "host", "measures", "base_failed", "other_failed"))
    return join_lookup(rows, host_rates(rows), "host").select(
        "doc_id", *[F.col(f"measures.{m}") for m in MEASURES], "base_failed",
        verdict().alias("kept"), F.col("host").alias("source"), "host_rate")


def keep_passing(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns as they came.

    Texts are measured once for the host rates and once more while filtering;
    this reads them twice but never shuffles or stores them.
    """
    rows = measured(docs)
    return join_lookup(rows, host_rates(rows), "host").filter(verdict()).select("doc.*")
