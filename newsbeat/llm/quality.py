"""Text quality scores from a factorisation machine.

The features of a text are its hashed words and a few statistics of its
structure and length.  A factorisation machine weighs every feature and, through
a short factor vector of each, every pair of features.  The sum over all pairs
equals half of (square of the sum minus sum of the squares) in each factor, so a
text is scored in time linear in its features.

The machine is fitted to a bounded sample of labelled documents:
``MAX_EXAMPLES`` of each label.  Null and empty texts have all features at zero
and are scored like any other text.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.common import bind, split_words
from newsbeat.llm.toxicity import sample
from newsbeat.session import cut_lineage

MAX_EXAMPLES = 4000
HASHED_WORDS = 1 << 10
STATISTICS = ("length", "short_words", "symbols", "capitals", "distinct", "word_length", "punctuation")


def statistics(text: Column, words: Column) -> Column:
    """Statistics of a text, each between about 0 and 1."""
    n_chars, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))

    def share(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", "")) / n_chars

    return F.struct(
        (F.log1p(F.length(text)) / 12).alias("length"),
        (F.size(F.filter(words, lambda w: F.length(w) == 1)) / n_words).alias("short_words"),
        F.least(F.lit(1.0), 5 * share(r"#*$%&|<>!{}\[\]=_~^")).alias("symbols"),
        share("A-Z").alias("capitals"),
        (F.size(F.array_distinct(words)) / n_words).alias("distinct"),
        F.least(F.lit(1.0), F.length(text) / n_words / 20).alias("word_length"),
        F.least(F.lit(1.0), 5 * share(".,;:?")).alias("punctuation"))


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns with a vector of features."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(*keep, bind(split_words(text), lambda w: F.struct(
        F.transform(F.array_distinct(w), F.lower).alias("words"), statistics(text, w).alias("statistics"))).alias("made"))
    flat = rows.select(*keep, "made.words", *[F.col(f"made.statistics.{s}").alias(s) for s in STATISTICS])
    hashed = HashingTF(numFeatures=HASHED_WORDS, binary=True, inputCol="words", outputCol="hashed")
    scaled = Normalizer(inputCol="hashed", outputCol="scaled")
    joined = VectorAssembler(inputCols=["scaled", *STATISTICS], outputCol="features")
    return PipelineModel([hashed, scaled, joined]).transform(flat).select(*keep, "features")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score``, the probability of label 1, of every document.

    ``labels`` (doc_id, label 0 or 1) is all that is learned from.  The sample
    holds both labels alike, so the odds are set back to those of all labels.
    """
    examples = sample(labels)
    held = {r.label: r for r in examples.groupBy("label").agg(
        F.count("*").alias("n"), F.first("stands_for").alias("stands_for")).collect()}
    if len(held) < 2:
        return docs.select("doc_id", F.lit(float(next(iter(held), 1))).alias("score"))
    training = cut_lineage(features(docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id"), "label"))
    machine = FMClassifier(labelCol="label", factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, seed=1).fit(training)
    chance = vector_to_array("probability")[1]
    odds = chance / F.greatest(1 - chance, F.lit(1e-12)) * (held[1].stands_for / held[0].stands_for)
    return machine.transform(features(docs, "doc_id")).select("doc_id", (odds / (1 + odds)).alias("score"))
