"""TF-IDF vectorizer: tokens, vocabulary, document frequencies and keywords.

The vocabulary is fitted with DataFrame aggregations (two partially
aggregated shuffles), ordered deterministically by total count descending and
then term, and capped.  The fitted vectorizer is a stock Spark ML pipeline
(regex tokenizer, stop-word remover, count vectorizer, IDF scaling), so
scoring is a narrow per-row JVM stage with no shuffle, on batch and streams.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct,
                                RegexTokenizer, StopWordsRemover)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import STOP_WORDS, content_tokens

VOCAB_SIZE = 1 << 18
MIN_DF = 2
TOP_K = 3
WEIGHT_DECIMALS = 9

# Column names used inside the fitted vectorizer pipeline.
DOC_TEXT = "doc_text"
DOC_TOKENS = "doc_tokens"
DOC_TERMS = "doc_terms"
TF = "tf"
FEATURES = "features"

# Above this many bytes the vocabulary is joined without a broadcast.
BROADCAST_VOCAB_BYTES = 256 << 20


def tokenize_documents(docs: DataFrame, doc_col: str = "path", text_col: str = "text") -> DataFrame:
    """(doc, tokens): lower-case word tokens without stop words."""
    return docs.select(doc_col, content_tokens(text_col).alias("tokens"))


def term_document_counts(tokens: DataFrame, doc_col: str = "path") -> DataFrame:
    """(doc, term, tf) for every term occurring in a document."""
    return (tokens.select(doc_col, F.explode("tokens").alias("term"))
            .groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def term_statistics(tokens: DataFrame, doc_col: str = "path") -> DataFrame:
    """(term, cf, df): total occurrences and number of documents per term."""
    return (term_document_counts(tokens, doc_col)
            .groupBy("term").agg(F.sum("tf").alias("cf"), F.count(F.lit(1)).alias("df")))


def count_cutoff(stats: DataFrame, max_size: int) -> Column:
    """Smallest total count a term may have and still be among the ``max_size``
    most frequent, as a scalar subquery (0 when every term fits).

    It comes from the histogram of counts (one row per distinct count,
    far fewer than terms), summed from the highest count down.
    """
    hist = stats.groupBy("cf").agg(F.count(F.lit(1)).alias("terms"))
    running = F.sum("terms").over(Window.orderBy(F.col("cf").desc())
                                  .rowsBetween(Window.unboundedPreceding, 0))
    cut = hist.withColumn("running", running).where(F.col("running") >= max_size) \
        .select(F.max("cf")).scalar()
    return F.coalesce(cut, F.lit(0))


def fit_vocabulary(tokens: DataFrame, doc_col: str = "path", min_df: int = MIN_DF,
                   max_size: int = VOCAB_SIZE) -> DataFrame:
    """(idx, term, cf, df): terms in at least ``min_df`` documents, the
    ``max_size`` most frequent by (cf desc, term asc); idx 0 is the most frequent.

    Terms below the count cutoff are dropped before the ordered top-N, so
    the final merge sees at most the cap plus the terms tied at the cutoff
    instead of the cap from every partition; the capped result is then
    numbered in one ordered partition.
    """
    stats = term_statistics(tokens, doc_col).where(F.col("df") >= min_df)
    order = [F.col("cf").desc(), F.col("term").asc()]
    candidates = stats.where(F.col("cf") >= count_cutoff(stats, max_size))
    top = candidates.orderBy(*order).limit(max_size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("idx"),
                      "term", "cf", "df")


def idf_column(df_col: str | Column, n_docs: int | Column) -> Column:
    """ln((N + 1) / (df + 1)), the smoothed inverse document frequency."""
    d = F.col(df_col) if isinstance(df_col, str) else df_col
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return F.log((n.cast("double") + 1.0) / (d.cast("double") + 1.0))


@dataclass
class Vectorizer:
    """A fitted TF-IDF vectorizer and its vocabulary."""

    pipeline: PipelineModel

    @property
    def count_model(self) -> CountVectorizerModel:
        for stage in self.pipeline.stages:
            if isinstance(stage, CountVectorizerModel):
                return stage
        raise ValueError("the vectorizer has no count-vectorizer stage")

    @property
    def vocabulary(self) -> list[str]:
        return list(self.count_model.vocabulary)

    @property
    def idf(self) -> list[float]:
        for stage in self.pipeline.stages:
            if isinstance(stage, ElementwiseProduct):
                return [float(x) for x in stage.getScalingVec().toArray()]
        raise ValueError("the vectorizer has no IDF stage")

    def transform(self, df: DataFrame, text_col: str = "text", keep_tf: bool = False) -> DataFrame:
        """Add ``features`` (sparse TF-IDF) for ``text_col``; null text counts as empty."""
        out = self.pipeline.transform(df.withColumn(DOC_TEXT, F.coalesce(F.col(text_col), F.lit(""))))
        drop = [DOC_TEXT, DOC_TOKENS, DOC_TERMS] + ([] if keep_tf else [TF])
        return out.drop(*drop)

    def transform_tokens(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Add ``features`` from an existing column of stop-word-free tokens.

        Runs only the count and IDF stages, for inputs already tokenised
        with ``content_tokens`` (the same tokens the first two stages give).
        """
        counting = PipelineModel(self.pipeline.stages[2:])
        out = counting.transform(df.withColumn(DOC_TERMS, F.col(tokens_col)))
        return out.drop(DOC_TERMS, TF)

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        """(idx, term, idf) as a small DataFrame; bounded by the vocabulary cap."""
        rows = list(zip(range(len(self.vocabulary)), self.vocabulary, self.idf))
        return spark.createDataFrame(rows, "idx int, term string, idf double")

    def vocabulary_bytes(self) -> int:
        return sum(len(t.encode("utf-8")) + 16 for t in self.vocabulary)


def build_vectorizer(vocab_terms: list[str], idf: list[float]) -> Vectorizer:
    """Assemble the pipeline from a fitted vocabulary and its IDF weights."""
    tokenizer = RegexTokenizer(inputCol=DOC_TEXT, outputCol=DOC_TOKENS, pattern="\\W+",
                               toLowercase=True, minTokenLength=1, gaps=True)
    stop = StopWordsRemover(inputCol=DOC_TOKENS, outputCol=DOC_TERMS, stopWords=STOP_WORDS,
                            caseSensitive=False)
    counts = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol=DOC_TERMS, outputCol=TF)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf or [0.0]), inputCol=TF,
                               outputCol=FEATURES)
    return Vectorizer(PipelineModel([tokenizer, stop, counts, scale]))


def fit_vectorizer(docs: DataFrame, doc_col: str = "path", text_col: str = "text",
                   min_df: int = MIN_DF, max_size: int = VOCAB_SIZE) -> Vectorizer:
    """Fit vocabulary and IDF on ``docs`` and return the scoring pipeline.

    Only the capped vocabulary (at most ``max_size`` terms with their document
    frequencies) and the document count reach the driver.
    """
    return fit_vectorizer_on_tokens(tokenize_documents(docs, doc_col, text_col), doc_col,
                                    min_df, max_size)


def fit_vectorizer_on_tokens(tokens: DataFrame, doc_col: str = "path", min_df: int = MIN_DF,
                             max_size: int = VOCAB_SIZE) -> Vectorizer:
    """Fit vocabulary and IDF on (doc, tokens) rows; see ``fit_vectorizer``."""
    vocab = fit_vocabulary(tokens, doc_col, min_df, max_size)
    n_docs = tokens.count()
    rows = vocab.orderBy("idx").select("term", "df").collect()
    terms = [r.term for r in rows]
    idf = [math.log((n_docs + 1.0) / (r.df + 1.0)) for r in rows]
    return build_vectorizer(terms, idf)


def vocabulary_side(vectorizer: Vectorizer, spark: SparkSession) -> DataFrame:
    """(idx, term, idf) for joins: broadcast when its measured size allows.

    The vocabulary is bounded by its cap, and its byte size is measured on
    the driver, where it already is; above ``BROADCAST_VOCAB_BYTES`` the join
    is left to a shuffle.
    """
    vocab = vectorizer.vocabulary_frame(spark)
    return F.broadcast(vocab) if vectorizer.vocabulary_bytes() <= BROADCAST_VOCAB_BYTES else vocab


def sparse_entries(vector_col: str | Column) -> Column:
    """array<struct<idx, weight>> of the non-zero slots of a sparse vector."""
    u = F.unwrap_udt(F.col(vector_col) if isinstance(vector_col, str) else vector_col)
    return F.zip_with(u["indices"], u["values"],
                      lambda i, w: F.struct(i.alias("idx"), w.alias("weight")))


def count_terms(df: DataFrame, vectorizer: Vectorizer, text_col: str = "text") -> DataFrame:
    """Add the number of ``tokens`` without stop words, and of ``known_tokens`` in the vocabulary."""
    counted = vectorizer.count_model.transform(df.withColumn(DOC_TERMS, content_tokens(F.coalesce(text_col, F.lit("")))))
    known = F.aggregate(F.unwrap_udt(TF)["values"], F.lit(0.0), lambda n, tf: n + tf)
    return counted.withColumns({"tokens": F.size(DOC_TERMS).cast("long"), "known_tokens": known.cast("long")}).drop(DOC_TERMS, TF)


def top_indices(vector_col: str | Column, k: int = TOP_K) -> Column:
    """Vocabulary indexes of the k heaviest entries, ties to the lower index.

    Weights are compared rounded to 9 decimals; zero weights stay eligible.
    """
    keyed = F.transform(sparse_entries(vector_col),
                        lambda e: F.struct((-F.round(e["weight"], WEIGHT_DECIMALS)).alias("neg"),
                                           e["idx"].alias("idx")))
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda e: e["idx"])


def resolve_terms(df: DataFrame, indices_col: str, vectorizer: Vectorizer, spark: SparkSession,
                  out_col: str = "keywords", k: int = TOP_K) -> DataFrame:
    """Replace an array of up to k vocabulary indexes by the array of their terms.

    Each position is resolved with a left join to the vocabulary, broadcast
    when its measured size allows, so no shuffle of ``df`` occurs.
    """
    vocab = vocabulary_side(vectorizer, spark).select("idx", "term")
    tops = F.col(indices_col)
    out = df
    names = []
    for i in range(k):
        pos_col, term_col = f"_kw_i{i}", f"_kw_t{i}"
        side = vocab.select(F.col("idx").alias(pos_col), F.col("term").alias(term_col))
        out = out.withColumn(pos_col, F.get(tops, i)).join(side, on=pos_col, how="left")
        names.append(term_col)
    out = out.withColumn(out_col, F.array_compact(F.array(*[F.col(n) for n in names])))
    return out.drop(indices_col, *names, *[f"_kw_i{i}" for i in range(k)])


def attach_keywords(df: DataFrame, vectorizer: Vectorizer, spark: SparkSession,
                    features_col: str = FEATURES, k: int = TOP_K,
                    out_col: str = "keywords") -> DataFrame:
    """Add ``keywords``: up to k terms by TF-IDF weight, heaviest first."""
    with_idx = df.withColumn("_kw_idx", top_indices(features_col, k))
    return resolve_terms(with_idx, "_kw_idx", vectorizer, spark, out_col, k)


def long_form(df: DataFrame, vectorizer: Vectorizer, spark: SparkSession, doc_col: str = "path",
              with_tf: bool = True) -> DataFrame:
    """(doc, idx, term, tf, weight) for every vocabulary term of every document.

    Exploding the per-row count vector needs no shuffle; terms are resolved
    by a (size-checked) broadcast join on the index.
    """
    vec = vectorizer.transform(df, keep_tf=True)
    u_tf = F.unwrap_udt(F.col(TF))
    pairs = F.zip_with(u_tf["indices"], u_tf["values"],
                       lambda i, v: F.struct(i.alias("idx"), v.alias("tf")))
    exploded = vec.select(doc_col, F.explode(pairs).alias("e"))
    out = (exploded.select(doc_col, F.col("e.idx").alias("idx"), F.col("e.tf").cast("long").alias("tf"))
           .join(vocabulary_side(vectorizer, spark), "idx"))
    return out.select(doc_col, "idx", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"))
