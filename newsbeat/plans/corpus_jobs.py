"""Jobs over the labelled training corpus: validation, profiling, vectorizer and classifier.

Each job takes a session and the data folder holding ``corpus_files.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions.text import content_tokens, has_no_visible_char, has_non_ascii
from newsbeat.operators import vectorize as V
from newsbeat.operators.classify import TopicModel, decode_category, index_labels, saved_coefficients
from newsbeat.plans.bundle import bundle_path, corpus, holdout_flag, load_bundle, load_saved, load_vectorizer, train_and_save
from newsbeat.session import fresh_dir
from newsbeat.sources.corpus import folder_documents, validate_corpus as validate
from newsbeat.sources.tables import read_table


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, label, text) of every accepted corpus file."""
    return corpus(spark, data_dir)


def validate_corpus(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """(path, status) of every listed file; rejected layouts go to a reject list."""
    checked = validate(read_table(spark, data_dir, "corpus_files"))
    target = reject_path or fresh_dir(spark, "corpus-rejects")
    checked.where(F.col("status").isin("wrong_depth", "not_txt")).write.mode("append").parquet(target)
    return checked


def corpus_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, distinct texts, empty and non-ASCII files and mean length per label."""
    docs = corpus(spark, data_dir)
    per_text = (docs.groupBy("label", "text")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_text.groupBy("label")
            .agg(F.sum("n").alias("files"), F.count(F.lit(1)).alias("distinct_texts"),
                 F.sum(F.when(has_no_visible_char("text"), F.col("n")).otherwise(0)).alias("empty_files"),
                 F.sum(F.when(has_non_ascii("text"), F.col("n")).otherwise(0)).alias("non_ascii_files"),
                 (F.sum(F.length("text") * F.col("n")) / F.sum("n")).alias("avg_chars"))
            .select("label", F.col("files").cast("long"), "distinct_texts",
                    F.col("empty_files").cast("long"), F.col("non_ascii_files").cast("long"),
                    F.col("avg_chars").cast("double")))


def corpus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose exact text repeats another file's, with group size and label count."""
    docs = corpus(spark, data_dir)
    groups = (docs.groupBy("text")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"),
                   F.countDistinct("label").alias("labels"))
              .where(F.col("copies") >= 2))
    return docs.join(groups, "text").select("path", "first_path", "copies", "labels")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, tokens): lower-case word tokens without stop words."""
    return corpus(spark, data_dir).select("path", content_tokens("text").alias("tokens"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(idx, term, cf, df) of the capped vocabulary fitted on all accepted files."""
    return V.fit_vocabulary(V.tokenize_documents(corpus(spark, data_dir)))


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, idf) for every vocabulary term; N counts every accepted file."""
    docs = corpus(spark, data_dir)
    vocab = V.fit_vocabulary(V.tokenize_documents(docs))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return vocab.select("term", V.idf_column("df", n_docs).alias("idf"))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, idx, term, tf, weight) for every file and vocabulary term it contains."""
    return V.long_form(corpus(spark, data_dir), load_vectorizer(spark, data_dir), spark)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, term, tf): raw counts of vocabulary terms per file."""
    return tfidf_vectors(spark, data_dir).select("path", "term", "tf")


def corpus_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, pos, term): the three heaviest TF-IDF terms of every file.

    Ranking happens inside each row's sparse vector, so no shuffle is needed;
    terms come from a size-checked broadcast of the vocabulary.
    """
    vectorizer = load_vectorizer(spark, data_dir)
    vec = vectorizer.transform(corpus(spark, data_dir).select("path", "text"))
    top = vec.select("path", F.posexplode(V.top_indices(V.FEATURES, V.TOP_K)).alias("p", "idx"))
    vocab = V.vocabulary_side(vectorizer, spark).select("idx", "term")
    return (top.join(vocab, "idx")
            .select("path", (F.col("p") + 1).cast("int").alias("pos"), "term"))


def index_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, idx, files): class index of every label, most frequent first."""
    return index_labels(corpus(spark, data_dir))


def train_topic_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on non-held-out files, save the bundle, reload it and predict held-out files.

    With ``model_path`` the bundle is trained and written there, replacing an
    earlier one; without it the process-wide holdout bundle of the data
    folder is used (trained and saved on first use).  Returns (path, label,
    category) of every held-out file, predicted by the reloaded bundle.
    """
    docs = corpus(spark, data_dir)
    if model_path:
        train_and_save(spark, docs.where(~holdout_flag()), model_path)
    model = TopicModel.load(model_path or bundle_path(spark, data_dir, holdout=True))
    return model.predict(docs.where(holdout_flag()).select("path", "label", "text")) \
        .select("path", "label", "category")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the process-wide holdout bundle."""
    model = load_bundle(spark, data_dir, holdout=True)
    docs = corpus(spark, data_dir).where(holdout_flag())
    return model.predict(docs.select("path", "label", "text")).select("path", "label", "category")


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """(holdout_files, correct, accuracy) of the classifier on held-out files."""
    pred = holdout_predictions(spark, data_dir)
    return (pred.agg(F.count(F.lit(1)).alias("holdout_files"),
                     F.sum((F.col("category") == F.col("label")).cast("long")).alias("correct"))
            .select("holdout_files", F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
                    F.when(F.col("holdout_files") > 0, F.col("correct") / F.col("holdout_files"))
                    .alias("accuracy")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out files per (true label, predicted category)."""
    return (holdout_predictions(spark, data_dir).groupBy("label", "category")
            .agg(F.count(F.lit(1)).alias("files")))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, class_idx, intercept, term, coefficient) of the classifier fitted on all files."""
    path = bundle_path(spark, data_dir, holdout=False)
    model = load_saved(path)
    vocab = V.vocabulary_side(model.vectorizer, spark).select(F.col("idx").alias("term_idx"), "term")
    label = decode_category(F.col("class_idx").cast("double"), model.labels)
    return (saved_coefficients(spark, path).join(vocab, "term_idx")
            .select(label.alias("label"), "class_idx", "intercept", "term", "coefficient"))


def train_from_folder(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Train on a folder with one subfolder of text files per label, and check the saved bundle.

    Every file is read, empty ones included.  The bundle at ``model_path``
    replaces an earlier one; it is loaded again and classifies the same files.
    Returns the files of each label and how many were put under it.
    """
    docs = folder_documents(spark, folder)
    train_and_save(spark, docs, model_path)
    return (TopicModel.load(model_path).predict(docs).groupBy("label")
            .agg(F.count("*").alias("files"), F.count_if(F.col("category") == F.col("label")).alias("correct")))
