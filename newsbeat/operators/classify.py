"""Topic classifier: label index, multinomial logistic regression, model bundle.

Training fits the vectorizer on the training files, indexes labels by
frequency, and fits a logistic regression on the TF-IDF features.  The bundle
is saved as three Spark ML directories (``vec``, ``lr``, ``indexer``) and
loaded once per job; scoring is a narrow per-row stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import content_tokens
from newsbeat.operators.vectorize import FEATURES, Vectorizer, fit_vectorizer_on_tokens

LABEL_IDX = "label_idx"
PREDICTION = "category_idx"
UNKNOWN = "unknown"


def index_labels(corpus: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, idx, files): most frequent label first, ties by label.

    One row per distinct label, so numbering them in one partition is cheap.
    """
    counts = corpus.groupBy(label_col).agg(F.count(F.lit(1)).alias("files"))
    order = [F.col("files").desc(), F.col(label_col).asc()]
    return counts.select(F.col(label_col).alias("label"),
                         (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("idx"),
                         "files")


def fit_label_indexer(corpus: DataFrame, label_col: str = "label") -> StringIndexerModel:
    labels = [r.label for r in index_labels(corpus, label_col).orderBy("idx").collect()]
    return StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol=LABEL_IDX,
                                          handleInvalid="error")


def new_classifier(max_iter: int = 100) -> LogisticRegression:
    """Multinomial logistic regression with intercept and no regularisation."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_IDX, predictionCol=PREDICTION,
                              maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, tol=1e-6,
                              fitIntercept=True, standardization=True, family="multinomial")


def decode_category(idx: str | Column, labels: list[str]) -> Column:
    """labels[trunc(idx)] when 0 <= idx < len(labels), otherwise 'unknown' (NaN too)."""
    c = F.col(idx) if isinstance(idx, str) else idx
    inside = (~F.isnan(c)) & (c >= 0) & (c < len(labels))
    table = F.array(*[F.lit(label) for label in labels]) if labels else F.array().cast("array<string>")
    return F.when(inside, F.get(table, c.cast("int"))).otherwise(F.lit(UNKNOWN))


@dataclass
class TopicModel:
    """Vectorizer, classifier and label index, trained and used together."""

    vectorizer: Vectorizer
    classifier: LogisticRegressionModel
    indexer: StringIndexerModel

    @property
    def labels(self) -> list[str]:
        return list(self.indexer.labels)

    def save(self, path: str) -> None:
        """Write ``vec``, ``lr`` and ``indexer`` below ``path``, replacing older ones."""
        self.vectorizer.pipeline.write().overwrite().save(f"{path}/vec")
        self.classifier.write().overwrite().save(f"{path}/lr")
        self.indexer.write().overwrite().save(f"{path}/indexer")

    @staticmethod
    def load(path: str) -> "TopicModel":
        vec = Vectorizer(PipelineModel.load(f"{path}/vec"))
        vec.count_model  # fails early when the count stage is missing
        return TopicModel(vec, LogisticRegressionModel.load(f"{path}/lr"),
                          StringIndexerModel.load(f"{path}/indexer"))

    def featurize(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return self.vectorizer.transform(df, text_col)

    def classify(self, featurized: DataFrame, out_col: str = "category") -> DataFrame:
        """Add ``out_col`` from ``features``: the label of the highest class score."""
        model = self.classifier.copy()
        model.setPredictionCol(PREDICTION).setRawPredictionCol("").setProbabilityCol("")
        return (model.transform(featurized)
                .withColumn(out_col, decode_category(PREDICTION, self.labels))
                .drop(PREDICTION))

    def predict(self, df: DataFrame, text_col: str = "text", out_col: str = "category",
                keep_features: bool = False) -> DataFrame:
        out = self.classify(self.featurize(df, text_col), out_col)
        return out if keep_features else out.drop(FEATURES)


def train_topic_model(corpus: DataFrame, text_col: str = "text", label_col: str = "label",
                      doc_col: str = "path", max_iter: int = 100) -> TopicModel:
    """Fit vectorizer, label index and classifier on labelled documents.

    Documents are tokenised once and persisted: the vocabulary fit, the
    document count, the label index and the feature vectors all read the
    same tokens, and the optimiser then reads the persisted features.
    """
    docs = (corpus.select(doc_col, label_col, content_tokens(text_col).alias("tokens"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        vectorizer = fit_vectorizer_on_tokens(docs, doc_col)
        indexer = fit_label_indexer(docs, label_col)
        train = indexer.transform(vectorizer.transform_tokens(docs, "tokens")).select(FEATURES, LABEL_IDX)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classifier = new_classifier(max_iter).fit(train)
        finally:
            train.unpersist()
    finally:
        docs.unpersist()
    return TopicModel(vectorizer, classifier, indexer)


def saved_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """(class_idx, intercept, term_idx, coefficient) of the classifier saved in a bundle, zeros left out.

    The matrix of classes by terms is read from the bundle on the executors.  It is
    stored class by class or term by term, in full or with zeros left out.
    """
    saved = spark.read.parquet(f"{path}/lr/data").select(
        F.unwrap_udt("coefficientMatrix").alias("m"), vector_to_array("interceptVector").alias("intercepts"))
    by_class = F.col("m.isTransposed")
    lines, width = (F.when(by_class, F.col(f"m.{a}")).otherwise(F.col(f"m.{b}")) for a, b in (("numRows", "numCols"), ("numCols", "numRows")))
    # Where each line of the matrix starts among the stored values, and where it ends.
    ends = F.coalesce("m.colPtrs", F.transform(F.sequence(F.lit(0), lines), lambda i: i * width))
    cells = saved.select("m", "intercepts", by_class.alias("by_class"), ends.alias("ends"), F.explode(F.sequence(F.lit(0), lines - 1)).alias("line"))
    start, end = F.get("ends", F.col("line")), F.get("ends", F.col("line") + 1)
    at = F.coalesce(F.slice("m.rowIndices", start + 1, end - start), F.sequence(F.lit(0), width - 1))
    cells = cells.select("intercepts", "by_class", "line", F.explode(F.arrays_zip(
        at.alias("at"), F.slice("m.values", start + 1, end - start).alias("coefficient"))).alias("cell"))
    class_idx = F.when(F.col("by_class"), F.col("line")).otherwise(F.col("cell.at"))
    return cells.filter("cell.coefficient <> 0").select(
        class_idx.alias("class_idx"), F.get("intercepts", class_idx).alias("intercept"),
        F.when(F.col("by_class"), F.col("cell.at")).otherwise(F.col("line")).alias("term_idx"), "cell.coefficient")
