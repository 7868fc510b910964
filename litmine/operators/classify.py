"""Multinomial naive Bayes over count vectors with Spark MLlib.

With smoothing 1 MLlib's estimates are
    log prior(c)    = log(n_c + 1) - log(n + C)
    log theta(c, w) = log(count(c, w) + 1) - log(total(c) + V)
and a document's class maximises log prior(c) + sum_w count(d, w) log theta(c, w).
Labels are indexed alphabetically, so an exact tie goes to the first label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.vocabulary import term_lookup


@dataclass
class LabelledModel:
    model: NaiveBayesModel
    labels: list[str]  # index -> label, alphabetical


def fit(features: DataFrame, label_col: str = "label", smoothing: float = 1.0) -> LabelledModel:
    """Train on (features, label); the distinct labels (a small set) are indexed alphabetically."""
    labels = sorted(r[0] for r in features.select(label_col).distinct().collect())
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label_col)) - 1
    data = features.withColumn("label_index", index.cast("double"))
    nb = NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label_index")
    return LabelledModel(nb.fit(data), labels)


def predict(m: LabelledModel, features: DataFrame) -> DataFrame:
    """Add `prediction`, the label with the highest posterior score."""
    names = F.array(*[F.lit(x) for x in m.labels])
    scored = m.model.setPredictionCol("_pred_index").transform(features)
    return scored.withColumn("prediction", F.element_at(names, F.col("_pred_index").cast("int") + 1)).drop(
        "_pred_index", "rawPrediction", "probability"
    )


def parameters(spark: SparkSession, m: LabelledModel, vocab: DataFrame, vocab_rows: int | None = None) -> DataFrame:
    """(label, term, log_prior, log_theta) for every label and vocabulary term.

    The fitted matrices are labels x vocabulary and live on the driver in
    MLlib, so their size is bounded by the vocabulary cap.
    """
    import numpy as np
    import pandas as pd

    pi = m.model.pi.toArray()
    theta = m.model.theta.toArray()
    c, v = theta.shape
    pdf = pd.DataFrame(
        {
            "label": np.repeat(np.array(m.labels, dtype=object), v),
            "term_id": np.tile(np.arange(v, dtype=np.int32), c),
            "log_prior": np.repeat(pi, v),
            "log_theta": theta.reshape(-1),
        }
    )
    table = spark.createDataFrame(pdf, "label string, term_id int, log_prior double, log_theta double")
    return table.join(term_lookup(vocab, vocab_rows), "term_id").select("label", "term", "log_prior", "log_theta")


def per_class_metrics(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, n_test, n_predicted, n_correct, precision, recall, f1) per label seen on either side."""
    actual = predictions.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_test"))
    predicted = predictions.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("n_predicted"))
    correct = (
        predictions.where(F.col(label_col) == F.col("prediction"))
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n_correct"))
    )
    zero = F.lit(0).cast("long")
    t = (
        actual.join(predicted, "label", "full")
        .join(correct, "label", "left")
        .select(
            "label",
            F.coalesce("n_test", zero).alias("n_test"),
            F.coalesce("n_predicted", zero).alias("n_predicted"),
            F.coalesce("n_correct", zero).alias("n_correct"),
        )
    )
    precision = F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted"))
    recall = F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test"))
    t = t.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = (
        F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None))
        .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return t.withColumn("f1", f1.cast("double"))


def accuracy(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: test rows, correct rows and their share."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.when(F.col(label_col) == F.col("prediction"), 1).otherwise(0)).cast("long").alias("n_correct"),
    ).withColumn("accuracy", (F.col("n_correct") / F.col("n_test")).cast("double"))
