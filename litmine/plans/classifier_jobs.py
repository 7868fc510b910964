"""Jobs that choose and compare document classifiers before a long run, and carry the classes over to the articles."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import classify as nb
from litmine.operators import topics as tp
from litmine.operators import vocabulary as voc
from litmine.operators.cross_validation import held_out_predictions
from litmine.operators.label_spreading import spread_labels
from litmine.operators.term_sums import packed
from litmine.plans.corpus import article_input, article_tokens, explode_tokens, kept_tokens, prepare, stop_words
from litmine.plans.labeled_jobs import CLASSIFY_MAX_DF, CLASSIFY_MIN_DF, CLASSIFY_VOCAB_SIZE, EXTRA_LIST, classification, usable_records
from litmine.session import read_table, run_dir
from litmine.sinks import write_table

FOLDS = 5
VOCAB_SIZES, MAX_DFS = [500, 2000, 10_000], [0.5, 0.9]


def tune_classifier_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vocab_size, max_df, n_rows, n_correct, accuracy, chosen): how well each vocabulary does in cross-validation.

    Every usable record is classified by a model of the other four fifths. The setting with the most right answers is chosen,
    of equal ones the smaller vocabulary, then the lower bound. Without usable records nothing is right, and accuracy is null.
    """
    path = run_dir(spark, "cross_validation")
    records = usable_records(spark, data_dir).withColumnRenamed("rec_id", "doc_id")
    tokens = explode_tokens(kept_tokens(records, "doc_id", "text", stop_words(spark, data_dir, EXTRA_LIST)))
    voc.doc_term_counts(tokens).write.parquet(path)
    folded = records.select("doc_id", "label", F.pmod("doc_id", F.lit(FOLDS)).cast("int").alias("fold"))
    found = held_out_predictions(folded, spark.read.parquet(path), FOLDS, VOCAB_SIZES, MAX_DFS, CLASSIFY_MIN_DF)
    settings = spark.createDataFrame([(size, high) for size in VOCAB_SIZES for high in MAX_DFS], "vocab_size int, max_df double")
    right = found.groupBy("vocab_size", "max_df").agg(F.count("*").alias("n_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    none = F.lit(0).cast("long")
    rows = settings.join(right, ["vocab_size", "max_df"], "left").select("vocab_size", "max_df", F.coalesce("n_rows", none).alias("n_rows"), F.coalesce("n_correct", none).alias("n_correct")).collect()
    best = min(rows, key=lambda r: (-r.n_correct, r.vocab_size, r.max_df))
    return spark.createDataFrame([(*r, r.n_correct / r.n_rows if r.n_rows else None, r == best) for r in rows], "vocab_size int, max_df double, n_rows bigint, n_correct bigint, accuracy double, chosen boolean")


def classify_topics_as_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(rec_id, label, topic_prediction, count_prediction): held-out records classified by their topics and by their words.

    Vocabulary, topics and both classifiers learn from the training records alone. The accuracy of both is written as a table.
    Records without vocabulary words have all topics alike.
    """
    run = classification(spark, data_dir)
    settings = tp.LdaSettings()
    model = tp.train(run.train_features, settings, run.corpus.n_docs)
    mixtures = lambda features: tp.document_mixtures(model, features, settings.k).select("doc_id", "label", array_to_vector("mixture").alias("features"))
    train = mixtures(run.train_features)
    labels = [row.label for row in train.select("label").distinct().orderBy("label").collect()]
    names = F.array(*map(F.lit, labels))
    numbered = train.withColumn("number", (F.array_position(names, F.col("label")) - 1).cast("double"))
    fitted = LogisticRegression(labelCol="number", maxIter=50, regParam=1e-4).fit(numbered)
    told = fitted.transform(mixtures(run.test_features)).select("doc_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("topic_prediction"))
    path = out_dir or run_dir(spark, "topic_classification")
    write_table(run.predictions.join(told, "doc_id").select(F.col("doc_id").alias("rec_id"), "label", "topic_prediction", F.col("prediction").alias("count_prediction")), os.path.join(path, "predictions"))
    found = spark.read.parquet(os.path.join(path, "predictions"))
    scores = [nb.accuracy(found.withColumnRenamed(f"{name}_prediction", "prediction")).withColumn("features", F.lit(name)) for name in ("topic", "count")]
    write_table(scores[0].union(scores[1]), os.path.join(path, "accuracy"))
    return found


def label_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, first_label, label): each article's class, learnt from the labelled records and the articles together.

    first_label is what the records alone teach. Articles without vocabulary words get the commonest class. Without usable
    records there are no classes to give, which is an error.
    """
    words = stop_words(spark, data_dir, EXTRA_LIST)
    records = usable_records(spark, data_dir).select(F.concat(F.lit("record "), "rec_id").alias("doc_id"), "label", "text")
    labels = [row.label for row in records.select("label").distinct().orderBy("label").collect()]
    if not labels:
        raise ValueError("no labelled record has a text and a known class")
    source = article_input(read_table(spark, data_dir, "article_lines"))
    article = F.concat(F.lit("article "), "doc_id").alias("doc_id")
    documents = records.select("doc_id", "label").unionByName(source.doc_ids.select(article), allowMissingColumns=True)
    tokens = explode_tokens(kept_tokens(records, "doc_id", "text", words)).union(article_tokens(source, words).select(article, "term"))
    corpus = prepare(documents.select("doc_id"), tokens, CLASSIFY_VOCAB_SIZE, CLASSIFY_MIN_DF, CLASSIFY_MAX_DF)
    path = run_dir(spark, "label_spreading")
    packed(documents, corpus.vectors).write.parquet(path)
    stored = spark.read.parquet(path)
    articles = stored.where("label IS NULL").select(F.substring("doc_id", len("article ") + 1, 1 << 30).alias("doc_id"), "terms", "counts")
    return spread_labels(stored.where("label IS NOT NULL"), labels, articles, corpus.vocab_rows)
