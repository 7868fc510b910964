"""Jobs over the labelled corpus: cleaning, tokens, stop words, record audit, classification."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.stopwords import merged_words, remove_stopwords, words_from_lines
from litmine.functions.text import ASCII_WS, clean_text as clean_expr, is_blank, tokenize as tokenize_expr
from litmine.operators import classify as nb
from litmine.operators import topics as tp
from litmine.operators import vocabulary as voc
from litmine.plans.corpus import Corpus, explode_tokens, kept_tokens, labeled_documents, prepare, stop_words
from litmine.session import read_table, run_dir
from litmine.sinks import write_table

CLASS_CODES = ("ONCO", "CARD", "NEUR", "IMMU", "META", "INFX")  # the six class labels of the corpus
EXTRA_LIST = "lab_extra"
CLASSIFY_VOCAB_SIZE = 2000
CLASSIFY_MIN_DF = 2.0
CLASSIFY_MAX_DF = 0.9
TEST_EVERY = 5  # records with rec_id % 5 == 0 are held out for testing


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_texts")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rec_id, text): punctuation, four-digit runs and short words removed; null stays null."""
    return _texts(spark, data_dir).select("rec_id", clean_expr("text").alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rec_id, tokens): cleaned text lower-cased and split at ASCII whitespace."""
    return labeled_documents(spark, data_dir).select("rec_id", tokenize_expr(clean_expr("text")).alias("tokens"))


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(list_name, word): the distinct lower-cased words of each stored stop-word list."""
    return words_from_lines(read_table(spark, data_dir, "stopword_lists"))


def merge_stopwords(spark: SparkSession, data_dir: str, list_name: str = EXTRA_LIST) -> DataFrame:
    """(word): the built-in English list plus the words of one stored list."""
    extra = load_stopwords(spark, data_dir).where(F.col("list_name") == list_name).select("word")
    return merged_words(spark, extra)


def remove_stopwords_job(spark: SparkSession, data_dir: str, list_name: str = EXTRA_LIST) -> DataFrame:
    """(rec_id, tokens) without stop words (built-in list plus `list_name`), order and repeats kept."""
    words = stop_words(spark, data_dir, list_name)
    return remove_stopwords(tokenize(spark, data_dir), words)


def load_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, code, text): records with text, cleaned; code passed through unchanged."""
    return labeled_documents(spark, data_dir).select(F.col("rec_id").alias("doc_id"), "code", clean_expr("text").alias("text"))


def normalised_code(code: str = "code"):
    """Label with surrounding ASCII whitespace removed, upper-cased; null when empty."""
    trimmed = F.regexp_replace(F.col(code), f"^{ASCII_WS}+|{ASCII_WS}+$", "")
    return F.nullif(F.upper(trimmed), F.lit(""))


def record_audit(texts: DataFrame) -> DataFrame:
    """(rec_id, code_norm, status) with status null_text, blank_text, null_code, unknown_code or ok."""
    code_norm = normalised_code()
    status = (
        F.when(F.col("text").isNull(), "null_text")
        .when(is_blank("text"), "blank_text")
        .when(F.col("code_norm").isNull(), "null_code")
        .when(~F.col("code_norm").isin(*CLASS_CODES), "unknown_code")
        .otherwise("ok")
    )
    return texts.withColumn("code_norm", code_norm).withColumn("status", status)


def csv_record_audit(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Audit every record; records that are not ok are written to a quarantine table."""
    audited = record_audit(_texts(spark, data_dir))
    target = quarantine_dir or os.path.join(run_dir(spark, "record_quarantine"), "records")
    write_table(audited.where(F.col("status") != "ok"), target)
    return audited.select("rec_id", "code_norm", "status")


# ---- preprocessing and classification -----------------------------------------------------------------


def preprocess_labeled(spark: SparkSession, data_dir: str) -> Corpus:
    """Count vectors of the labelled corpus with list lab_extra, vocabulary 2000, min_df 2, max_df 0.9."""
    docs = labeled_documents(spark, data_dir)
    words = stop_words(spark, data_dir, EXTRA_LIST)
    tokens = explode_tokens(kept_tokens(docs, "rec_id", "text", words))
    return prepare(docs.select(F.col("rec_id").alias("doc_id")), tokens, CLASSIFY_VOCAB_SIZE, CLASSIFY_MIN_DF, CLASSIFY_MAX_DF)


def preprocess_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(doc_id, term_id, term, n); the vocabulary and the summary row are written as tables."""
    corpus = preprocess_labeled(spark, data_dir)
    out = out_dir or run_dir(spark, "labeled_corpus")
    write_table(corpus.vocab, os.path.join(out, "vocabulary"))
    write_table(corpus.summary(), os.path.join(out, "summary"))
    terms = voc.term_lookup(corpus.vocab, corpus.vocab_rows)
    return corpus.vectors.join(terms, "term_id").select("doc_id", "term_id", "term", "n")


@dataclass
class Classification:
    corpus: Corpus  # training corpus and vocabulary
    model: nb.LabelledModel
    predictions: DataFrame  # (rec_id, label, prediction)
    words: list[str]
    train_features: DataFrame  # (doc_id, features, n_terms, label)
    test_features: DataFrame


def usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with text and a known class code: (rec_id, label, text)."""
    audited = record_audit(_texts(spark, data_dir))
    return audited.where(F.col("status") == "ok").select("rec_id", F.col("code_norm").alias("label"), "text")


def train_classifier(records: DataFrame, words: list[str], is_test, vocab_size: int = CLASSIFY_VOCAB_SIZE, min_df: float = CLASSIFY_MIN_DF, max_df: float = CLASSIFY_MAX_DF) -> Classification:
    """Fit vocabulary and naive Bayes on the training records; predict the test records.

    `records` is (doc_id, label, text); `is_test` a column marking test rows.
    """
    records = records.withColumn("_test", is_test)
    train, test = records.where(~F.col("_test")), records.where(F.col("_test"))
    train_tokens, test_tokens = (explode_tokens(kept_tokens(part, "doc_id", "text", words)) for part in (train, test))
    train_ids, test_ids = train.select("doc_id", "label"), test.select("doc_id", "label")
    corpus = prepare(train_ids.select("doc_id"), train_tokens, vocab_size, min_df, max_df)
    train_features = tp.pack_vectors(corpus.doc_ids, corpus.vectors, corpus.vocab_rows, corpus.n_docs).join(train_ids, "doc_id")
    model = nb.fit(train_features)
    test_vectors = voc.count_vectors(voc.doc_term_counts(test_tokens), corpus.vocab, corpus.vocab_rows)
    test_features = tp.pack_vectors(test_ids.select("doc_id"), test_vectors, corpus.vocab_rows, corpus.n_docs).join(test_ids, "doc_id")
    predictions = nb.predict(model, test_features).select("doc_id", "label", "prediction")
    return Classification(corpus, model, predictions, words, train_features, test_features)


def classification(spark: SparkSession, data_dir: str) -> Classification:
    records = usable_records(spark, data_dir).withColumnRenamed("rec_id", "doc_id")
    words = stop_words(spark, data_dir, EXTRA_LIST)
    return train_classifier(records, words, (F.col("doc_id") % TEST_EVERY) == 0)


def classify_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(rec_id, label, prediction) for the held-out records; the accuracy row is written beside."""
    run = classification(spark, data_dir)
    preds = run.predictions.withColumnRenamed("doc_id", "rec_id")
    out = out_dir or run_dir(spark, "classification")
    write_table(nb.accuracy(preds), os.path.join(out, "accuracy"))
    return preds


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the held-out predictions."""
    return nb.per_class_metrics(classification(spark, data_dir).predictions)


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, term, log_prior, log_theta) of the fitted classifier."""
    run = classification(spark, data_dir)
    return nb.parameters(spark, run.model, run.corpus.vocab, run.corpus.vocab_rows)
