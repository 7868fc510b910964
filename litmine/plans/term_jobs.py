"""Jobs that explore the terms of the article corpus: related terms and terms of several words."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.stopwords import builtin_words
from litmine.operators import cooccurrence, phrases
from litmine.operators import vocabulary as voc
from litmine.plans.corpus import DEFAULT_MAX_DF, DEFAULT_MIN_DF, article_corpus
from litmine.session import read_table, run_dir
from litmine.sources import articles


def related_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(term, rank, related_term, n_both, overlap): for each vocabulary term, the k terms that share its articles most.

    It reveals links such as those between genes and diseases. overlap is the share of the articles with either term that
    have both.
    """
    _, corpus = article_corpus(spark, data_dir)
    path = run_dir(spark, "document_terms")
    cooccurrence.document_terms(corpus.vectors).write.parquet(path)
    return cooccurrence.related_terms(spark.read.parquet(path), corpus.vocab, k)


def multiword_terms(spark: SparkSession, data_dir: str, min_df: float = DEFAULT_MIN_DF, max_df: float = DEFAULT_MAX_DF) -> DataFrame:
    """(term, n_words, tf, df, c_value): phrases of 2 to 5 words, such as names of diseases, that enough articles hold.

    c_value favours complete names over their fragments: what counts is how often a phrase stands outside longer ones.
    """
    lines = articles.distinct_lines(read_table(spark, data_dir, "article_lines"))
    path = run_dir(spark, "multiword_terms")
    articles.marker_layout(lines).write.parquet(os.path.join(path, "layout"))
    layout = spark.read.parquet(os.path.join(path, "layout"))
    documents = articles.document_ids(layout).count()
    words = phrases.phrase_words("piece", builtin_words()).alias("words")
    articles.section_pieces(lines, layout, lines, layout.count()).select(F.col("file").alias("doc_id"), "line_no", words).write.parquet(os.path.join(path, "lines"))
    found = phrases.phrases(spark.read.parquet(os.path.join(path, "lines")))
    stats = voc.term_stats(voc.doc_term_counts(found))
    voc.filter_by_doc_freq(stats, voc.Bounds.resolve(documents, min_df, max_df)).write.parquet(os.path.join(path, "candidates"))
    return phrases.nested_scores(spark.read.parquet(os.path.join(path, "candidates")))
