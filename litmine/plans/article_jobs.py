"""Jobs over the stored article lines: documents, term statistics, vocabulary, vectors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.stopwords import builtin_words, remove_stopwords
from litmine.functions.text import clean_text, matches_glob
from litmine.operators import sketches
from litmine.operators import vocabulary as voc
from litmine.operators.numbering import number_rows
from litmine.plans.corpus import (
    DEFAULT_MAX_DF,
    DEFAULT_MIN_DF,
    DEFAULT_VOCAB_SIZE,
    article_corpus,
    article_input,
    article_tokens,
    check_vocab_options,
    prepare,
)
from litmine.session import read_table, run_dir
from litmine.sources import articles
from litmine.sinks import VersionedTable, write_table

DEFAULT_GLOB = "s3a://oa-corpus-landing/oa_comm/M-R/Mol_Cell_Rep*/*.txt"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_lines")


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, text): every stored file's lines in line order, joined by single spaces."""
    return articles.assemble_documents(_lines(spark, data_dir))


def extract_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, section): the body of each assembled file; null without two markers."""
    return articles.extract_section(articles.assemble_documents(_lines(spark, data_dir)))


def drop_missing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, text): files with a body section; empty bodies are kept."""
    sections = extract_section(spark, data_dir)
    return articles.drop_missing(sections.withColumnRenamed("section", "text"))


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text): cleaned body sections, doc_id the file URI."""
    return articles.corpus_text(_lines(spark, data_dir))


def select_articles_by_glob(spark: SparkSession, data_dir: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """The documents whose file URI matches `glob` (`*` and `?` stay within one path segment).

    The filter runs on the stored lines, before any assembly.
    """
    lines = _lines(spark, data_dir).where(matches_glob("file", glob))
    return articles.corpus_text(lines)


def scan_line_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line_no, text): every distinct stored line as its own cleaned document."""
    return articles.distinct_lines(_lines(spark, data_dir)).select("file", "line_no", clean_text("line").alias("text"))


def article_section_audit(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per stored file: line and marker counts and a status; files without a body are quarantined.

    Status is no_body (fewer than two markers), empty_body (blank section),
    extra_markers (more than three) or ok.
    """
    audit = articles.section_audit(_lines(spark, data_dir))
    target = quarantine_dir or os.path.join(run_dir(spark, "article_quarantine"), "no_body")
    write_table(audit.where(F.col("status") == "no_body"), target)
    return audit


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_index, doc_id, text): documents numbered 0..N-1 by doc_id."""
    docs = load_corpus(spark, data_dir)
    return number_rows(docs, [F.asc("doc_id")], "doc_index").select("doc_index", "doc_id", "text")


# ---- term statistics and vocabulary -----------------------------------------------------------


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, tf, df) over the article tokens (built-in stop words removed)."""
    src = article_input(_lines(spark, data_dir))
    return voc.term_stats(voc.doc_term_counts(article_tokens(src, builtin_words())))


def filter_by_doc_freq(spark: SparkSession, data_dir: str, min_df: float = DEFAULT_MIN_DF, max_df: float = DEFAULT_MAX_DF) -> DataFrame:
    """Terms with min_df <= df <= max_df (fractions of N below 1, counts otherwise)."""
    check_vocab_options(1, min_df, max_df)
    src = article_input(_lines(spark, data_dir))
    bounds = voc.Bounds.resolve(src.doc_ids.count(), min_df, max_df)
    stats = voc.term_stats(voc.doc_term_counts(article_tokens(src, builtin_words())))
    return voc.filter_by_doc_freq(stats, bounds)


def build_vocabulary(spark: SparkSession, data_dir: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """(term_id, term, tf, df): the vocab_size most frequent terms within the bounds."""
    _, corpus = article_corpus(spark, data_dir, vocab_size=vocab_size)
    return corpus.vocab


def full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term within the default bounds, numbered by rank (no size cap)."""
    _, corpus = article_corpus(spark, data_dir, vocab_size=-1)
    return corpus.vocab


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term_id, n): vocabulary-term counts per document, long form."""
    _, corpus = article_corpus(spark, data_dir)
    return corpus.vectors


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_docs, vocab_size, n_nonzero, n_tokens of the default article corpus."""
    _, corpus = article_corpus(spark, data_dir)
    return corpus.summary()


def pruned_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms left out of the default vocabulary: too_rare, too_common or over_cap."""
    _, corpus = article_corpus(spark, data_dir)
    return voc.pruned_terms(corpus.stats, corpus.vocab, corpus.bounds)


def doc_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: raw tokens, tokens after stop words, vocabulary tokens, distinct vocabulary terms."""
    src, words = article_input(_lines(spark, data_dir)).keeping_tokens(), builtin_words()
    corpus = prepare(src.doc_ids, article_tokens(src, words))
    raw = src.raw_tokens()
    with_kept = remove_stopwords(raw.withColumn("n_raw", F.size("raw")), words, input_col="raw", output_col="kept")
    per_doc = with_kept.groupBy("doc_id").agg(F.sum("n_raw").alias("n_raw"), F.sum(F.size("kept")).alias("n_kept"))
    vocab_counts = corpus.vectors.groupBy("doc_id").agg(F.sum("n").alias("n_vocab"), F.count(F.lit(1)).alias("n_distinct"))
    zero = F.lit(0).cast("long")
    return (
        corpus.doc_ids.join(per_doc, "doc_id", "left")
        .join(vocab_counts, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce(F.col("n_raw").cast("long"), zero).alias("n_raw"),
            F.coalesce(F.col("n_kept").cast("long"), zero).alias("n_kept"),
            F.coalesce(F.col("n_vocab").cast("long"), zero).alias("n_vocab"),
            F.coalesce(F.col("n_distinct").cast("long"), zero).alias("n_distinct"),
        )
    )


# ---- approximate statistics --------------------------------------------------------------------


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct article terms (HyperLogLog++), with the exact document count."""
    src = article_input(_lines(spark, data_dir))
    n_docs = src.doc_ids.count()
    est = sketches.approx_distinct(article_tokens(src, builtin_words()), "term")
    return est.select(F.col("approx").cast("double").alias("approx_terms"), F.lit(n_docs).cast("long").alias("n_docs"))


def approx_doc_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of document length (kept tokens), exact maximum."""
    src = article_input(_lines(spark, data_dir))
    kept = article_tokens(src, builtin_words()).groupBy("doc_id").agg(F.count("*").alias("length"))
    lengths = src.doc_ids.join(kept, "doc_id", "left").select(F.coalesce("length", F.lit(0).cast("long")).alias("length"))
    return sketches.quantiles(lengths, "length", [0.5, 0.9, 0.99])


def approx_heavy_terms(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Terms holding at least a share `phi` of all article tokens, found with a bounded summary."""
    src = article_input(_lines(spark, data_dir)).keeping_tokens()
    return sketches.heavy_hitters(article_tokens(src, builtin_words()), "term", phi)


# ---- export ----------------------------------------------------------------------------------------


def export_corpus_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write numbered vectors, document index, vocabulary and summary; return the vectors read back.

    Each table is a versioned snapshot below `out_dir`: a run commits a new
    version of every table, so a stopped run leaves no partial rows and a
    rerun replaces the tables whole.
    """
    src, corpus = article_corpus(spark, data_dir)
    out = out_dir or run_dir(spark, "corpus_export")
    index = number_rows(corpus.doc_ids, [F.asc("doc_id")], "doc_index")
    numbered = corpus.vectors.join(index, "doc_id").select("doc_index", "term_id", "n")
    tables = {"documents": index, "vocabulary": corpus.vocab, "summary": corpus.summary(), "vectors": numbered}
    for name, df in tables.items():
        t = VersionedTable(spark, os.path.join(out, name))
        t.write(df, t.next_version())
    return VersionedTable(spark, os.path.join(out, "vectors")).read()
