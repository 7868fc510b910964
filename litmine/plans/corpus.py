"""Preparing a corpus: tokens -> counts -> term statistics -> vocabulary -> vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.stopwords import builtin_words, remove_stopwords, words_from_lines
from litmine.functions.text import clean_text, tokenize
from litmine.operators import vocabulary as voc
from litmine.session import read_table
from litmine.sources import articles

DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_MIN_DF = 5.0
DEFAULT_MAX_DF = 0.8


@dataclass
class Corpus:
    """A prepared corpus; `counts` and `vocab` are persisted for reuse."""

    doc_ids: DataFrame  # (doc_id)
    n_docs: int
    counts: DataFrame  # (doc_id, term, n)
    stats: DataFrame  # (term, tf, df)
    bounds: voc.Bounds
    vocab: DataFrame  # (term_id, term, tf, df)
    vocab_rows: int
    vectors: DataFrame  # (doc_id, term_id, n)

    def summary(self) -> DataFrame:
        return voc.corpus_summary(self.n_docs, self.vocab_rows, self.vectors)


def check_vocab_options(vocab_size: int, min_df: float, max_df: float) -> None:
    """Validate vocabulary options before any data is read."""
    if vocab_size != -1 and vocab_size < 1:
        raise ValueError("vocab_size must be positive or -1")
    if min_df < 0 or max_df < 0:
        raise ValueError("min_df and max_df must be non-negative")


def prepare(
    doc_ids: DataFrame,
    tokens: DataFrame,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: float = DEFAULT_MIN_DF,
    max_df: float = DEFAULT_MAX_DF,
) -> Corpus:
    """Count the tokens (doc_id, term) of the documents `doc_ids` and choose the vocabulary.

    N counts every document in `doc_ids`, including those without tokens.
    """
    check_vocab_options(vocab_size, min_df, max_df)
    doc_ids = doc_ids.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = doc_ids.count()
    bounds = voc.Bounds.resolve(n_docs, min_df, max_df)
    counts = voc.doc_term_counts(tokens).persist(StorageLevel.MEMORY_AND_DISK)
    stats = voc.term_stats(counts)
    vocab = voc.build_vocabulary(voc.filter_by_doc_freq(stats, bounds), vocab_size).persist(StorageLevel.MEMORY_AND_DISK)
    vocab_rows = voc.require_terms(vocab)
    vectors = voc.count_vectors(counts, vocab, vocab_rows)
    return Corpus(doc_ids, n_docs, counts, stats, bounds, vocab, vocab_rows, vectors)


# ---- stop words -------------------------------------------------------------------------


def stop_words(spark: SparkSession, data_dir: str | None = None, extra_list: str | None = None) -> list[str]:
    """The built-in English list, plus the words of one stored list when named."""
    words = set(builtin_words())
    if extra_list:
        lines = read_table(spark, data_dir, "stopword_lists").where(F.col("list_name") == extra_list)
        words |= {r.word for r in words_from_lines(lines, group_cols=()).collect()}
    return sorted(words)


def kept_tokens(df: DataFrame, doc_col: str, text_col: str, words: list[str]) -> DataFrame:
    """(doc_id, tokens): cleaned, tokenised text with stop words removed."""
    toks = df.select(F.col(doc_col).alias("doc_id"), tokenize(clean_text(text_col)).alias("tokens"))
    return remove_stopwords(toks, words)


def explode_tokens(tokens: DataFrame) -> DataFrame:
    """(doc_id, term) of (doc_id, tokens), a row for every token.

    Spark puts a test for empty arrays before a plain explode, which would clean and tokenise every text again.
    """
    return tokens.select("doc_id", F.explode_outer("tokens").alias("term")).where(F.col("term").isNotNull())


# ---- article corpus ------------------------------------------------------------------------


@dataclass
class ArticleInput:
    """The stored article lines with the marker layout of their files."""

    lines: DataFrame  # (file, line_no, line), as stored
    layout: DataFrame
    layout_rows: int
    doc_ids: DataFrame  # (doc_id)

    _kept: DataFrame | None = None

    def raw_tokens(self) -> DataFrame:
        """(doc_id, line_no, raw): tokens of every body line before stop-word removal."""
        if self._kept is not None:
            return self._kept
        raw = articles.section_tokens(self.lines, self.layout, self.layout_rows)
        return raw.withColumnRenamed("file", "doc_id").withColumnRenamed("tokens", "raw")

    def keeping_tokens(self) -> ArticleInput:
        """The same input for jobs that go through its tokens more than once: they are kept, since cleaning is the costly step."""
        return replace(self, _kept=self.raw_tokens().persist(StorageLevel.MEMORY_AND_DISK))


def article_input(lines: DataFrame) -> ArticleInput:
    layout = articles.marker_layout(articles.distinct_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    return ArticleInput(lines, layout, layout.count(), articles.document_ids(layout))


def article_tokens(src: ArticleInput, words: list[str]) -> DataFrame:
    """(doc_id, term) for every kept token of every body line.

    Cleaning and tokenising run per line; lines are joined by single spaces,
    so a line boundary is whitespace and the tokens equal those of the joined
    section.
    """
    toks = remove_stopwords(src.raw_tokens().select("doc_id", F.col("raw").alias("tokens")), words)
    return explode_tokens(toks)


def article_corpus(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: float = DEFAULT_MIN_DF,
    max_df: float = DEFAULT_MAX_DF,
    words: list[str] | None = None,
) -> tuple[ArticleInput, Corpus]:
    """The article corpus of `data_dir` with the given vocabulary options."""
    check_vocab_options(vocab_size, min_df, max_df)
    src = article_input(read_table(spark, data_dir, "article_lines"))
    words = words if words is not None else builtin_words()
    return src, prepare(src.doc_ids, article_tokens(src, words), vocab_size, min_df, max_df)


# ---- labelled corpus ---------------------------------------------------------------------------


def labeled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """labeled_texts rows with text; empty and blank texts stay documents."""
    return read_table(spark, data_dir, "labeled_texts").where(F.col("text").isNotNull())
