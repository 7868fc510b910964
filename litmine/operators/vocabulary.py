"""Term statistics, document-frequency bounds, the vocabulary and count vectors.

Documents come in long form, one row per (doc_id, term) occurrence, or already
counted as (doc_id, term, n).  Every step is a grouped aggregation with a
map-side partial stage, so hot terms and long documents spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmine.operators.numbering import number_rows

# A vocabulary at most this long is broadcast to the count-vector join;
# a longer one (an uncapped vocabulary) is shuffled instead.
BROADCAST_VOCAB_ROWS = 2_000_000


class EmptyVocabularyError(ValueError):
    """No term survived the document-frequency bounds."""


@dataclass(frozen=True)
class Bounds:
    """Document-frequency bounds resolved against a corpus of `n_docs` documents."""

    low: float
    high: float

    @staticmethod
    def resolve(n_docs: int, min_df: float, max_df: float) -> "Bounds":
        """A bound of 1 or more is a document count; below 1 it is a fraction of N."""
        if min_df < 0 or max_df < 0:
            raise ValueError("document-frequency bounds must be non-negative")
        low = float(min_df) if min_df >= 1 else float(min_df) * n_docs
        high = float(max_df) if max_df >= 1 else float(max_df) * n_docs
        if high < low:
            raise ValueError(f"upper document-frequency bound {high} is below the lower bound {low} (N={n_docs})")
        return Bounds(low, high)


def doc_term_counts(tokens: DataFrame, doc_col: str = "doc_id", term_col: str = "term") -> DataFrame:
    """(doc_id, term, n): occurrences of each term in each document."""
    return tokens.groupBy(doc_col, term_col).agg(F.count(F.lit(1)).alias("n"))


def term_stats(counts: DataFrame) -> DataFrame:
    """(term, tf, df): total occurrences and number of documents holding the term."""
    return counts.groupBy("term").agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))


def filter_by_doc_freq(stats: DataFrame, bounds: Bounds) -> DataFrame:
    """Terms whose df lies within both bounds, inclusive."""
    return stats.where((F.col("df") >= F.lit(bounds.low)) & (F.col("df") <= F.lit(bounds.high)))


def build_vocabulary(kept: DataFrame, vocab_size: int) -> DataFrame:
    """(term_id, term, tf, df): by tf descending, ties by term; term_id is the rank from 0.

    `vocab_size` of -1 keeps every term.  A capped vocabulary is a bounded
    top-k (at most `vocab_size` rows reach one task); an uncapped one is
    numbered by a distributed sort.
    """
    if vocab_size == -1:
        vocab = number_rows(kept, [F.desc("tf"), F.asc("term")], "term_id")
    elif vocab_size > 0:
        top = kept.orderBy(F.desc("tf"), F.asc("term")).limit(vocab_size)
        vocab = top.withColumn("term_id", F.row_number().over(Window.orderBy(F.desc("tf"), F.asc("term"))) - 1)
    else:
        raise ValueError("vocab_size must be positive or -1")
    vocab = vocab.select(F.col("term_id").cast("int").alias("term_id"), "term", "tf", "df")
    return vocab


def require_terms(vocab: DataFrame) -> int:
    """The vocabulary size; an error when it is empty."""
    n = vocab.count()
    if n == 0:
        raise EmptyVocabularyError("no term lies within the document-frequency bounds")
    return n


def term_lookup(vocab: DataFrame, vocab_rows: int | None, cols: tuple[str, ...] = ("term", "term_id")) -> DataFrame:
    """The vocabulary's lookup columns, marked for broadcast only when its counted size is within the limit."""
    terms = vocab.select(*cols)
    return F.broadcast(terms) if vocab_rows is not None and vocab_rows <= BROADCAST_VOCAB_ROWS else terms


def count_vectors(counts: DataFrame, vocab: DataFrame, vocab_rows: int) -> DataFrame:
    """(doc_id, term_id, n) for vocabulary terms only; other tokens are ignored.

    The vocabulary is broadcast when its size (`vocab_rows`, already counted)
    is within the broadcast limit; otherwise both sides shuffle on the term.
    """
    return counts.join(term_lookup(vocab, vocab_rows), "term").select("doc_id", "term_id", "n")


def corpus_summary(n_docs: int, vocab_size: int, vectors: DataFrame) -> DataFrame:
    """One row: documents, vocabulary size, non-zero entries and vocabulary-term occurrences."""
    agg = vectors.agg(F.count(F.lit(1)).alias("n_nonzero"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"))
    return agg.select(
        F.lit(n_docs).cast("long").alias("n_docs"),
        F.lit(vocab_size).cast("int").alias("vocab_size"),
        F.col("n_nonzero").cast("long"),
        "n_tokens",
    )


def pruned_terms(stats: DataFrame, vocab: DataFrame, bounds: Bounds) -> DataFrame:
    """Terms left out of the vocabulary, each with the reason."""
    reason = (
        F.when(F.col("df") < F.lit(bounds.low), "too_rare")
        .when(F.col("df") > F.lit(bounds.high), "too_common")
        .otherwise("over_cap")
    )
    return stats.join(vocab.select("term"), "term", "left_anti").select("term", "tf", "df", reason.alias("reason"))
