"""Jobs (spark, data_dir) -> DataFrame over a folder of tables, one for each operator, with the settings used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.credentials import BASE_KINDS, find_credentials
from litmine.llm.decontamination import find_contamination
from litmine.llm.language_id import identify_languages, learn_languages
from litmine.llm.line_dedup import dedup_lines
from litmine.llm.near_duplicates import near_duplicates
from litmine.llm.neighbours import nearest_neighbours
from litmine.llm.piece_encoding import decode_pieces, encode_pieces
from litmine.llm.ranked_search import rank_documents
from litmine.llm.span_dedup import remove_repeated_spans
from litmine.llm.token_files import read_tokens, write_tokens
from litmine.llm.url_filter import judge_urls
from litmine.llm.vector_codes import compress_vectors
from litmine.session import read_table, run_dir


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost to documents before it, and a digest of the text that stays."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in a ten-word passage of a benchmark item, and which items those are."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as compressed token files and reads them back: each document's place, length and checksum."""
    path = run_dir(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, holds already."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its credentials by kind, their places, and those whose value few sources share.

    Each document counts as a repository and its source as the owner.
    """
    spans = find_credentials(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.rank < len(BASE_KINDS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    live = F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live")
    return spans.select("doc_id", *counts, F.sha2(_told(base), 256).alias("base_sha256"), _told(F.col("spans")).alias("spans"), live)


def _told(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them; the rest is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded in sentence pieces and decoded again: number of ids, and digests of the ids and the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    told = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), told.alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their three-word shingles; one document of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that each benchmark item's words rank highest."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: Verdicts on hosts and the start of their paths.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by rules for its host and path, or by the words of its URL where no rule fits."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of sixteen bytes, with the error that this makes for it and for all vectors of its label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    path = run_dir(spark, "label-errors")
    coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error")).write.parquet(path)
    coded = coded.join(spark.read.parquet(path), F.col("label").eqNullSafe(F.col("of_label")))
    told = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(told).alias("codebooks_sha256"))
