"""Removal of lines that several documents share: every copy of a line goes but those in the first document holding it."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.words import WHITESPACE, small_batches, utf8, with_results
from litmine.session import run_dir

#: UTF-8 takes up to four bytes a character, so a longer key has more characters than this many quarters.
_BYTES_A_CHARACTER = 4


def dedup_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop lines found in at least min_documents documents, except in the document with the smallest id.

    Lines are compared without white space at their ends and with A-Z in lower case; those with fewer than min_chars
    characters always stay. Returns the rows with text_column holding the lines that stay, joined by newlines, and with
    n_lines and n_dropped in place of any such columns.

    A null or empty text has one empty line and comes out empty. A row without an id keeps all its lines and isn't
    counted. Rows that repeat an id count as one document and lose the same lines. An empty table gives no rows.
    """
    rows, schema = with_results(documents, id_column, text_column, f"`{text_column}` string, n_lines long, n_dropped long")
    of_id = rows.schema["doc_id"].dataType

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            owners, found = [], []
            for i, text in enumerate(utf8(batch.column(1))):
                own = {_key(line, min_chars) for line in text.split(b"\n")} - {None}
                owners += [i] * len(own)
                found += own
            yield pa.record_batch([batch.column(0).take(pa.array(owners, pa.int32())), pa.array(found, pa.binary())], ["doc_id", "line_key"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            texts, before, dropped = [], [], []
            for text, lost in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                before.append(text.count(b"\n") + 1)
                kept = text.split(b"\n") if lost else []
                if lost:
                    gone = set(lost)
                    kept = [line for line in kept if _key(line, min_chars) not in gone]
                    text = b"\n".join(kept)
                texts.append(text)
                dropped.append(before[-1] - len(kept) if lost else 0)
            yield pa.record_batch([batch.column(2), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    lines = rows.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(keys, T.StructType([T.StructField("doc_id", of_id), T.StructField("line_key", T.BinaryType())]))
    # Written, so that Spark can split a line that very many documents hold in the join below.
    path = run_dir(documents.sparkSession, "shared-lines")
    lines.groupBy("line_key").agg(F.count_distinct("doc_id").alias("n_documents"), F.min("doc_id").alias("keeper")).where(F.col("n_documents") >= min_documents).write.parquet(path)
    shared = documents.sparkSession.read.parquet(path)
    lost = lines.join(shared, "line_key").where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("line_key").alias("lost"))
    return rows.join(lost, "doc_id", "left").select("text", "lost", "others").mapInArrow(rebuild, schema).select("others.*", f"`{text_column}`", "n_lines", "n_dropped").select(*[f"`{c}`" for c in documents.columns if c not in schema.names[2:]], "n_lines", "n_dropped")


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of the normalised line, or None if it is too short to count."""
    bare = line.strip(WHITESPACE).lower()
    if len(bare) < min_chars or len(bare) < _BYTES_A_CHARACTER * min_chars and len(bare.decode()) < min_chars:
        return None
    return blake2b(bare, digest_size=16).digest()
