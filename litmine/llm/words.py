"""Words of many texts as 64-bit hashes, computed with numpy over about a megabyte of text at a time.

Texts are handled as UTF-8 bytes. A byte table lower-cases A-Z and turns separator bytes into spaces; all other bytes,
and so all letters beyond ASCII, stay as they are and belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITESPACE = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 1 << 20
LONG_WORD = 1024

_TAIL = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_table(separators: bytes) -> bytes:
    """Translation table for bytes.translate: A-Z in lower case, separators as spaces."""
    return bytes(0x20 if b in separators else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


SPACED_WORDS = byte_table(WHITESPACE)
LETTERS_AND_DIGITS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts: byte spans in data, hashes, and the number of the first word of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the size words that begin at each word, across text borders; [first[i], first[i+1] - size] are whole."""
        found = self.hashes[: max(0, len(self.hashes) - size + 1)]
        for k in range(1, size):
            found = mix(found * _ODD + self.hashes[k : k + len(found)])
        return found


def split_words(texts: list[bytes], table: bytes) -> Words:
    """The words of the texts; a null text is given as empty bytes."""
    raw = b"\n".join(texts)
    data = raw.translate(table) + b" " * 8
    seen = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = seen != 0x20
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, begins))


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    found = mix((eights[starts] & _TAIL[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD)
    more, at = np.flatnonzero((left > 8) & (left <= LONG_WORD)), 8
    while len(more):
        rest = left[more] - at
        found[more] = mix(found[more] * _ODD + (eights[starts[more] + at] & _TAIL[np.minimum(rest, 8)]))
        more, at = more[rest > 8], at + 8
    for i in np.flatnonzero(left > LONG_WORD):
        found[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return found


def with_results(frame: DataFrame, id_column: str, text_column: str, results: str) -> tuple[DataFrame, T.StructType]:
    """The frame as doc_id, text and all columns in one struct but those that results replace, and the schema after that.

    results is a column list such as 'score double'. The struct keeps other columns apart, whatever their names.
    """
    new = T.StructType.fromDDL(results)
    others = [f"`{name}`" for name in frame.columns if name not in new.names]
    rows = frame.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.struct(*others).alias("others"))
    return rows, T.StructType([rows.schema["others"], *new])


def utf8(column: pa.Array) -> list[bytes]:
    """Texts of an Arrow column as bytes, nulls as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], *columns: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text in the given columns, at least one row each.

    Spark hands over thousands of rows at once; taken in small batches, their texts and results need little memory.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = sum(pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for i in columns)
            borders = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
            yield from (batch.slice(a, b - a) for a, b in pairwise([0, *borders.tolist(), batch.num_rows]))


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of texts of about limit bytes together, at least one text each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
