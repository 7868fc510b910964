"""Compression of vectors to short codes: each part of a vector becomes the number of the nearest entry of a codebook.

The codebooks are learnt from all vectors in rounds: every part goes to its nearest entry, then every entry moves to the
mean of its parts. A part keeps the exact distance to its entry. If that entry has not moved since, only the entries that
have moved are compared with it; all other parts are compared with the whole codebook. Everything is counted in integers, so
the result depends neither on the order of rows nor on how Spark deals them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.session import run_dir

#: Components count as integers of at most this size, so that sums of squares fit into 64 bits.
LARGEST = 1 << 24
_SLICE_ROWS = 2048


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows with their code (a byte for each part, the number of its entry) and error, and the codebook of each part.

    Each component x counts as floor(scale * x). A vector is cut into equal consecutive parts; if they can't be equal, their
    lengths differ by one at most. The codebooks start as the parts of the vectors with the smallest ids. In each round an
    entry becomes the mean of its parts, rounded down by component, or stays if it has none. Distances are squared Euclidean
    ones, ties go to the entry with the lower number, and error sums them over the parts. code and error replace any
    columns of those names.

    Rows whose vector is null, or has a null, infinite or undefined component, are left out, and so are those whose vector
    is not as long as that of the smallest id. Rows that repeat an id are coded one by one, and those without an id are
    coded like others but start no codebook while others can. With fewer rows than entries, codebooks are that much smaller.
    An empty table gives no rows and no codebooks. Components beyond LARGEST count as LARGEST.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "vector-codes")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = F.struct(*(f"`{name}`" for name in vectors.columns if name not in ("code", "error")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), others.alias("others")).where(F.coalesce(usable, F.lit(False)))
    by_id = [F.col("id").asc_nulls_last(), F.col("vector")]
    smallest = rows.select("id", "vector").orderBy(*by_id).first()
    width = len(smallest.vector) if smallest else 0
    rows = rows.where(F.size("vector") == width)
    first = rows.select("id", "vector").orderBy(*by_id).limit(entries).collect()
    start = _whole(np.array([row.vector for row in first]).reshape(len(first), width), scale)
    cuts = np.arange(parts + 1) * width // parts
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])] if first else []

    state = rows.withColumns({"code": F.lit(None).cast("binary"), "distances": F.lit(None).cast("array<long>")}).drop("id")
    moved = np.ones((parts, len(start)), bool)
    for number in range(rounds + 1 if first else 0):
        state.mapInArrow(_assign(books, moved, cuts, scale), state.schema).write.parquet(f"{path}/{number}")
        state = spark.read.schema(state.schema).parquet(f"{path}/{number}")
        if number < rounds:
            before, books = books, _means(state, books, cuts, scale)
            moved = np.array([(old != new).any(axis=1) for old, new in zip(before, books)])
    return state.select("others.*", "code", F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error")), books


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(scale * vectors), -LARGEST, LARGEST).astype(np.int64)


def _vectors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    return _whole(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width), scale)


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), parts).astype(np.int64)


def nearest(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each row, the first of equally near ones."""
    distance = (part**2).sum(axis=1)[:, None] - 2 * (part @ book.T) + (book**2).sum(axis=1)
    found = distance.argmin(axis=1)
    return found, distance[np.arange(len(part)), found]


def reassign(part: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """nearest(part, book), from code and distance under the book before, of which only the moved entries have changed."""
    code, distance = code.copy(), distance.copy()
    away, active = moved[code], np.flatnonzero(moved)
    stayed = np.flatnonzero(~away)
    if len(stayed) and len(active):
        found, new = nearest(part[stayed], book[active])
        found = active[found]
        better = (new < distance[stayed]) | (new == distance[stayed]) & (found < code[stayed])
        code[stayed[better]], distance[stayed[better]] = found[better], new[better]
    code[away], distance[away] = nearest(part[away], book)
    return code, distance


def _assign(books: list[np.ndarray], moved: np.ndarray, cuts: np.ndarray, scale: int):
    """Each vector's codes and distances under the books, from those under the books before, if there are any."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(books)
        for whole in batches:
            for low in range(0, len(whole), _SLICE_ROWS):
                batch = whole.slice(low, _SLICE_ROWS)
                vectors = _vectors(batch["vector"], cuts[-1], scale)
                codes, distances = np.zeros((2, len(batch), parts), np.int64)
                if not batch["code"].null_count:
                    codes, distances = _codes(batch["code"], parts), batch["distances"].flatten().to_numpy().reshape(len(batch), parts)
                made = [reassign(vectors[:, a:b], book, own, codes[:, i], distances[:, i]) for i, (a, b, book, own) in enumerate(zip(cuts, cuts[1:], books, moved))]
                codes, distances = (np.stack(x, axis=1) for x in zip(*made))
                packed = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * parts, distances.ravel())
                yield pa.record_batch([batch["vector"], batch["others"], packed, lists], ["vector", "others", "code", "distances"])

    return assign


def _means(state: DataFrame, books: list[np.ndarray], cuts: np.ndarray, scale: int) -> list[np.ndarray]:
    """The books with each entry at the mean of its parts. A task sends one row at most for each entry."""
    parts, entries = len(books), len(books[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(book) for book in books]
        count = np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors, codes = _vectors(batch["vector"], cuts[-1], scale), _codes(batch["code"], parts)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                np.add.at(sums[i], codes[:, i], vectors[:, a:b])
                count[i] += np.bincount(codes[:, i], minlength=entries)
        for i in range(parts):
            used = np.flatnonzero(count[i])
            lists = pa.array(list(sums[i][used]), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)), pa.array(count[i][used]), lists], ["part", "entry", "n", "sums"])

    longest = max(1, int(np.diff(cuts).max()))
    added = state.select("vector", "code").mapInArrow(add, "part int, entry int, n long, sums array<long>").groupBy("part", "entry")
    new = [book.copy() for book in books]
    for row in added.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(longest))).alias("sums")).collect():
        new[row.part][row.entry] = [total // row.n for total in row.sums[: new[row.part].shape[1]]]
    return new
