"""Benchmark passages inside documents, found by a prefix-filtered join of word shingles.

Every window of window_words consecutive words of a benchmark item is a set of overlapping shingles, and a document
holds the window only if it holds all of them. So one shingle of each window is enough to look for: its rarest in the
corpus, which keeps the number of candidates small. A candidate says where the window would begin; it must fit
between the ends of the document and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.words import LETTERS_AND_DIGITS, slices, split_words, utf8

SHINGLE_WORDS = 3
#: Size of the bitmap that holds off most document shingles before the join, whatever the size of the benchmark.
FILTER_BITS = 1 << 24


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window_words: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark.

    A passage is a run of window_words consecutive words of an item; an item with fewer words is one passage. Words are
    runs of letters and digits, and of any characters beyond ASCII, with A-Z in lower case. Returns one row per id:
    doc_id, n_words, n_hit (words inside any occurrence of a passage) and items (ids of the items found, sorted, as
    strings).

    Null and empty texts have no words and no hits; items without words match nothing. Rows that repeat an id count as
    one document, with their words told together. Items that repeat an id count as one. Rows without an id are one row.
    An empty table of documents gives no rows; an empty benchmark gives documents without hits.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    windows = benchmark.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text")).where("item_id IS NOT NULL").mapInArrow(
        _windows(window_words), "item_id string, window string, size int, place int, shingle_words int, shingle long"
    )
    sizes = sorted(r[0] for r in windows.select("shingle_words").distinct().collect())
    wanted = spark.sparkContext.broadcast(_bitmap(windows.select("shingle")))

    seen = rows.mapInArrow(_count(wanted, sizes), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = (
        windows.join(seen, "shingle")
        .groupBy("item_id", "window", "size")
        .agg(F.count_distinct("place").alias("n_found"), F.min(F.struct("n", "shingle", "place", "shingle_words")).alias("rarest"))
        .where(F.col("n_found") == F.col("size") - F.col("rarest.shingle_words") + 1)
    )
    prefixes = rarest.groupBy(F.col("rarest.shingle").alias("shingle"), "item_id").agg(F.collect_set(F.struct("window", "size", F.col("rarest.place").alias("place"))).alias("windows"))
    needed = spark.sparkContext.broadcast(_bitmap(prefixes.select("shingle")))

    found = rows.mapInArrow(_candidates(needed, sizes, window_words), T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), *T.StructType.fromDDL("n_words long, places array<struct<shingle: long, at: long, context: string, before: int>>")]))
    places = found.select("doc_id", F.explode("places").alias("p")).select("doc_id", "p.*")
    first = "before - w.place"
    hits = (
        places.join(prefixes, "shingle")
        .withColumn("words", F.split("context", " "))
        .withColumn("hits", F.expr(f"transform(filter(windows, w -> {first} >= 0 AND {first} + w.size <= size(words) AND array_join(slice(words, {first} + 1, w.size), ' ') = w.window), w -> struct(at - w.place AS start, at - w.place + w.size AS stop))"))
        .where("size(hits) > 0")
        .groupBy("doc_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("doc_id", "items", F.expr("aggregate(hits, struct(0L AS n, 0L AS stop), (a, h) -> struct(a.n + greatest(h.stop - greatest(h.start, a.stop), 0L) AS n, greatest(a.stop, h.stop) AS stop)).n").alias("n_hit"))
    )
    counted = found.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"))
    hits = hits.withColumnRenamed("doc_id", "of_doc")
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _windows(window_words: int) -> Callable:
    """Every shingle of every window of the items, with its place in the window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = split_words([text], LETTERS_AND_DIGITS)
                n = len(words.hashes)
                size = min(n, window_words)
                width = min(size, SHINGLE_WORDS)
                shingles = words.shingles(width).view(np.int64) if n else []
                spelled = [words.data[a:b].decode() for a, b in zip(words.starts, words.ends, strict=True)]
                for i in range(n - size + 1 if n else 0):
                    window = " ".join(spelled[i : i + size])
                    out += [(item, window, size, k, width, int(shingles[i + k])) for k in range(size - width + 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(cut.names, row, strict=True)) for row in out], cut.schema)

    cut.names = ("item_id", "window", "size", "place", "shingle_words", "shingle")
    cut.schema = pa.schema(list(zip(cut.names, (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()), strict=True)))
    return cut


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """Which of FILTER_BITS slots hold a shingle; collected as one number per slot at most."""
    slots = shingles.select(F.expr(f"shingle & {FILTER_BITS - 1}L").cast("int").alias("slot")).distinct()
    bits = np.zeros(FILTER_BITS, bool)
    bits[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def _passing(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slot = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return np.flatnonzero((bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)


def _count(wanted, sizes: list[int]) -> Callable:
    """How often the benchmark's shingles occur in a batch of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in slices(texts):
                words = split_words(texts[part], LETTERS_AND_DIGITS)
                for size in sizes:
                    hashes = words.shingles(size)
                    found, n = np.unique(hashes[_passing(hashes, wanted.value)], return_counts=True)
                    yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    return count


def _candidates(needed, sizes: list[int], window_words: int) -> Callable:
    """Each document's number of words, and the places of needed shingles with the words around them."""
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("context", pa.string()), ("before", pa.int32())]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, places = utf8(batch.column(1)), [], []
            for part in slices(texts):
                words = split_words(texts[part], LETTERS_AND_DIGITS)
                first = words.first
                own: list[list] = [[] for _ in first[1:]]
                for size in sizes:
                    hashes = words.shingles(size)
                    at = _passing(hashes, needed.value)
                    for i, doc in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist(), strict=True):
                        low, high = max(first[doc], i - window_words + 1), min(first[doc + 1], i + window_words)
                        if i + size <= high:
                            context = b" ".join(words.data[words.starts[low] : words.ends[high - 1]].split()).decode()
                            own[doc].append({"shingle": int(hashes[i : i + 1].view(np.int64)[0]), "at": i - int(first[doc]), "context": context, "before": i - int(low)})
                counts += np.diff(first).tolist()
                places += own
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    return look
