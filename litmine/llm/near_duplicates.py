"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate links.

Every document's set of word shingles is hashed once; the smallest hash in each of a fixed number of bins is its
signature, and an empty bin borrows the value of a bin that a fixed random sequence names. Documents that agree in all
bins of a band share a bucket. Each member of a bucket is compared with a fixed number of centres only, so the candidate
pairs grow with the members of a bucket, not with their square. A first pass takes the smallest id as centre in every
band. A second pass looks at buckets whose members are still in different groups and draws several other centres for
each, which compares all members of a small bucket with each other. Members of larger buckets that still hold different
groups are joined on their rarest shingles: with shingles in one order for all, two sets that are similar enough share
one near the beginning of both, so no link among them is missed. Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.graph import components
from litmine.llm.words import SPACED_WORDS, mix, slices, small_batches, split_words, utf8
from litmine.session import run_dir

BANDS, ROWS = 26, 5
#: Centres of a bucket in the second pass.
DRAWN_CENTRES = 8
_BINS = BANDS * ROWS
_DRAWS = 64
_EDGES = (np.arange(_BINS, dtype=np.float64) * (2.0**64 / _BINS)).astype(np.uint64)
#: Shingles are ordered by how often their last bits occur, and set sizes are told apart in steps of 3 %.
_PLACES = 1 << 21
_SIZES = np.unique(np.floor(1.03 ** np.arange(1200)).astype(np.int64))
_BORROW = np.random.default_rng(7).integers(0, _BINS, (_DRAWS, _BINS))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least min_percent hundredths.

    Words are separated by white space and compared with A-Z in lower case. A text with fewer words than a shingle has
    its whole word sequence as its one shingle. Returns one row per id: doc_id, n_shingles, component_id (the smallest
    id of the group) and kept (whether that is the row's own id).

    Null, empty and blank texts have no shingles and stand alone. Of rows that repeat an id, the one with the most
    shingles counts. A row without an id is returned as kept, in no group. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    work = run_dir(spark, "near-duplicates")
    _signatures(rows, shingle_words).write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")

    # Written, so that Spark can split a large group of copies in the join below.
    signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first")).write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    same = signed.where("doc_id IS NOT NULL").join(copies, ["set_key", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    alone = signed.join(copies.select(F.col("first").alias("doc_id"), "set_key", "n_shingles"), ["doc_id", "set_key", "n_shingles"], "left_semi")
    _buckets(alone).write.parquet(f"{work}/buckets")
    buckets = spark.read.parquet(f"{work}/buckets")
    texts = rows.where("doc_id IS NOT NULL")

    def link(turn: int, members: DataFrame, order: Column, centres: int) -> DataFrame:
        _centres(members, order, centres).write.parquet(f"{work}/centres-{turn}")
        return confirm(turn, _stars(members, spark.read.parquet(f"{work}/centres-{turn}"), min_percent))

    def confirm(turn: int, pairs: DataFrame) -> DataFrame:
        _confirmed(pairs, texts, shingle_words, min_percent).write.parquet(f"{work}/links-{turn}")
        return spark.read.parquet(f"{work}/links-{turn}")

    def grouped(members: DataFrame, links: DataFrame) -> DataFrame:
        return members.join(components(links).toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    found = link(0, buckets.withColumn("component", F.col("doc_id")), F.col("doc_id"), 1)
    found = found.union(link(1, grouped(buckets, found), F.xxhash64("doc_id"), DRAWN_CENTRES))
    large = grouped(buckets.where(F.col("members") > DRAWN_CENTRES + 1), found)
    large.join(_mixed(large), ["band", "bucket"], "left_semi").select("doc_id", "component").distinct().write.parquet(f"{work}/apart")
    apart = spark.read.parquet(f"{work}/apart")
    if not apart.isEmpty():
        _beginnings(apart.join(texts, "doc_id"), shingle_words, min_percent).write.parquet(f"{work}/beginnings")
        found = found.union(confirm(2, _sharing(spark.read.parquet(f"{work}/beginnings"), min_percent)))

    group = components(found.union(same).toDF("a", "b")).toDF("doc_id", "component")
    counted = signed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).union(signed.where("doc_id IS NULL").select("doc_id", "n_shingles"))
    return counted.join(group, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept"))


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for part in slices(texts):
        words = split_words(texts[part], SPACED_WORDS)
        hashes = words.shingles(size)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= size:
                yield np.unique(hashes[a : b - size + 1])
            else:
                yield _short(words.hashes[a:b])


def _short(words: np.ndarray) -> np.ndarray:
    return mix(np.bitwise_xor.reduce(mix(words + np.arange(1, len(words) + 1, dtype=np.uint64)), keepdims=True)) if len(words) else words


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; empty bins take that of the first filled bin in their fixed random sequence."""
    at = np.searchsorted(hashes, _EDGES)
    filled = at < np.append(at[1:], len(hashes))
    source = np.arange(_BINS)
    for draw in _BORROW:
        empty = ~filled[source]
        if not empty.any():
            break
        source[empty] = draw[empty]
    else:
        source[~filled[source]] = np.flatnonzero(filled)[0]
    return hashes[at[source]]


def _signatures(rows: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            counts, keys, bands = [], [], []
            for own in shingle_sets(utf8(batch.column(1)), size):
                counts.append(len(own))
                keys.append(own.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(own)).tobytes() if len(own) else None)
                bands.append(_band_keys(signature(own)) if len(own) else None)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return rows.mapInArrow(
        sign,
        T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]),
    )


def _band_keys(values: np.ndarray) -> np.ndarray:
    key = np.zeros(BANDS, np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(31) + column)
    return key.view(np.int64)


def _buckets(signed: DataFrame) -> DataFrame:
    """Documents by band and bucket, without buckets of a single one: band, bucket, doc_id, n_shingles, members."""
    every = signed.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = every.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    return every.join(shared, ["band", "bucket"])


def _mixed(members: DataFrame) -> DataFrame:
    """Buckets that hold several components."""
    return members.groupBy("band", "bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")


def _centres(members: DataFrame, order: Column, number: int) -> DataFrame:
    """The first members by order of each bucket that holds several components: band, bucket, centre."""
    place = F.row_number().over(Window.partitionBy("band", "bucket").orderBy(order, "doc_id"))
    first = members.select("band", "bucket", F.struct("doc_id", "n_shingles", "component").alias("centre"), place.alias("place")).where(F.col("place") <= number)
    return first.join(_mixed(members), ["band", "bucket"], "left_semi").select("band", "bucket", "centre")


def _stars(members: DataFrame, centres: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of bucket members with their centres, where they are in different components and their set sizes allow a link."""
    return (
        members.join(centres, ["band", "bucket"])
        .where("component <> centre.component")
        .where(100 * F.least("n_shingles", "centre.n_shingles") >= min_percent * F.greatest("n_shingles", "centre.n_shingles"))
        .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
        .distinct()
    )


def _beginnings(rows: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The first shingles of each set, rarest first, as far as a similar set has to share one of them.

    How far that is depends on the size of the other set, so there are rows for each class of sizes that a similar set can
    have: own (the class of the set itself), other (that of the other set), shingle, and rest (the shingles from there on).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PLACES, np.int64)
        for batch in small_batches(batches, 0):
            for part in slices(texts := utf8(batch.column(0))):
                total += np.bincount(np.concatenate([_place(own) for own in shingle_sets(texts[part], size)]), minlength=_PLACES)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["place", "n"])

    table = rows.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(_PLACES, np.int64)
    often[table["place"]] = table["n"]
    shared = rows.sparkSession.sparkContext.broadcast(often)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            texts = utf8(batch.column(2))
            for part in slices(texts):
                found = []
                for i, own in enumerate(shingle_sets(texts[part], size), part.start):
                    n = len(own)
                    least, most = -(-min_percent * n // 100), 100 * n // min_percent
                    others = np.arange(_size_class(least), _size_class(most) + 1)
                    needed = -(-min_percent * (n + np.maximum(_SIZES[others], least)) // (100 + min_percent))
                    far = np.maximum(n - needed + 1, 0)
                    at = np.arange(far.sum()) - np.repeat(np.cumsum(far) - far, far)
                    order = np.lexsort((own, shared.value[_place(own)]))
                    found.append((np.full(len(at), i), np.full(len(at), n), np.full(len(at), _size_class(n)), np.repeat(others, far), own[order[at]].view(np.int64), n - at))
                owner, *columns = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.record_batch([*(batch.column(k).take(pa.array(owner)) for k in (0, 1)), *map(pa.array, columns)], ["doc_id", "component", "n_shingles", "own", "other", "shingle", "rest"])

    kind = rows.schema["doc_id"].dataType
    return rows.select("doc_id", "component", "text").mapInArrow(begin, T.StructType([T.StructField("doc_id", kind), T.StructField("component", kind), *T.StructType.fromDDL("n_shingles long, own long, other long, shingle long, rest long")]))


def _place(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_PLACES - 1)).astype(np.int64)


def _size_class(n: int) -> int:
    return int(np.searchsorted(_SIZES, n, "right")) - 1


def _sharing(beginnings: DataFrame, min_percent: int) -> DataFrame:
    """Pairs from different components that share a shingle early enough to be similar.

    One side leaves out the component that most sets with the shingle belong to, so that it isn't compared with itself.
    """
    classes = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    rows = beginnings.select("*", *classes)
    key = ["shingle", "low", "high"]
    mixed = rows.groupBy(*key).agg(F.min("component").alias("first"), F.max("component").alias("last"), F.mode("component").alias("main")).where("first < last").select(*key, "main")
    few = rows.join(mixed, key).where("component <> main").select(*key, F.struct("doc_id", "component", "n_shingles", "own", "rest").alias("one"))
    return (
        rows.join(few, key)
        .where("component <> one.component AND other = one.own")
        .where((100 + min_percent) * F.least("rest", "one.rest") >= min_percent * (F.col("n_shingles") + F.col("one.n_shingles")))
        .select(F.least("doc_id", "one.doc_id").alias("a"), F.greatest("doc_id", "one.doc_id").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    kind = pairs.schema["a"].dataType

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 3):
            left, right = (shingle_sets(utf8(batch.column(i)), size) for i in (2, 3))
            keep = []
            for one, other in zip(left, right, strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= min_percent * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
