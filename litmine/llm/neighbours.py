"""Nearest neighbours of a set of query vectors, by cross-polytope hashing and exact reranking.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over) is applied to each unit vector; the
signed axis nearest to the result is the vector's bucket. Every table uses other signs. A query looks into the buckets
of its nearest few axes in each table, and what it finds there is ranked by exact distance on the original vectors.
A query that finds too few vectors in this way is compared with all of them, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.session import run_dir

TABLES, PROBES = 8, 20
_SEED = 11
#: Rows of a bucket that one task compares with as many queries; larger buckets are split.
BLOCK_ROWS = 20_000


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k nearest vectors found for each query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    is_query says which rows are queries; every other row is a candidate, and so is every other query. Ties go to the
    smaller id; only a query with fewer than k candidates has fewer rows. Equal vectors are searched once, with the
    k + 1 smallest of their ids, so any number of copies costs no more than one vector.

    Rows without an id, without a vector, with a null, infinite or undefined component, or of length zero take no part.
    Vectors are compared only with others of as many components. Ids are expected to be unique; a repeated row is one.
    An empty table gives no rows.
    """
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.select("vec_id", "vector").withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("members"))
    queries = rows.where("asks").select("vec_id", "vector")
    asked = queries.groupBy("vector").agg(F.min("vec_id").alias("asker"))

    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "neighbours")
    _nearest(_buckets(distinct, tables, 1), _buckets(asked, tables, probes), ["width", "table", "bucket"], k + 1).write.parquet(f"{path}/near")
    best = spark.read.parquet(f"{path}/near")
    asked.join(best.groupBy("asker").count().where(F.col("count") > k), "asker", "left_anti").write.parquet(f"{path}/lacking")
    lacking = spark.read.parquet(f"{path}/lacking")
    if not lacking.isEmpty():
        width = F.size("vector").alias("width")
        more = _nearest(distinct.select("*", width), lacking.select("*", width), ["width"], k + 1)
        best = best.join(lacking, "asker", "left_anti").union(more)
    askers = queries.select(F.col("vec_id").alias("query_id"), F.min("vec_id").over(Window.partitionBy("vector")).alias("asker")).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return askers.join(best, "asker").where("query_id <> vec_id").select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _nearest(indexed: DataFrame, asked: DataFrame, key: list[str], count: int) -> DataFrame:
    """The nearest few vectors with the same key for each asker: asker, vec_id, score. Large groups are compared in blocks."""
    blocks = lambda name: F.ceil(F.count("*") / BLOCK_ROWS).alias(name)
    sizes = indexed.groupBy(*key).agg(blocks("parts")).join(asked.groupBy(*key).agg(blocks("query_parts")), key)
    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1)).alias(name)
    part = lambda n: F.pmod(F.xxhash64("vector"), F.col(n)).cast("int")
    left = indexed.join(sizes, key).select(*key, part("parts").alias("part"), spread("query_parts", "query_part"), "members", "vector")
    right = asked.join(sizes, key).select(*key, spread("parts", "part"), part("query_parts").alias("query_part"), "asker", "vector")
    key = [*key, "part", "query_part"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_rank(count), f"asker {asked.schema['asker'].dataType.simpleString()}, members {indexed.schema['members'].dataType.simpleString()}, score double")

    found = near.select("asker", F.explode("members").alias("vec_id"), "score").groupBy("asker", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("asker").orderBy("score", "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """For each vector the signed axes nearest to its rotation in a table, nearest first."""
    rows, width = vectors.shape
    size = 1 << max(0, width - 1).bit_length()
    turned = np.zeros((rows, size))
    turned[:, :width] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    signs = np.random.default_rng([_SEED, table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned *= flips
        step = 1
        while step < size:
            pairs = turned.reshape(rows, -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            step *= 2
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :count]


def _buckets(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each row once for every bucket it belongs to: table, bucket and width (of the vector) added."""

    def hashed(batches):
        for batch in batches:
            column = batch.column("vector")
            widths = column.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                vectors = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                for table in range(tables):
                    axes = nearest_axes(vectors, table, probes)
                    out = own.take(pa.array(np.repeat(np.arange(len(axes)), axes.shape[1])))
                    yield pa.record_batch([*out.columns, *(pa.array(np.broadcast_to(x, axes.size).astype(np.int32)) for x in (width, table, axes.ravel()))], [*out.schema.names, "width", "table", "bucket"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(hashed, f"{schema}, width int, table int, bucket int")


def _rank(count: int):
    """Of the vectors in one bucket, the nearest few of each query that looks there."""

    def rank(own: pa.Table, asked: pa.Table) -> pa.Table:
        own, asked = own.combine_chunks(), asked.combine_chunks()
        own = own.set_column(own.schema.get_field_index("members"), "members", own["members"].cast(pa.list_(own["members"].type.value_type)))
        if not len(own) or not len(asked):
            return pa.table({"asker": asked["asker"][:0], "members": own["members"][:0], "score": pa.array([], pa.float64())})
        vectors, queries = (t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1) for t in (own, asked))
        norms = (vectors**2).sum(axis=1)
        least = np.array([m[0] for m in own["members"].to_pylist()])
        askers, places, scores = [], [], []
        for i, query in enumerate(queries):
            rough = norms - 2 * (vectors @ query)
            near = np.arange(len(rough))
            if len(rough) > count:
                near = np.flatnonzero(rough <= np.partition(rough, count - 1)[count - 1] + 1e-9 * (norms.max() + query @ query))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((least[near], exact))[:count]
            askers += [i] * len(best)
            places += near[best].tolist()
            scores += exact[best].tolist()
        return pa.table({"asker": asked["asker"].take(pa.array(askers)), "members": own["members"].take(pa.array(places)), "score": pa.array(scores, pa.float64())})

    return rank
