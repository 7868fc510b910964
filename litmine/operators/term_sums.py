"""Sums for each vocabulary term over all documents, for models that learn in passes over stored count vectors.

Each task adds its documents up in a table of terms and columns and sends on that table alone. The total, bounded by the
capped vocabulary, is held on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "row int, sums array<double>"


def packed(documents: DataFrame, vectors: DataFrame) -> DataFrame:
    """The documents with `terms` and `counts`, both empty without vocabulary terms; vectors is (doc_id, term_id, n)."""
    entries = vectors.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("entries"))
    terms = F.coalesce("entries.term_id", F.array().cast("array<int>")).alias("terms")
    counts = F.coalesce("entries.n", F.array().cast("array<bigint>")).alias("counts")
    return documents.join(entries, "doc_id", "left").select(*documents.columns, terms, counts)


def unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms and counts of each document of a batch."""
    for terms, counts in zip(batch["terms"], batch["counts"]):
        yield terms.values.to_numpy(), counts.values.to_numpy()


def partial(sums: np.ndarray) -> pa.RecordBatch:
    """One task's sums."""
    return pa.record_batch([pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.float64()))], ["row", "sums"])


def total(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sums of all tasks."""
    whole = np.zeros(shape)
    for row in parts.groupBy("row").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(shape[1]))).alias("sums")).collect():
        whole[row.row] = row.sums
    return whole
