"""Vocabulary terms that share documents, counted exactly for every pair of terms.

Pairs are never shuffled. A task adds its documents up in a table of terms by terms, a block of rows at a time, and sends on
only the sums. So a long document or a term that most documents hold costs its task some time, but makes no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a block at most, of 4 bytes each: about 1,700 terms of a vocabulary of 10,000.
BLOCK_CELLS = 1 << 24
_BLOCKS = 12  # at least, so that a small corpus keeps several tasks busy
#: Pairs of terms that a task should count for each sum that it may send on.
COUNTS_A_CELL = 64
_ROWS_AT_ONCE = 256


def document_terms(vectors: DataFrame) -> DataFrame:
    """(terms): each document's vocabulary terms in order, from (doc_id, term_id, n)."""
    return vectors.groupBy("doc_id").agg(F.array_sort(F.collect_list("term_id")).alias("terms")).select("terms")


def related_terms(documents: DataFrame, vocab: DataFrame, k: int = 10) -> DataFrame:
    """(term, rank, related_term, n_both, overlap): the k terms that share most documents with each term.

    documents is a stored table of (terms), vocab a capped vocabulary. overlap is the number of documents with both terms over
    the number with at least one. Ties go to the first term in code-point order; fractions are compared exactly, up to four
    billion documents. A term that shares no document has no rows.
    """
    rows = vocab.select("term_id", "term", "df").orderBy("term_id").collect()
    size = len(rows)
    schema = "term string, rank int, related_term string, n_both bigint, overlap double"
    if not size:
        return documents.sparkSession.createDataFrame([], schema)
    height = max(1, min(BLOCK_CELLS // size, -(-size // _BLOCKS)))
    pairs = documents.agg(F.sum(F.size("terms").cast("long") * F.size("terms"))).first()[0] or 0
    slices = max(1, int(pairs / (COUNTS_A_CELL * size**2)))
    documents = documents.coalesce(slices)
    counts = [_shared(low, min(low + height, size), size) for low in range(0, size, height)]
    known = documents.sparkSession.sparkContext.broadcast(([row.term for row in rows], np.array([row.df for row in rows])))
    if slices == 1:  # each task has the whole sums of its terms
        return reduce(DataFrame.union, [documents.mapInArrow(_one_after_the_other(count, _strongest(known, k)), schema) for count in counts])
    sums = reduce(DataFrame.union, [documents.mapInArrow(count, "term_id int, others array<int>, n array<int>") for count in counts])
    return sums.repartition("term_id").sortWithinPartitions("term_id").mapInArrow(_strongest(known, k), schema)


def _one_after_the_other(first: Callable, second: Callable) -> Callable:
    return lambda batches: second(first(batches))


def _shared(low: int, high: int, size: int):
    """For the terms from low to high, how many of a task's documents hold each other term too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((high - low, size), np.int32)
        cells = both.reshape(-1)
        for batch in batches:
            lengths = batch["terms"].value_lengths().to_numpy()
            for terms in np.split(batch["terms"].flatten().to_numpy(), np.cumsum(lengths)[:-1]):
                terms = terms.astype(np.int64)
                own = terms[(terms >= low) & (terms < high)] - low
                for start in range(0, len(own), _ROWS_AT_ONCE):
                    cells[own[start : start + _ROWS_AT_ONCE, None] * size + terms] += 1
        for start in range(0, high - low, _ROWS_AT_ONCE):
            row, other = np.nonzero(both[start : start + _ROWS_AT_ONCE])
            held, first = np.unique(row, return_index=True)
            ends = pa.array(np.append(first, len(row)), pa.int32())
            n = both[start + row, other]
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (other, n)]
            yield pa.record_batch([pa.array(held + start + low, pa.int32()), *lists], ["term_id", "others", "n"])

    return count


def _strongest(known, k: int):
    """Adds up the sums of one term after the other, and keeps its k strongest relations."""

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, df = known.value
        place = np.argsort(np.argsort(np.array(names, object)))
        both, current = np.zeros(len(df), np.int64), None
        schema = pa.schema([("term", pa.string()), ("rank", pa.int32()), ("related_term", pa.string()), ("n_both", pa.int64()), ("overlap", pa.float64())])

        def relations() -> list[dict]:
            if current is None:
                return []
            others = np.flatnonzero(both)
            others = others[others != current]
            either = df[current] + df[others] - both[others]
            best = _largest_fractions(both[others], either, place[others], k)
            return [
                {"term": names[current], "rank": rank, "related_term": names[others[i]], "n_both": int(both[others[i]]), "overlap": both[others[i]] / either[i]}
                for rank, i in enumerate(best, 1)
            ]

        for batch in batches:
            found = []
            for term, others, n in zip(batch["term_id"].to_pylist(), batch["others"], batch["n"]):
                if term != current:
                    found += relations()
                    both[:], current = 0, term
                both[others.values.to_numpy()] += n.values.to_numpy()
            yield pa.RecordBatch.from_pylist(found, schema)
        yield pa.RecordBatch.from_pylist(relations(), schema)

    return strongest


def _largest_fractions(part: np.ndarray, whole: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k largest part / whole, equal ones by place. Three digits of 31 bits tell any two fractions apart."""
    kept = np.arange(len(part))
    if len(part) > k:
        ratio = part / whole
        kept = np.flatnonzero(ratio >= np.partition(ratio, -k)[-k] * (1 - 1e-9))
    digits, rest = [], part[kept]
    for _ in range(3):
        digit, rest = np.divmod(rest << 31, whole[kept])
        digits.append(-digit)
    return kept[np.lexsort((place[kept], *reversed(digits)))[:k]]
