"""Naive Bayes that also learns from documents without labels (Nigam et al., 2000).

A first model learns from the labelled documents. Then every other document counts for each class by the probability that the
model gives it, and the model learns again from all. Each turn is one pass over stored vectors; a task sends on only its sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators import term_sums

_DOCUMENTS = -1  # the row after the terms counts documents


def spread_labels(labeled: DataFrame, labels: list[str], unlabeled: DataFrame, vocab_size: int, turns: int = 10) -> DataFrame:
    """(doc_id, first_label, label): the class of each unlabelled document by the first model and by the last.

    labeled is (label, terms, counts), unlabeled a stored table of (doc_id, terms, counts), both with a row for every document,
    also without terms. labels are the classes in order; ties go to the first. One is added to every count. The sums held on
    the driver have a cell for each term of the capped vocabulary and class.
    """
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    shape = (vocab_size + 1, len(labels))
    given = term_sums.total(labeled.select("terms", "counts", number.cast("int").alias("label")).mapInArrow(_known(shape), term_sums.SCHEMA), shape)
    first = model = _fit(given)
    for _ in range(turns):
        model = _fit(given + term_sums.total(unlabeled.select("terms", "counts").mapInArrow(_expected(model), term_sums.SCHEMA), shape))
    return unlabeled.mapInArrow(_labels(first, model, labels), "doc_id string, first_label string, label string")


def _fit(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the classes, and of each term in each class."""
    words, documents = sums[:_DOCUMENTS], sums[_DOCUMENTS]
    return np.log(documents + 1) - np.log(documents.sum() + len(documents)), np.log(words + 1) - np.log(words.sum(axis=0) + len(words))


def _scores(model: tuple[np.ndarray, np.ndarray], terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return model[0] + (model[1][terms] * counts[:, None]).sum(axis=0)


def _known(shape: tuple[int, int]) -> Callable:
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for (terms, counts), label in zip(term_sums.unpacked(batch), batch["label"].to_pylist()):
                sums[terms, label] += counts
                sums[_DOCUMENTS, label] += 1
        yield term_sums.partial(sums)

    return known


def _expected(model: tuple[np.ndarray, np.ndarray]) -> Callable:
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(model[1]) + 1, len(model[0])))
        for batch in batches:
            for terms, counts in term_sums.unpacked(batch):
                scores = _scores(model, terms, counts)
                share = np.exp(scores - scores.max())
                share /= share.sum()
                sums[terms] += counts[:, None] * share
                sums[_DOCUMENTS] += share
        yield term_sums.partial(sums)

    return expected


def _labels(first: tuple, last: tuple, labels: list[str]) -> Callable:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[labels[_scores(model, *vector).argmax()] for vector in term_sums.unpacked(batch)] for model in (first, last)]
            yield pa.record_batch([batch["doc_id"], *(pa.array(names, pa.string()) for names in found)], ["doc_id", "first_label", "label"])

    return label
