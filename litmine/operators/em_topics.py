"""Expectation-maximisation for Latent Dirichlet Allocation, a pass over stored count vectors for each iteration.

It computes what MLlib's solver does, from the same start, so both give the same expected counts.  That solver sends a
message of k numbers along every (document, term) entry; here a task adds its own documents up and sends on one table
of terms and topics.  The table has to fit on Spark's driver, which suits a capped vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.operators import term_sums
from litmine.session import run_dir
from litmine.sinks import write_table

SCHEMA = f"terms array<int>, counts array<double>, {term_sums.SCHEMA}"  # documents without row, then the task's terms
_TERMS, _COUNTS = pa.list_(pa.int32()), pa.list_(pa.float64())
_ENTRIES = 500_000  # handled at once
_PASSES_A_PLAN = 10  # then the documents are stored, since Spark can't send out tasks that follow from very many passes
_GAMMA_SHAPE = 100.0  # MLlib's own, for inferring the topics of a document
_STEPS, _MULTIPLIER, _ADDEND, _MASK = 1 << 16, 0x5DEECE66D, 0xB, (1 << 48) - 1  # java.util.Random's recurrence


class EmModel(LocalLDAModel):
    """The fitted topics, with the training documents and their expected counts."""

    documents: DataFrame  # (terms, counts, sums)
    counts: np.ndarray  # expected count for each term and topic
    doc_prior: float
    term_prior: float

    def log_likelihood(self) -> float:
        """That of the training documents, without the priors."""
        told = _term_chances(self.counts, self.term_prior)
        return self.documents.mapInArrow(_scores(told, self.doc_prior), "score double").agg(F.sum("score")).first()[0]


def fit(features: DataFrame, k: int, iterations: int, doc_prior: float | None, term_prior: float | None, seed: int, checkpoint_every: int | None = None) -> EmModel:
    """Train on `features`; priors not given are 50/k + 1 and 1.1.  Checkpoints go to the context's checkpoint folder."""
    doc_prior, term_prior = doc_prior or 50 / k + 1, term_prior or 1.1
    shape = (features.select("features").first().features.size, k)
    path = run_dir(features.sparkSession, "em_start")
    write_table(features.select("features").mapInArrow(_start(shape, seed), SCHEMA), path)
    passed = features.sparkSession.read.schema(SCHEMA).parquet(path)  # each pass then has a short plan
    counts = _term_counts(passed, shape)
    for number in range(1, iterations + 1):
        step = _step(_term_chances(counts, term_prior), doc_prior)
        before, kept = passed, _documents(passed).mapInArrow(step, SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
        passed = kept
        if checkpoint_every and number % checkpoint_every == 0:
            passed = kept.checkpoint()
        elif number % _PASSES_A_PLAN == 0 and number < iterations:
            write_table(kept, f"{path}-{number}")
            passed = features.sparkSession.read.schema(SCHEMA).parquet(f"{path}-{number}")
        counts = _term_counts(passed, shape)
        before.unpersist()
        if passed is not kept:
            kept.unpersist()
    return _model(features, _documents(passed), counts, doc_prior, term_prior, seed)


def _model(features: DataFrame, documents: DataFrame, counts: np.ndarray, doc_prior: float, term_prior: float, seed: int) -> EmModel:
    spark, (size, k) = features.sparkSession, counts.shape
    java = spark._jvm.org.apache.spark
    matrix = java.mllib.linalg.Matrices.fromML(_py2java(spark.sparkContext, DenseMatrix(size, k, counts.ravel(order="F"))))
    prior = java.mllib.linalg.Vectors.fromML(_py2java(spark.sparkContext, Vectors.dense([doc_prior] * k)))
    local = java.mllib.clustering.LocalLDAModel(matrix, prior, term_prior, _GAMMA_SHAPE)
    model = EmModel(java.ml.clustering.LocalLDAModel("em_topics", size, local, spark._jsparkSession))
    model._set(k=k, featuresCol="features")
    model.setSeed(seed)
    model.documents, model.counts, model.doc_prior, model.term_prior = documents, counts, doc_prior, term_prior
    return model


def _documents(passed: DataFrame) -> DataFrame:
    return passed.where("row is null").select("terms", "counts", "sums")


def _term_counts(passed: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    return term_sums.total(passed.where("row is not null").select("row", "sums"), shape)


def _term_chances(counts: np.ndarray, term_prior: float) -> np.ndarray:
    """Each term's smoothed share of each topic, a row for each topic."""
    smoothed = counts + (term_prior - 1)
    return np.ascontiguousarray((smoothed / (counts.sum(axis=0) + len(counts) * (term_prior - 1))).T)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of a batch of (terms, counts, ...), with the terms, counts and document numbers of their entries."""
    entries = max(1, len(batch["terms"].flatten()))
    rows = max(1, batch.num_rows * _ENTRIES // entries)
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        lengths = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
        documents = np.repeat(np.arange(part.num_rows), lengths)
        yield part, part["terms"].flatten().to_numpy().astype(np.intp), part["counts"].flatten().to_numpy(), documents


def _rows(part: pa.RecordBatch, sums: np.ndarray) -> pa.RecordBatch:
    """The documents of a part with new sums, a row for each topic."""
    k, size = sums.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, k * size + 1, k), pa.int32()), pa.array(sums.T.ravel()))
    return pa.record_batch([part["terms"].cast(_TERMS), part["counts"].cast(_COUNTS), pa.nulls(size, pa.int32()), lists], ["terms", "counts", "row", "sums"])


def _term_rows(sums: np.ndarray) -> pa.RecordBatch:
    partial = term_sums.partial(sums.T)
    size = partial.num_rows
    return pa.record_batch([pa.nulls(size, _TERMS), pa.nulls(size, _COUNTS), *partial.columns], ["terms", "counts", "row", "sums"])


def _start(shape: tuple[int, int], seed: int) -> Callable:
    """Deal every entry to the topics at random."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, k = shape
        totals, draws = np.zeros((k, size)), _Draws(seed + TaskContext.get().partitionId())
        for batch in batches:
            vectors = batch["features"]
            for part, terms, counts, documents in _parts(pa.record_batch([vectors.field("indices"), vectors.field("values")], ["terms", "counts"])):
                dealt = draws.take(len(terms) * k).reshape(-1, k)
                dealt *= (counts / dealt.sum(axis=1))[:, None]
                totals += [np.bincount(terms, dealt[:, topic], size) for topic in range(k)]
                yield _rows(part, np.array([np.bincount(documents, dealt[:, topic], part.num_rows) for topic in range(k)]))
        yield _term_rows(totals)

    return start


def _step(chances: np.ndarray, doc_prior: float) -> Callable:
    """Deal every entry to the topics by the counts of its document and its term."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(chances.shape)
        for batch in batches:
            for part, terms, counts, documents in _parts(batch):
                mixtures = _mixtures(part, len(chances), doc_prior)
                ratio = counts / _products(mixtures, chances, documents, terms)
                sums = np.empty(mixtures.shape)
                for topic, (mixture, chance) in enumerate(zip(mixtures, chances)):
                    sums[topic] = mixture * np.bincount(documents, ratio * chance[terms], part.num_rows)
                    totals[topic] += chance * np.bincount(terms, ratio * mixture[documents], len(chance))
                yield _rows(part, sums)
        yield _term_rows(totals)

    return step


def _scores(chances: np.ndarray, doc_prior: float) -> Callable:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = 0.0
        for batch in batches:
            for part, terms, counts, documents in _parts(batch):
                mixtures = _mixtures(part, len(chances), doc_prior)
                score += float(counts @ np.log(_products(mixtures / mixtures.sum(axis=0), chances, documents, terms)))
        yield pa.record_batch([pa.array([score])], ["score"])

    return scores


def _mixtures(part: pa.RecordBatch, k: int, doc_prior: float) -> np.ndarray:
    """The documents' smoothed counts, a row for each topic."""
    return np.ascontiguousarray(part["sums"].flatten().to_numpy().reshape(-1, k).T) + (doc_prior - 1)


def _products(mixtures: np.ndarray, chances: np.ndarray, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """For every entry, the sum over the topics of its document's mixture times its term's chance."""
    total = np.zeros(len(terms))
    for mixture, chance in zip(mixtures, chances):
        total += mixture[documents] * chance[terms]
    return total


class _Draws:
    """The numbers between 0 and 1 that java.util.Random draws, many at once."""

    def __init__(self, seed: int):
        powers = np.cumprod(np.full(_STEPS, _MULTIPLIER, np.uint64))  # modulo 2**64, a multiple of the generator's 2**48
        self.powers, self.addends = powers, np.uint64(_ADDEND) * (np.cumsum(powers) - powers + np.uint64(1))
        self.state, self.left = np.uint64((seed ^ _MULTIPLIER) & _MASK), np.empty(0)

    def take(self, n: int) -> np.ndarray:
        drawn, have = [self.left], len(self.left)
        while have < n:
            states = (self.powers * self.state + self.addends) & np.uint64(_MASK)
            self.state = states[-1]
            high, low = states[::2] >> np.uint64(22), states[1::2] >> np.uint64(21)
            drawn.append(((high << np.uint64(27)) + low) * 2.0**-53)
            have += _STEPS // 2
        values = np.concatenate(drawn)
        self.left = values[n:].copy()
        return values[:n]
