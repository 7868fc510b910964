"""Teaching a trained topic model new documents by online variational Bayes (Hoffman, Blei and Bach, 2010).

A batch moves the model a little towards what its documents say, so topics keep their numbers and nothing is trained again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litmine.operators import term_sums
from litmine.operators.topics import LdaSettings
from litmine.sinks import VersionedTable

_MAX_PASSES, _SETTLED = 100, 1e-4  # over one document, until its topics change by less on average


class TopicState(NamedTuple):
    """A model between two batches."""

    values: np.ndarray  # variational parameter for each term and topic
    turn: int  # batches learnt so far, those of the training included
    n_docs: int  # documents learnt so far


def learn(state: TopicState, batch: DataFrame, settings: LdaSettings) -> TopicState:
    """The model after one more batch, a stored table of (terms, counts) with a row for every document; same without any."""
    size = batch.count()
    if not size:
        return state
    turn, n_docs, k = state.turn + 1, state.n_docs + size, state.values.shape[1]
    expected = term_sums.total(batch.select("terms", "counts").mapInArrow(_expected(state.values), term_sums.SCHEMA), state.values.shape)
    rate = (settings.learning_offset + turn) ** -settings.learning_decay
    return TopicState((1 - rate) * state.values + rate * (1 / k + n_docs / size * expected), turn, n_docs)


def save(state: TopicState, table: VersionedTable) -> None:
    """Write the model as the version numbered by its turn."""
    term, topic = np.indices(state.values.shape).reshape(2, -1)
    columns = {"topic": topic.astype(np.int32), "term_id": term.astype(np.int32), "value": state.values.ravel()}
    rows = pa.table(columns | {"turn": np.full(len(term), state.turn), "n_docs": np.full(len(term), state.n_docs)})
    table.write(table.spark.createDataFrame(rows), state.turn)


def load(table: VersionedTable) -> TopicState:
    """The latest model saved."""
    rows = table.read().orderBy("term_id", "topic").toPandas()
    return TopicState(rows["value"].to_numpy().reshape(-1, rows["topic"].max() + 1), int(rows["turn"][0]), int(rows["n_docs"][0]))


def _expected(values: np.ndarray) -> Callable:
    """How often each term stands for each topic in a task's documents."""

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _digamma(values) - _digamma(values.sum(axis=0))
        weights = np.exp(weights - weights.max(axis=1, keepdims=True))  # only the ratios between a term's topics matter
        sums = np.zeros(values.shape)
        for batch in batches:
            for terms, counts in term_sums.unpacked(batch):
                if len(terms):
                    sums[terms] += _shares(weights[terms], counts)
        yield term_sums.partial(sums)

    return expected


def _shares(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A document's counts dealt to the topics."""
    k = weights.shape[1]
    topics = np.full(k, 1 / k + counts.sum() / k)
    for _ in range(_MAX_PASSES):
        likely = weights * np.exp(_digamma(topics) - _digamma(topics).max())
        dealt = likely * (counts / likely.sum(axis=1))[:, None]
        before, topics = topics, 1 / k + dealt.sum(axis=0)
        if np.abs(topics - before).mean() < _SETTLED:
            break
    return dealt


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of log gamma for positive x: six steps of its recurrence, then its asymptotic series."""
    steps = sum(1 / (x + i) for i in range(6))
    y = 1 / (x + 6) ** 2
    return np.log(x + 6) - 0.5 / (x + 6) - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y / 240))) - steps
