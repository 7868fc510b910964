"""A topic model that learns new documents batch by batch."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from litmine.operators import topic_updates
from litmine.operators.topics import LdaSettings
from litmine.plans import topic_jobs
from litmine.sinks import VersionedTable

SETTINGS = LdaSettings(k=2, algorithm="online")


def batch(spark, rows):
    return spark.createDataFrame(rows, "terms array<int>, counts array<long>")


def test_digamma():
    x = np.array([0.01, 0.5, 1.0, 30.0])
    slope = [(math.lgamma(v * (1 + 1e-5)) - math.lgamma(v * (1 - 1e-5))) / (2e-5 * v) for v in x]
    assert topic_updates._digamma(x) == pytest.approx(slope, rel=1e-6)
    assert topic_updates._digamma(np.array([1.0]))[0] == pytest.approx(-0.5772156649015329, rel=1e-9)


def test_new_word_joins_the_topic_of_its_neighbours(spark, tmp_path):
    """Term 2 is new and stands beside term 0. Stopping after a batch and loading the saved model changes nothing."""
    start = topic_updates.TopicState(np.array([[50.0, 0.5], [0.5, 50.0], [0.5, 0.5]]), 10, 20)
    batches = [batch(spark, [([0, 2], [5, 5]), ([1], [4]), ([], [])]), batch(spark, [([0, 2], [3, 1])])]
    table = VersionedTable(spark, str(tmp_path / "model"))
    state = topic_updates.learn(start, batches[0], SETTINGS)
    rate = (1024 + 11) ** -0.51
    assert (state.turn, state.n_docs) == (11, 23)
    assert state.values.sum(axis=1) == pytest.approx((1 - rate) * start.values.sum(axis=1) + rate * (1 + 23 / 3 * np.array([5, 4, 5])))
    assert state.values[2, 0] > 2 * state.values[2, 1]
    topic_updates.save(state, table)
    again = topic_updates.learn(topic_updates.load(table), batches[1], SETTINGS)
    assert np.array_equal(again.values, topic_updates.learn(state, batches[1], SETTINGS).values)
    assert topic_updates.learn(state, batch(spark, []), SETTINGS) is state


def test_update_topic_model_keeps_the_sums_of_each_term(spark, small_dir, tmp_path):
    found = topic_jobs.update_topic_model(spark, small_dir, str(tmp_path)).groupBy("term_id").agg(F.sum("before").alias("before"), F.sum("after").alias("after"), F.count("*").alias("k"), F.min(F.least("before", "after")).alias("least")).collect()
    new = spark.read.parquet(str(tmp_path / "new_articles")).collect()
    models = spark.read.parquet(str(tmp_path / "model"))
    n_docs, turn = models.where("turn = 10").first().n_docs, 10
    sums = {row.term_id: row.before for row in found}
    for month in sorted({str(row.month) for row in new}):
        docs = [row for row in new if str(row.month) == month]
        turn, n_docs = turn + 1, n_docs + len(docs)
        rate = (1024 + turn) ** -0.51
        told = dict.fromkeys(sums, 0)
        for row in docs:
            for term, n in zip(row.terms, row.counts):
                told[term] += n
        sums = {term: (1 - rate) * value + rate * (1 + n_docs / len(docs) * told[term]) for term, value in sums.items()}
    assert turn > 10 and all(row.k == 20 and row.least > 0 for row in found)
    assert {row.term_id: row.after for row in found} == pytest.approx(sums, rel=1e-6)
