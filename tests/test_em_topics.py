"""Expectation-maximisation in passes over the vectors, compared with MLlib's own solver."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from litmine.operators import em_topics
from litmine.operators import topics as tp


@pytest.fixture(scope="module")
def features(spark):
    draw = np.random.default_rng(3)
    counts = draw.poisson(0.6, (60, 25)) * draw.integers(1, 4, (60, 25))
    counts[7] = 0  # a document without terms
    rows = [(f"d{i:02d}", Vectors.sparse(25, [(int(t), float(row[t])) for t in np.flatnonzero(row)]), int((row > 0).sum())) for i, row in enumerate(counts)]
    return spark.createDataFrame(rows, ["doc_id", "features", "n_terms"]).repartition(3, "doc_id").sortWithinPartitions("doc_id").persist()


def test_same_model_as_the_graph_solver(features, monkeypatch):
    monkeypatch.setattr(em_topics, "_ENTRIES", 40)
    settings = tp.LdaSettings(k=4, max_iterations=12)
    ours = tp.train(features, settings, 60)
    monkeypatch.setattr(tp, "DRIVER_TERMS", 10)
    graph = tp.train(features, settings, 60)
    assert isinstance(ours, em_topics.EmModel) and not isinstance(graph, em_topics.EmModel)
    np.testing.assert_allclose(ours.topicsMatrix().toArray(), graph.topicsMatrix().toArray(), rtol=1e-8, atol=1e-10)
    assert tp.avg_log_likelihood(ours, 60) == pytest.approx(tp.avg_log_likelihood(graph, 60), rel=1e-10)
    mixtures = [np.array([r.weight for r in tp.document_topics(m, features, 4).orderBy("doc_id", "topic").collect()]) for m in (ours, graph)]
    np.testing.assert_allclose(*mixtures, atol=0.01)
