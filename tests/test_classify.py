"""Naive Bayes against a direct computation of its formulas; per-class metrics."""

import math
from collections import Counter

from pyspark.sql import functions as F

from litmine.operators import classify as nb
from litmine.plans.labeled_jobs import train_classifier

# Made-up labelled records: (doc_id, label, text); some texts share no vocabulary.
RECORDS = [
    (1, "ONCO", "tumor tumor growth cells"),
    (2, "ONCO", "tumor cells malignant growth"),
    (3, "CARD", "heart artery pressure"),
    (4, "CARD", "heart pressure pressure artery"),
    (6, "NEUR", "neuron brain synapse"),
    (7, "NEUR", "brain neuron neuron cortex"),
    (8, "ONCO", "growth tumor"),
    (9, "CARD", "artery heart"),
    (5, "ONCO", "tumor heart growth"),
    (10, "CARD", "pressure artery brain"),
    (15, "NEUR", "unknownword"),
    (20, "ONCO", "synapse brain tumor"),
]


def brute_force(train, test, vocab):
    labels = sorted({r[1] for r in train})
    n = len(train)
    prior = {c: math.log(sum(1 for r in train if r[1] == c) + 1) - math.log(n + len(labels)) for c in labels}
    counts = {c: Counter(w for r in train if r[1] == c for w in r[2].split() if w in vocab) for c in labels}
    theta = {c: {w: math.log(counts[c][w] + 1) - math.log(sum(counts[c].values()) + len(vocab)) for w in vocab} for c in labels}
    out = {}
    for d, _, text in test:
        words = [w for w in text.split() if w in vocab]
        scores = {c: prior[c] + sum(theta[c][w] for w in words) for c in labels}
        best = max(scores.values())
        out[d] = min(c for c in labels if scores[c] == best)
    return out, prior, theta


def test_predictions_and_parameters_match_the_formulas(spark):
    df = spark.createDataFrame(RECORDS, "doc_id long, label string, text string")
    run = train_classifier(df, [], F.col("doc_id") % 5 == 0)
    vocab = {r.term for r in run.corpus.vocab.collect()}
    train = [r for r in RECORDS if r[0] % 5 != 0]
    test = [r for r in RECORDS if r[0] % 5 == 0]
    want, prior, theta = brute_force(train, test, vocab)
    got = {r.doc_id: r.prediction for r in run.predictions.collect()}
    assert got == want
    params = nb.parameters(spark, run.model, run.corpus.vocab).collect()
    for r in params:
        assert math.isclose(r.log_prior, prior[r.label], rel_tol=1e-12)
        assert math.isclose(r.log_theta, theta[r.label][r.term], rel_tol=1e-12)
    for label in {r.label for r in params}:
        assert math.isclose(sum(math.exp(r.log_theta) for r in params if r.label == label), 1.0, rel_tol=1e-9)


def test_metrics(spark):
    preds = spark.createDataFrame(
        [(1, "A", "A"), (2, "A", "B"), (3, "B", "B"), (4, "C", "B")], "doc_id long, label string, prediction string"
    )
    m = {r.label: r for r in nb.per_class_metrics(preds).collect()}
    assert (m["A"].n_test, m["A"].n_predicted, m["A"].n_correct) == (2, 1, 1)
    assert m["A"].precision == 1.0 and m["A"].recall == 0.5 and math.isclose(m["A"].f1, 2 / 3)
    assert m["C"].precision is None and m["C"].recall == 0.0 and m["C"].f1 is None
    assert m["B"].precision == 1 / 3
    acc = nb.accuracy(preds).collect()[0]
    assert acc.accuracy == 0.5
