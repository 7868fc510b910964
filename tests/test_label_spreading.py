"""Classes carried over to unlabelled articles, against a plain version of the same learning."""

import collections
import math

import pytest

from litmine.functions.stopwords import remove_stopwords
from litmine.functions.text import tokenize
from litmine.operators.label_spreading import spread_labels
from litmine.plans import article_jobs, classifier_jobs, labeled_jobs
from litmine.plans.corpus import stop_words


def plain_labels(labeled, unlabeled, vocab, turns=10):
    """{doc_id: (first label, last label)} from [(label, words)] and {doc_id: words}, by dictionaries."""
    labels = sorted({label for label, _ in labeled})
    counted = [({label: 1.0}, collections.Counter(w for w in words if w in vocab)) for label, words in labeled]
    others = {doc_id: collections.Counter(w for w in words if w in vocab) for doc_id, words in unlabeled.items()}

    def fit(rows):
        n_docs, n_words = collections.Counter(), collections.defaultdict(collections.Counter)
        for shares, words in rows:
            for label, share in shares.items():
                n_docs[label] += share
                for word, n in words.items():
                    n_words[label][word] += share * n
        total = {label: sum(n_words[label].values()) for label in labels}
        return lambda words: [
            math.log((n_docs[c] + 1) / (len(rows) + len(labels))) + sum(n * math.log((n_words[c][w] + 1) / (total[c] + len(vocab))) for w, n in words.items())
            for c in labels
        ]

    best = lambda scores: labels[scores.index(max(scores))]
    model = fit(counted)
    first = {doc_id: best(model(words)) for doc_id, words in others.items()}
    for _ in range(turns):
        shared = []
        for words in others.values():
            scores = model(words)
            chance = [math.exp(s - max(scores)) for s in scores]
            shared.append(({c: p / sum(chance) for c, p in zip(labels, chance)}, words))
        model = fit(counted + shared)
    return {doc_id: (first[doc_id], best(model(words))) for doc_id, words in others.items()}


def test_unlabelled_documents_teach_new_words(spark):
    """Word 2 stands only in unlabelled documents, mostly beside word 1; so it comes to speak for the class of word 1."""
    labeled = spark.createDataFrame([("a", [0], [3]), ("a", [0], [3]), ("b", [1], [3])], "label string, terms array<int>, counts array<long>")
    rows = [(f"d{i}", [1, 2], [2, 2]) for i in range(8)] + [("new", [2], [2]), ("empty", [], [])]
    unlabeled = spark.createDataFrame(rows, "doc_id string, terms array<int>, counts array<long>")
    found = {row.doc_id: (row.first_label, row.label) for row in spread_labels(labeled, ["a", "b"], unlabeled, 3).collect()}
    text = lambda terms, counts: [t for t, n in zip(terms, counts) for _ in range(n)]
    plain = plain_labels([(r.label, text(r.terms, r.counts)) for r in labeled.collect()], {d: text(t, n) for d, t, n in rows}, {0, 1, 2})
    assert found == plain
    assert found["new"][1] == "b" and found["empty"] == ("a", "b")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_label_articles_matches_plain_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    words = stop_words(spark, data_dir, labeled_jobs.EXTRA_LIST)
    usable = labeled_jobs.usable_records(spark, data_dir).select("rec_id", "label")
    labeled = [(r.label, r.tokens) for r in labeled_jobs.remove_stopwords_job(spark, data_dir).join(usable, "rec_id").collect()]
    texts = article_jobs.load_corpus(spark, data_dir).select("doc_id", tokenize("text").alias("tokens"))
    unlabeled = {r.doc_id: r.tokens for r in remove_stopwords(texts, words).collect()}
    everything = [tokens for _, tokens in labeled] + list(unlabeled.values())
    tf, df = collections.Counter(w for t in everything for w in t), collections.Counter(w for t in everything for w in set(t))
    vocab = set(sorted((w for w in df if 2 <= df[w] <= 0.9 * len(everything)), key=lambda w: (-tf[w], w))[:2000])
    rows = classifier_jobs.label_articles(spark, data_dir).collect()
    assert len(rows) == len(unlabeled)
    assert {r.doc_id: (r.first_label, r.label) for r in rows} == plain_labels(labeled, unlabeled, vocab)
