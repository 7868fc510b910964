"""Topic models on planted topics, model laws and option checks."""

import os
import random

import pytest
from pyspark.sql import functions as F

from litmine.operators import topics as tp
from litmine.plans.corpus import explode_tokens, kept_tokens, prepare
from litmine.plans.topic_jobs import compare_topic_counts, dominant_topic, fit, top_documents

VOCAB_A = [f"alpha{c}" for c in "abcdefghijklmnopqrst"]
VOCAB_B = [f"beta{c}" for c in "abcdefghijklmnopqrst"]


def planted(spark, n=200, words=50, seed=42):
    """Made-up documents, each drawn from one of two disjoint 20-word vocabularies."""
    rng = random.Random(seed)
    rows = []
    for d in range(n):
        vocab = VOCAB_A if d % 2 == 0 else VOCAB_B
        rows.append((d, " ".join(rng.choice(vocab) for _ in range(words))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    return docs.select("doc_id"), explode_tokens(kept_tokens(docs, "doc_id", "text", []))


def separated(run):
    tops = run.described().collect()
    by_topic = {}
    for r in tops:
        by_topic.setdefault(r.topic, []).append(r.term)
    sets = [{"alpha" if w.startswith("alpha") else "beta" for w in terms} for terms in by_topic.values()]
    return all(len(s) == 1 for s in sets) and len({next(iter(s)) for s in sets}) == 2


def test_em_recovers_planted_topics_and_conserves_mass(spark):
    ids, tokens = planted(spark)
    settings = tp.LdaSettings(k=2, max_iterations=50, doc_concentration=1.1)
    run = fit(ids, tokens, settings, vocab_size=100, min_df=1, max_df=1.0 - 1e-9)
    assert separated(run)
    counts = run.expected_counts().groupBy("term_id").agg(F.sum("expected_count").alias("s")).join(run.corpus.vocab, "term_id")
    worst = counts.select(F.max(F.abs(F.col("s") / F.col("tf") - 1))).collect()[0][0]
    assert worst < 1e-9
    ll = run.avg_log_likelihood()
    assert ll < 0 and ll == ll
    doc_topics = tp.document_topics(run.model, run.features, 2)
    sums = doc_topics.groupBy("doc_id").agg(F.sum("weight").alias("s")).select(F.max(F.abs(F.col("s") - 1))).collect()[0][0]
    assert sums < 1e-9
    dom = dominant_topic(doc_topics)
    assert dom.count() == 200 and dom.where(F.col("weight") < 0.5).count() == 0
    top = top_documents(doc_topics, 10).collect()
    assert len(top) == 20


def test_more_iterations_do_not_lower_the_fit(spark):
    ids, tokens = planted(spark, n=60)
    short = fit(ids, tokens, tp.LdaSettings(k=2, max_iterations=10), vocab_size=100, min_df=1, max_df=1.0 - 1e-9)
    long = fit(ids, tokens, tp.LdaSettings(k=2, max_iterations=50), vocab_size=100, min_df=1, max_df=1.0 - 1e-9)
    assert long.avg_log_likelihood() >= short.avg_log_likelihood() - 1e-9


def test_online_recovers_planted_topics(spark):
    ids, tokens = planted(spark)
    run = fit(ids, tokens, tp.LdaSettings(k=2, max_iterations=50, algorithm="online"), vocab_size=100, min_df=1, max_df=1.0 - 1e-9)
    assert separated(run)
    assert run.avg_log_likelihood() is None
    sums = run.weights().groupBy("topic").agg(F.sum("weight").alias("s")).select(F.max(F.abs(F.col("s") - 1))).collect()[0][0]
    assert sums < 1e-9


def test_checkpoints_written_only_when_asked(spark, tmp_path):
    ids, tokens = planted(spark, n=40)
    folder = str(tmp_path / "ckpt")
    fit(ids, tokens, tp.LdaSettings(k=2, max_iterations=4, checkpoint_interval=2), vocab_size=100, min_df=1, max_df=1.0 - 1e-9, checkpoint_dir=folder)
    assert os.path.isdir(folder) and any(os.scandir(folder))


@pytest.mark.parametrize(
    "settings",
    [
        tp.LdaSettings(k=1),
        tp.LdaSettings(doc_concentration=0.5),
        tp.LdaSettings(topic_concentration=1.0),
        tp.LdaSettings(algorithm="online", doc_concentration=-0.5),
        tp.LdaSettings(algorithm="gibbs"),
        tp.LdaSettings(max_iterations=0),
    ],
)
def test_invalid_settings_fail_before_training(settings):
    with pytest.raises(ValueError):
        settings.validated()


def test_valid_priors():
    assert tp.LdaSettings(algorithm="ONLINE", doc_concentration=0.0).validated().algorithm == "online"
    assert tp.LdaSettings(doc_concentration=1.1, topic_concentration=-1).validated().k == 20


def test_umass_coherence_matches_direct_count(spark):
    import math

    ids, tokens = planted(spark, n=60)
    run = fit(ids, tokens, tp.LdaSettings(k=2, max_iterations=10), vocab_size=100, min_df=1, max_df=1.0 - 1e-9)
    top = run.top_terms(5)
    got = {r.topic: r.coherence for r in tp.umass_coherence(top, run.corpus.vectors, run.corpus.vocab).collect()}
    docs = {}
    for r in run.corpus.vectors.collect():
        docs.setdefault(r.doc_id, set()).add(r.term_id)
    ranked = {}
    for r in top.collect():
        ranked.setdefault(r.topic, []).append((r.rank, r.term_id))
    for topic, items in ranked.items():
        terms = [t for _, t in sorted(items)]
        want = 0.0
        for m in range(1, len(terms)):
            for l in range(m):
                d_l = sum(1 for s in docs.values() if terms[l] in s)
                d_ml = sum(1 for s in docs.values() if terms[l] in s and terms[m] in s)
                want += math.log((d_ml + 1) / d_l)
        assert math.isclose(got[topic], want, rel_tol=1e-12)


def test_weights_of_a_long_vocabulary_equal_those_from_the_model(spark, monkeypatch):
    run = fit(*planted(spark, 40), tp.LdaSettings(k=3, max_iterations=3), 1000, 1, 0.9)
    told = lambda rows: {(r.topic, r.term_id): r[2] for r in rows.collect()}
    gathered = [told(rows()) for rows in (run.weights, run.expected_counts)]
    monkeypatch.setattr(tp, "DRIVER_TERMS", 5)
    for stored, expected in zip((told(run.weights()), told(run.expected_counts())), gathered):
        assert stored == pytest.approx(expected, rel=1e-9) and len(stored) == 3 * 40


def test_held_out_words_tell_how_many_topics_there_are(spark):
    """Made-up documents about two of five subjects each, every subject with words of its own."""
    rng = random.Random(5)
    subjects = [[f"{name}{c}" for c in "abcdefghijklmnop"] for name in ("cell", "heart", "brain", "virus", "bone")]
    texts = [" ".join(rng.choice(rng.choice(two)) for _ in range(80)) for two in (rng.sample(subjects, 2) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus = prepare(docs.select("doc_id"), explode_tokens(kept_tokens(docs, "doc_id", "text", [])), 1000, 2, 0.9)
    rows = compare_topic_counts(corpus, (2, 3, 5, 9), tp.LdaSettings(max_iterations=40, doc_concentration=1.1, topic_concentration=1.1)).collect()
    assert [r.k for r in rows if r.chosen] == [5], rows
