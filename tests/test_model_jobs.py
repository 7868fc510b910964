"""Laws of the jobs whose values are not fixed: approximations against exact counts, topic mixtures, options."""

import math
from dataclasses import replace

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from litmine.operators import topics
from litmine.plans import article_jobs, topic_jobs


def test_approximate_statistics_against_exact(spark, small_dir):
    stats = article_jobs.term_stats(spark, small_dir).collect()
    exact = len(stats)
    approx = article_jobs.approx_distinct_terms(spark, small_dir).collect()[0]
    assert abs(approx.approx_terms - exact) <= 0.05 * exact
    assert approx.n_docs == article_jobs.load_corpus(spark, small_dir).count()

    total = sum(r.tf for r in stats)
    heavy = {r.term: r.approx_tf for r in article_jobs.approx_heavy_terms(spark, small_dir).collect()}
    tf = {r.term: r.tf for r in stats}
    for term, n in tf.items():
        if n >= 0.001 * total:
            assert term in heavy
        if n < 0.0009 * total:
            assert term not in heavy
    assert all(tf[t] <= v <= tf[t] + 0.0001 * total for t, v in heavy.items())

    lengths = sorted(r.n_kept for r in article_jobs.doc_token_counts(spark, small_dir).collect())
    for r in article_jobs.approx_doc_length_quantiles(spark, small_dir).collect():
        assert r.value in lengths and r.max_length == lengths[-1]
        assert sum(1 for v in lengths if v <= r.value) / len(lengths) >= r.q - 0.01
        assert sum(1 for v in lengths if v < r.value) / len(lengths) <= r.q + 0.01


def _sums_to_one(df, key, col, tol):
    worst = df.groupBy(key).agg(F.sum(col).alias("s")).select(F.max(F.abs(F.col("s") - 1))).collect()[0][0]
    return worst is not None and worst < tol


def test_topic_mixture_laws(spark, small_dir):
    dt = topic_jobs.document_topics(spark, small_dir).cache()
    assert _sums_to_one(dt, "doc_id", "weight", 1e-9)
    assert dt.groupBy("doc_id").count().where("count != 20").count() == 0
    profile = topic_jobs.journal_topic_profile(spark, small_dir)
    assert _sums_to_one(profile, "journal", "mean_weight", 1e-9)
    trends = topic_jobs.topic_trends_by_year(spark, small_dir)
    assert _sums_to_one(trends, "year", "mean_weight", 1e-9)


def test_new_documents(spark, small_dir):
    inferred = topic_jobs.infer_topics_new_documents(spark, small_dir).cache()
    assert inferred.where(F.col("weight") < 0).count() == 0
    assert _sums_to_one(inferred, "doc_id", "weight", 1e-6)
    held = topic_jobs.held_out_log_perplexity(spark, small_dir).collect()[0]
    assert held.n_docs == inferred.select("doc_id").distinct().count()
    if held.n_tokens:
        assert math.isfinite(held.log_perplexity) and held.log_perplexity > 0


def test_report_row(spark, small_dir):
    r = topic_jobs.topic_report(spark, small_dir).collect()[0]
    assert r.algorithm == "em" and r.k == 20 and r.n_nonzero <= r.n_tokens
    assert r.avg_log_likelihood < 0 and r.preprocess_seconds > 0 and r.train_seconds > 0


def test_checkpoints_leave_the_topics_unchanged(spark, small_dir, tmp_path):
    settings = replace(topic_jobs.EM_DEFAULTS, k=3, max_iterations=4, checkpoint_interval=2)
    plain, written = (topic_jobs.fit_articles(spark, small_dir, settings, folder).weights() for folder in (None, str(tmp_path)))
    far = plain.join(written.withColumnRenamed("weight", "other"), ["topic", "term_id"], "full").where("weight IS NULL OR other IS NULL OR abs(weight - other) > 1e-9")
    assert far.count() == 0 and plain.count() > 0
    assert any(tmp_path.iterdir())


def test_vectors_hold_every_count(spark):
    counts = spark.createDataFrame([(1, 4, 2), (1, 0, 3), (2, 1, 1)], "doc_id long, term_id int, n long")
    packed = topics.pack_vectors(spark.createDataFrame([(1,), (2,), (3,)], "doc_id long"), counts, 5, 3)
    assert {r.doc_id: (r.features, r.n_terms) for r in packed.collect()} == {1: (SparseVector(5, {0: 3, 4: 2}), 2), 2: (SparseVector(5, {1: 1}), 1), 3: (SparseVector(5, {}), 0)}
    assert packed.rdd.getNumPartitions() == topics.MIN_PARTITIONS


def test_short_documents_share_partitions(spark):
    counts = spark.createDataFrame([(1, 0, 2)], "doc_id long, term_id int, n long")
    ids = spark.createDataFrame([(1,)], "doc_id long")
    assert topics.pack_vectors(ids, counts, 5, 1_000_000, 5_000_000).rdd.getNumPartitions() == topics.MIN_PARTITIONS
