"""Related articles and the comparison of classifiers, against plain versions on small tables."""

import collections
import math

import pytest
from pyspark.sql import functions as F
from litmine.plans import article_jobs, classifier_jobs, labeled_jobs


def cosines(spark, data_dir):
    """Every newly listed article's similarity to every older one, by plain counting."""
    vocab = {r.term_id: r.df for r in article_jobs.build_vocabulary(spark, data_dir).collect()}
    n_docs = article_jobs.load_corpus(spark, data_dir).count()
    vectors = collections.defaultdict(dict)
    for r in article_jobs.count_vectors(spark, data_dir).collect():
        vectors[r.doc_id][r.term_id] = r.n * math.log(n_docs / vocab[r.term_id])
    length = {d: math.sqrt(sum(w * w for w in v.values())) for d, v in vectors.items()}
    listing = spark.read.parquet(f"{data_dir}/article_manifest.parquet").where("file IS NOT NULL").collect()
    work = {r.file: r.accession for r in listing}
    new = {r.file for r in listing if r.listed_at.year >= 2024} & set(vectors)
    for d in new:
        near = []
        for other in set(vectors) - new:
            score = sum(w * vectors[other].get(t, 0) for t, w in vectors[d].items()) / length[d] / length[other]
            if score > 0 and (work.get(d) is None or work.get(d) != work.get(other)):
                near.append((score, other))
        yield d, sorted(near, key=lambda x: (-x[0], x[1]))


# Invented records: each class has its own words, and every text shares some.
OWN = {"ONCO": ["tumor", "lesion", "biopsy"], "CARD": ["heart", "valve", "artery"], "NEUR": ["brain", "axon", "cortex"]}


def records(n):
    for i in range(n):
        code = "ONCO" if i % 2 else ("CARD", "NEUR")[i % 3 % 2]
        other = "NEUR" if i % 7 == 0 else code
        yield i + 1, code, " ".join([OWN[other][i % 3], OWN[code][i % 2], "patient", "study", f"word{chr(97 + i % 11)}", "rare" + chr(97 + i % 23) * 3])


@pytest.fixture
def labelled(spark, tmp_path):
    rows = [*records(120), (500, "card", ""), (501, "CARD", "and the"), (502, None, "tumor"), (503, "NEUR", None)]
    spark.createDataFrame(rows, "rec_id long, code string, text string").write.parquet(f"{tmp_path}/labeled_texts.parquet")
    spark.createDataFrame([("lab_extra", 1, "patient")], "list_name string, line_no int, line string").write.parquet(f"{tmp_path}/stopword_lists.parquet")
    return str(tmp_path)


def test_one_pass_equals_separately_trained_models(spark, labelled, monkeypatch):
    monkeypatch.setattr(classifier_jobs, "VOCAB_SIZES", [4, 9, 1000])
    monkeypatch.setattr(classifier_jobs, "MAX_DFS", [0.3, 0.9])
    found = classifier_jobs.tune_classifier_options(spark, labelled).collect()
    usable = labeled_jobs.usable_records(spark, labelled).withColumnRenamed("rec_id", "doc_id").cache()
    words = labeled_jobs.stop_words(spark, labelled, "lab_extra")
    assert len(found) == 6 and {r.n_rows for r in found} == {usable.count()}
    for r in (r for r in found if r.vocab_size != 9):
        runs = [labeled_jobs.train_classifier(usable, words, F.col("doc_id") % 5 == fold, r.vocab_size, 2, r.max_df) for fold in range(5)]
        assert r.n_correct == sum(run.predictions.where("label = prediction").count() for run in runs)
        assert r.accuracy == r.n_correct / r.n_rows
    best = max(found, key=lambda r: (r.n_correct, -r.vocab_size, -r.max_df))
    assert [r for r in found if r.chosen] == [best]


def test_topics_as_features_learn_from_training_rows_only(spark, labelled, tmp_path_factory):
    found = {r.rec_id: r for r in classifier_jobs.classify_topics_as_features(spark, labelled).collect()}
    words = {r.rec_id: r.prediction for r in labeled_jobs.classify_documents(spark, labelled).collect()}
    assert {i: r.count_prediction for i, r in found.items()} == words
    assert {r.topic_prediction for r in found.values()} <= set(OWN)
    changed = str(tmp_path_factory.mktemp("changed"))
    texts = spark.read.parquet(f"{labelled}/labeled_texts.parquet")
    texts.withColumn("code", F.when(F.col("rec_id") % 5 == 0, "INFX").otherwise(F.col("code"))).write.parquet(f"{changed}/labeled_texts.parquet")
    spark.read.parquet(f"{labelled}/stopword_lists.parquet").write.parquet(f"{changed}/stopword_lists.parquet")
    again = {r.rec_id: (r.topic_prediction, r.count_prediction) for r in classifier_jobs.classify_topics_as_features(spark, changed).collect()}
    assert all(again[i] == (r.topic_prediction, r.count_prediction) for i, r in found.items())
