"""Related terms and terms of several words, on small rows made up for these tests."""

import collections

import numpy as np
import pytest

from litmine.functions.stopwords import builtin_words
from litmine.operators import cooccurrence, phrases


def phrase_counts(spark, tmp_path, lines):
    rows = spark.createDataFrame(lines, "doc_id string, line_no long, piece string")
    path = str(tmp_path / "lines")
    rows.select("doc_id", "line_no", phrases.phrase_words("piece", builtin_words()).alias("words")).write.parquet(path)
    return collections.Counter((row.doc_id, row.term) for row in phrases.phrases(spark.read.parquet(path)).collect())


def test_phrases_end_at_removed_text_and_stop_words(spark, tmp_path):
    found = phrase_counts(spark, tmp_path, [("a", 1, "Renal Cell carcinoma, stage of disease 42 grade ab severe pain")])
    assert found == {("a", term): 1 for term in ("renal cell", "cell carcinoma", "renal cell carcinoma", "severe pain")}


@pytest.mark.parametrize("step", [1, 3000, 10_000])
def test_phrases_run_on_over_line_ends(spark, tmp_path, step):
    """Lines one word long, empty lines and gaps in the numbers don't part neighbouring words."""
    words = "alpha beta gamma delta epsilon zeta eta".split()
    lines = [("a", i * step, word) for i, word in enumerate(words)]
    lines += [("b", 0, "alpha beta"), ("b", step, ""), ("b", 2 * step, "gamma delta. epsilon"), ("b", 3 * step, "."), ("b", 4 * step, "zeta")]
    want = {("a", " ".join(words[i : i + n])): 1 for n in range(2, 6) for i in range(len(words) - n + 1)}
    want |= {("b", " ".join(words[i : i + n])): 1 for n in range(2, 5) for i in range(4 - n + 1)}
    assert phrase_counts(spark, tmp_path, lines) == want


def test_fragments_score_less_than_complete_names(spark):
    rows = [("renal cell carcinoma", 10, 5), ("renal cell", 10, 5), ("cell carcinoma", 14, 6), ("x x x", 4, 4), ("x x", 8, 4)]
    scores = {row.term: row.c_value for row in phrases.nested_scores(spark.createDataFrame(rows, "term string, tf long, df long")).collect()}
    assert scores == pytest.approx({"renal cell carcinoma": 10 * np.log2(3), "renal cell": 0, "cell carcinoma": 4, "x x x": 4 * np.log2(3), "x x": 4})


@pytest.mark.parametrize("cells", [cooccurrence.BLOCK_CELLS, 5])
@pytest.mark.parametrize("counts", [cooccurrence.COUNTS_A_CELL, 0.5])
def test_related_terms_match_plain_counting(spark, monkeypatch, cells, counts):
    """In blocks of many terms or of one, and with the documents in one task or in several."""
    monkeypatch.setattr(cooccurrence, "BLOCK_CELLS", cells)
    monkeypatch.setattr(cooccurrence, "COUNTS_A_CELL", counts)
    rng = np.random.default_rng(5)
    names = ["zinc", "Ärzte", "acid", "bone", "cell", "drug", "lone", "gene"]
    held = [sorted(rng.choice([i for i in range(8) if i != 6], rng.integers(1, 6), replace=False).tolist()) for _ in range(60)] + [[6], []]
    df = [sum(i in terms for terms in held) for i in range(8)]
    vocab = spark.createDataFrame([(i, names[i], df[i]) for i in range(8)], "term_id int, term string, df long")
    documents = spark.createDataFrame([(terms,) for terms in held], "terms array<int>").repartition(5)
    want = []
    for i, name in enumerate(names):
        both = {j: sum(i in terms and j in terms for terms in held) for j in range(8) if j != i}
        near = sorted((-n / (df[i] + df[j] - n), names[j], n) for j, n in both.items() if n)
        want += [(name, rank, other, n, -share) for rank, (share, other, n) in enumerate(near[:3], 1)]
    assert sorted(map(tuple, cooccurrence.related_terms(documents, vocab, 3).collect())) == sorted(want)


def test_nearly_equal_fractions_are_told_apart():
    part, whole = np.array([2**31 - 2, 2**31 - 1]), np.array([2**31 - 1, 2**31])
    assert len(set(part / whole)) == 1  # the second is larger, by less than a double can hold
    assert cooccurrence._largest_fractions(part, whole, np.array([0, 1]), 2).tolist() == [1, 0]
    assert cooccurrence._largest_fractions(np.array([1, 2, 1]), np.array([2, 4, 3]), np.array([1, 0, 2]), 3).tolist() == [1, 0, 2]
