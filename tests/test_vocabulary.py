"""Term statistics, bounds and vocabulary on a six-document corpus; distributed numbering."""

import pytest
from pyspark.sql import functions as F

from litmine.functions.stopwords import builtin_words
from litmine.operators import vocabulary as voc
from litmine.operators.numbering import number_rows
from litmine.plans.corpus import explode_tokens, kept_tokens, prepare

# Made-up documents.
DOCS = [
    (0, "Tumor tumor cell study."),
    (1, "Tumor cell growth study"),
    (2, "The tumor growth, also study"),
    (3, "Gene gene protein study"),
    (4, "Gene protein (2019) study rare"),
    (5, "It is so."),
]
EXTRA = ["et", "al", "also", "many", "one"] + [str(d) for d in range(10)]


def corpus(spark, **kw):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    tokens = explode_tokens(kept_tokens(docs, "doc_id", "text", builtin_words() + EXTRA))
    return prepare(docs.select("doc_id"), tokens, **kw)


def test_six_document_vocabulary(spark):
    c = corpus(spark, vocab_size=10000, min_df=2, max_df=0.8)
    vocab = [tuple(r) for r in c.vocab.orderBy("term_id").collect()]
    assert vocab == [(0, "tumor", 4, 3), (1, "gene", 3, 2), (2, "cell", 2, 2), (3, "growth", 2, 2), (4, "protein", 2, 2)]
    assert [v[1] for v in vocab] == ["tumor", "gene", "cell", "growth", "protein"]
    counts = {(r.doc_id, r.term_id): r.n for r in c.vectors.collect()}
    assert counts == {(0, 0): 2, (0, 2): 1, (1, 0): 1, (1, 2): 1, (1, 3): 1, (2, 0): 1, (2, 3): 1, (3, 1): 2, (3, 4): 1, (4, 1): 1, (4, 4): 1}
    s = c.summary().collect()[0]
    assert (s.n_docs, s.vocab_size, s.n_nonzero, s.n_tokens) == (6, 5, 11, 13)


def test_cap_keeps_the_most_frequent(spark):
    c = corpus(spark, vocab_size=3, min_df=2, max_df=0.8)
    assert [r.term for r in c.vocab.orderBy("term_id").collect()] == ["tumor", "gene", "cell"]


def test_bounds():
    b = voc.Bounds.resolve(6, 2, 0.8)
    assert b.low == 2.0 and b.high == pytest.approx(4.8)
    assert voc.Bounds.resolve(10, 1.0, 1.0).high == 1.0
    with pytest.raises(ValueError):
        voc.Bounds.resolve(6, 5, 0.8)


def test_empty_vocabulary_fails(spark):
    with pytest.raises(voc.EmptyVocabularyError):
        corpus(spark, vocab_size=10, min_df=6, max_df=6)


def test_number_rows_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    numbered = {r.k: r.i for r in number_rows(df, [F.asc("k")], "i").collect()}
    assert sorted(numbered.items()) == [(k, i) for i, k in enumerate(sorted(numbered))]
