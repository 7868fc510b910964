"""Results do not depend on partitioning or on the order of stored rows."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litmine.functions.stopwords import builtin_words
from litmine.operators import vocabulary as voc
from litmine.operators.numbering import number_rows
from litmine.plans.corpus import article_input, article_tokens, explode_tokens, kept_tokens
from litmine.sources import articles


def _lines(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "article_lines.parquet"))


def _outputs(lines):
    docs = sorted(map(tuple, articles.corpus_text(lines).collect()))
    src = article_input(lines)
    stats = sorted(map(tuple, voc.term_stats(voc.doc_term_counts(article_tokens(src, builtin_words()))).collect()))
    index = sorted(map(tuple, number_rows(src.doc_ids, [F.asc("doc_id")], "doc_index").collect()))
    return docs, stats, index


@settings(max_examples=4, deadline=None)
@given(parts=st.sampled_from([1, 3, 7, 16]), seed=st.integers(0, 1000))
def test_article_results_ignore_partitioning(spark, odd_dir, parts, seed):
    lines = _lines(spark, odd_dir)
    reference = _outputs(lines.coalesce(1))
    shuffled = lines.orderBy(F.rand(seed)).repartition(parts)
    assert _outputs(shuffled) == reference


def test_texts_are_cleaned_once(spark):
    texts = spark.createDataFrame([(1, "Tumor cells grow, divide.")], "doc_id long, text string")
    tokens = explode_tokens(kept_tokens(texts.repartition(2), "doc_id", "text", ["grow"]))
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert [r.term for r in tokens.collect()] == ["tumor", "cells", "divide"]


def test_body_lines_stay_with_their_neighbours(spark):
    lines = [("a.txt", i, "==== Body" if i < 2 else f"cells grow {i % 7}") for i in range(2500)]
    src = article_input(spark.createDataFrame(lines * 2, "file string, line_no long, line string"))
    rows = src.raw_tokens().select("line_no", F.spark_partition_id().alias("part")).collect()
    assert len(rows) == 2499 and len({(r.line_no // 1000, r.part) for r in rows}) == 3
