"""Article reassembly and body sections from numbered lines, including awkward files."""

from pyspark.sql import functions as F

from litmine.functions.text import clean_text
from litmine.plans.article_jobs import approx_doc_length_quantiles
from litmine.sources import articles

# Made-up article files, as (file, [lines]).
FILES = {
    "full.txt": ["==== Front", "Title", "==== Body", "Tumor cells", "grow", "==== Refs", "Smith"],
    "no_refs.txt": ["==== Front\r", "Title\r", "==== Body\r", "Gene maps\r"],
    "inner.txt": ["==== Front", "==== Body", "kept ==== lost", "==== Refs"],
    "blank.txt": ["==== Front", "===="],
    "front_only.txt": ["==== Front", "Title"],
    "double.txt": ["========", "x ==== Body y"],
    "bom.txt": ["﻿==== Front", "", "  ", "====Body", "text", "\t"],
    "one_line.txt": ["==== Front t ==== Body b ==== Refs r"],
}
EXPECTED_SECTIONS = {
    "full.txt": " Body Tumor cells grow ",
    "no_refs.txt": " Body\r Gene maps\r",
    "inner.txt": " Body kept ",
    "blank.txt": "",
    "front_only.txt": None,
    "double.txt": " x ",
    "bom.txt": "Body text \t",
    "one_line.txt": " Body b ",
}


def lines_df(spark, files=FILES, gaps=7, repeat=True):
    rows = []
    for f, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((f, 1 + i * gaps, line))
            if repeat and i % 2 == 0:
                rows.append((f, 1 + i * gaps, line))  # delivered twice
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_assemble_and_extract(spark):
    lines = lines_df(spark)
    docs = {r.file: r.text for r in articles.assemble_documents(lines).collect()}
    assert docs["full.txt"] == "==== Front Title ==== Body Tumor cells grow ==== Refs Smith"
    sections = {r.file: r.section for r in articles.extract_section(articles.assemble_documents(lines)).collect()}
    assert sections == EXPECTED_SECTIONS


def test_line_pieces_give_the_same_sections(spark):
    lines = lines_df(spark).repartition(5)
    got = {r.doc_id: r.section for r in articles.section_text(articles.section_pieces(lines)).collect()}
    assert got == {f: s for f, s in EXPECTED_SECTIONS.items() if s is not None}


def test_corpus_text_is_cleaned_section(spark):
    lines = lines_df(spark)
    got = {r.doc_id: r.text for r in articles.corpus_text(lines).collect()}
    want = spark.createDataFrame([(f, s) for f, s in EXPECTED_SECTIONS.items() if s is not None], "doc_id string, s string")
    want = {r.doc_id: r.c for r in want.select("doc_id", clean_text("s").alias("c")).collect()}
    assert got == want
    assert "front_only.txt" not in got and got["blank.txt"] == ""


def test_lines_are_cleaned_before_they_are_gathered(spark):
    """Also where a match ends a line, and takes the white space of the next ones with it."""
    pieces = ["", " ends.", "", "\t ", "  .next", "of 12345", " 1234", "it", "  last "]
    rows = [("a.txt", n, piece) for n, piece in enumerate(pieces)] * 2 + [("b.txt", 5, ""), ("b.txt", 7, " ")]
    lines = spark.createDataFrame(rows, "file string, line_no long, piece string")
    want = articles.section_text(lines).select("doc_id", clean_text("section")).collect()
    found = articles.cleaned_text(lines)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want))
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString().split("Window")[0]


def test_order_comes_from_line_numbers(spark):
    shuffled = lines_df(spark, repeat=False).orderBy(F.rand(7)).repartition(3)
    docs = {r.file: r.text for r in articles.assemble_documents(shuffled).collect()}
    assert docs["full.txt"].startswith("==== Front Title")


def test_audit_statuses(spark):
    audit = {r.file: (r.n_lines, r.n_repeated, r.n_markers, r.status) for r in articles.section_audit(lines_df(spark)).collect()}
    assert audit["full.txt"] == (7, 4, 3, "ok")
    assert audit["front_only.txt"][3] == "no_body"
    assert audit["blank.txt"][3] == "empty_body"
    assert audit["double.txt"][2:] == (3, "ok")
    assert audit["one_line.txt"][2:] == (3, "ok")
    extra = {"x.txt": ["==== a", "==== b", "==== c", "==== d"]}
    assert articles.section_audit(lines_df(spark, extra)).collect()[0].status == "extra_markers"


def test_text_of_articles_moves_once(spark, small_dir):
    """Lines with a marker are few; all others go through one exchange, by file."""
    lines = spark.read.parquet(f"{small_dir}/article_lines.parquet")
    for job in (articles.assemble_documents, articles.corpus_text):
        assert job(lines)._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1


def test_length_quantiles_of_three_articles(spark, tmp_path):
    rows = [(f"f{i}", n, line) for i in range(3) for n, line in enumerate(["==== Front", "==== Body", "tumor cell " * i, "==== Refs"])]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/article_lines.parquet")
    found = approx_doc_length_quantiles(spark, str(tmp_path)).collect()
    assert [(r.q, r.value, r.max_length) for r in sorted(found)] == [(0.5, 3, 5), (0.9, 5, 5), (0.99, 5, 5)]
