"""Cleaning and tokenising: worked cases and agreement with the DuckDB form of the rules."""

import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litmine.functions.stopwords import builtin_words, words_from_lines
from litmine.functions.text import clean_text, glob_regex, tokenize
from litmine.plans.sql_fragments import clean_sql

CASES = [
    ("Cells grow, divide.", ["cells", "grow", "divide"]),
    ("Smith et al. (2019)", ["smith"]),
    ("123456 789", ["56", "789"]),
    ("IL-6 and p53", ["-6", "and", "p53"]),
    ("p<0.05", ["<0", "05"]),
    ("T-cell's DNA", ["-cell'", "dna"]),
    ("don't", ["don'"]),
    ("foo\\bar [12]", ["foo", "bar", "[12]"]),
    ("été à Zürich", ["été", "zürich"]),
    ("ab1234 2019cd", ["ab", "cd"]),
    ("a_b xy_", ["a_b", "xy_"]),
    ("won\u00a0break", ["won\u00a0break"]),
    ("no\u00a0break", ["\u00a0break"]),
    ("", []),
    ("   \t ", []),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.tok for r in df.select(tokenize(clean_text("t")).alias("tok")).collect()]
    assert got == [want for _, want in CASES]


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(clean_text("t").alias("c")).collect()[0].c is None


def test_exact_cleaned_text(spark):
    df = spark.createDataFrame([("123456",), ("IL-6 and p53",), ("ab1234 2019cd",), ("don't",)], "t string")
    got = [r.c for r in df.select(clean_text("t").alias("c")).collect()]
    assert got == [" 56", " -6 and p53", "ab  cd", "don' "]


ALPHABET = list("abcdeXYZ_0123456789 \t\n.,;:!?()\\-'[]%/<é") + ["é", " ", "Σ", "ß", "٣"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join))
def test_cleaning_agrees_with_sql_form(spark, text):
    want_clean = duckdb.execute(f"SELECT {clean_sql('t')} FROM (SELECT ? AS t)", [text]).fetchone()[0]
    # Lower-casing follows the Unicode root-locale mapping (context-sensitive final sigma), as Python's does.
    want_tokens = [t for t in re.split("[ \t\n\x0b\f\r]+", want_clean.lower()) if t]
    row = spark.createDataFrame([(text,)], "t string").select(clean_text("t").alias("c"), tokenize(clean_text("t")).alias("k")).collect()[0]
    assert row.c == want_clean
    assert row.k == want_tokens


def test_margin_stripping_and_split(spark):
    # made-up stop-word file lines
    lines = spark.createDataFrame([("Alpha beta",), ("   |gamma",), ("",), ("|",), ("x y\tZ",)], "line string")
    words = sorted(r.word for r in words_from_lines(lines, group_cols=()).collect())
    assert words == ["alpha", "beta", "gamma", "x y", "z"]


def test_builtin_list():
    words = builtin_words()
    assert len(words) == 181 and "the" in words and "don" in words


@pytest.mark.parametrize(
    "glob,path,ok",
    [
        ("a/*.txt", "a/b.txt", True),
        ("a/*.txt", "a/b/c.txt", False),
        ("a/?.txt", "a/b.txt", True),
        ("a/M*/*.txt", "a/Mol/x.txt", True),
        ("a/M*/*.txt", "a/mol/x.txt", False),
        ("a.b", "axb", False),
    ],
)
def test_glob_regex(glob, path, ok):
    import re

    assert bool(re.fullmatch(glob_regex(glob)[1:-1], path)) is ok
