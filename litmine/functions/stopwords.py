"""Stop-word lists: Spark's built-in English list and extra list files."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.functions.text import ASCII_WS, strip_margin


def builtin_words() -> list[str]:
    """Spark's English stop-word list (181 lower-case words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def words_from_lines(lines: DataFrame, line_col: str = "line", group_cols: tuple[str, ...] = ("list_name",)) -> DataFrame:
    """Split stop-word file lines into distinct lower-cased words per list.

    A leading margin (blanks or control characters, then `|`) is stripped first;
    then the line splits at runs of ASCII whitespace and empty pieces vanish.
    """
    pieces = F.split(strip_margin(line_col), f"{ASCII_WS}+")
    return (
        lines.select(*group_cols, F.explode(pieces).alias("word"))
        .where(F.col("word") != "")
        .select(*group_cols, F.lower("word").alias("word"))
        .distinct()
    )


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """Words of one stop-word text file (any number of words per line)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return words_from_lines(lines, group_cols=())


def merged_words(spark: SparkSession, extra: DataFrame | None = None) -> DataFrame:
    """The built-in list plus the `word` column of `extra`, one row per distinct word.

    The extra list only adds words; it never replaces the built-in ones.
    """
    base = spark.createDataFrame([(w,) for w in builtin_words()], "word string")
    if extra is None:
        return base
    return base.unionByName(extra.select(F.lower("word").alias("word"))).distinct()


def remove_stopwords(df: DataFrame, words: list[str], input_col: str = "tokens", output_col: str = "tokens") -> DataFrame:
    """Drop every token equal to a stop word, keeping order and repeats of the rest.

    Tokens are already lower-case, so the comparison is exact.
    """
    return df.withColumn(output_col, F.filter(input_col, lambda token: ~token.isin(sorted(set(words)))))


def word_list(words: DataFrame) -> list[str]:
    """Collect a stop-word DataFrame to the driver.

    Stop-word lists are small, fixed files (hundreds of words), so this is bounded.
    """
    return sorted(r.word for r in words.select("word").distinct().collect())
