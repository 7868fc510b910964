"""Phrases of neighbouring words, and how far each stands on its own (the C-value of Frantzi and Ananiadou, 1996).

Texts come as numbered lines. Phrases inside a line are read where the line lies. Those that run on over line ends need only
the few words around them, so a text of any length spreads over many tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.functions.text import NOISE_PATTERN, tokenize

MAX_WORDS = 5
_NEAR = MAX_WORDS - 1  # words that a phrase can have on the other side of a line end
_LINES = 256  # line numbers that are ordered together
_BREAK = "\n"  # stands between phrases; no token holds it


def phrase_words(text: Column | str, stop_words: list[str]) -> Column:
    """The tokens of a text, with null wherever a phrase must end.

    Phrases end at everything that cleaning removes, at stop words and at tokens without a letter.
    """
    # The mark left for removed text is itself a token without a letter.
    tokens = tokenize(F.regexp_replace(text, NOISE_PATTERN, " . "))
    return F.transform(tokens, lambda token: F.when(token.rlike(r"\p{L}") & ~token.isin(stop_words), token))


def phrases(lines: DataFrame) -> DataFrame:
    """(doc_id, term): every occurrence of 2 to MAX_WORDS neighbouring words, joined by single spaces.

    lines is a stored table of (doc_id, line_no, words), with words as phrase_words gives them.
    """
    runs = lines.select("doc_id", F.explode(F.split(F.array_join("words", " ", _BREAK), f" ?{_BREAK} ?")).alias("run"))
    inside = _parts(runs.where(F.contains("run", F.lit(" "))), F.split("run", " "), MAX_WORDS).select("doc_id", F.explode("parts").alias("term"))
    return inside.union(_across_line_ends(lines))


def nested_scores(candidates: DataFrame) -> DataFrame:
    """(term, n_words, tf, df, c_value) of a stored table (term, tf, df) of phrases.

    c_value is log2(n_words) times what tf has over the mean tf of the longer candidates that contain the phrase.
    """
    words = F.split("term", " ")
    longer = _parts(candidates.where(F.size(words) > 2), words, MAX_WORDS - 1)
    contained = longer.select("term", "tf", F.explode(F.array_distinct("parts")).alias("part")).where("part != term")
    around = contained.groupBy(F.col("part").alias("term")).agg(F.avg("tf").alias("around"))
    own = F.col("tf") - F.coalesce("around", F.lit(0.0))
    return candidates.join(around, "term", "left").select("term", F.size(words).alias("n_words"), "tf", "df", (F.log2(F.size(words)) * own).alias("c_value"))


def _parts(rows: DataFrame, words: Column, longest: int) -> DataFrame:
    """The rows with `parts`: all stretches of 2 to `longest` of their words."""
    rows = rows.withColumn("words", words)
    names = [f"parts_{n}" for n in range(2, longest + 1)]
    for n, name in enumerate(names, 2):
        rows = NGram(n=n, inputCol="words", outputCol=name).transform(rows)
    return rows.withColumn("parts", F.concat(*names)).drop("words", *names)


def _last(words: Column) -> Column:
    return F.slice(words, F.greatest(F.size(words) - _NEAR + 1, F.lit(1)), _NEAR)


def _across_line_ends(lines: DataFrame) -> DataFrame:
    """(doc_id, term): the phrases that begin in an earlier line than they end in, each found where its last line begins.

    Lines with words hold at least one each, so the last words before a line lie in the few lines before it. They are looked
    for among _LINES line numbers first, then among the ends of such groups.
    """
    near = lines.where(F.size("words") > 0).select("doc_id", "line_no", F.slice("words", 1, _NEAR).alias("head"), _last(F.col("words")).alias("tail"))
    near = near.withColumn("part", F.floor(F.col("line_no") / _LINES))
    earlier = lambda group, order: F.flatten(F.collect_list("tail").over(Window.partitionBy(*group).orderBy(order).rowsBetween(-_NEAR, -1)))
    near = near.withColumn("before", earlier(["doc_id", "part"], "line_no"))
    ends = near.groupBy("doc_id", "part").agg(F.max_by(_last(F.concat("before", "tail")), "line_no").alias("tail"))
    starts = ends.select("doc_id", "part", earlier(["doc_id"], "part").alias("start"))
    before = F.array_join(_last(F.concat("start", "before")), " ", _BREAK)
    left = F.trim(F.substring_index(before, _BREAK, -1))
    right = F.trim(F.substring_index(F.array_join("head", " ", _BREAK), _BREAK, 1))
    open_ends = near.join(starts, ["doc_id", "part"]).select("doc_id", left.alias("left"), right.alias("right")).where("left != '' AND right != ''")
    split = open_ends.select("doc_id", F.split("left", " ").alias("left"), F.split("right", " ").alias("right"))
    taken = split.select("*", F.explode(F.sequence(F.lit(1), F.size("left"))).alias("a"))
    taken = taken.select("*", F.explode(F.sequence(F.lit(1), F.least(MAX_WORDS - F.col("a"), F.size("right")))).alias("b"))
    return taken.select("doc_id", F.concat_ws(" ", F.slice("left", -F.col("a"), F.col("a")), F.slice("right", 1, F.col("b"))).alias("term"))
