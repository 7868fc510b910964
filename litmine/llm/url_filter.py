"""Decides which URLs to keep: by rules where one fits, else by the words in the host's name and in the path.

Names like `cheappills` are split into the likeliest row of words, given how often each word occurs in the pages' own text.
A multinomial naive Bayes classifier learns from the URLs that a rule decides how often words stand in allowed and in blocked
ones, and judges the rest. The words of the rule itself are no evidence and don't count there. All tables that grow with the input are joined by Spark; none is broadcast unless Spark finds it small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.session import run_dir

#: Longer names than the 63 characters that a domain name allows stay whole, and words are at most so long.
LONGEST_NAME, LONGEST_WORD = 63, 20
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The rows with host, path, rule and verdict (allow or block) of their URL, in place of any such columns.

    rules holds (verdict, host followed by the start of a path), such as ("block", "example.com/en/"). A rule fits its host and
    all hosts below it where the URL's path begins with the rule's; the longest wins, and rule is null where none fits.

    The host lies between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; the path goes from there to
    the next `?` or `#`. Both are empty if the URL is null or has no `://`. URLs without a rule are judged by their words;
    if allowed and blocked ones are equally likely, or no rule fits any URL, they are allowed. Equal URLs get equal verdicts.
    Null pages have no words. An empty table gives no rows.
    """
    spark, path = pages.sparkSession, run_dir(pages.sparkSession, "urls")
    new = ["host", "path", "rule", "verdict"]
    rest = F.when(F.instr(url_column, "://") > 0, F.regexp_replace(url_column, r"(?s)^.*?://", ""))
    parsed = pages.select(F.struct(*(f"`{name}`" for name in pages.columns if name not in new)).alias("others"), F.coalesce(rest, F.lit("")).alias("rest"))
    parsed = parsed.select("others", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), _CAPITALS, _SMALL).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    rule = longest_rule(rules)
    urls = parsed.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("fits", rule).select("host", "path", "n", "fits.*")
    urls.write.parquet(f"{path}/urls")
    urls = spark.read.parquet(f"{path}/urls")

    names = urls.select("host").distinct().select("host", F.explode(F.split("host", _SEPARATORS)).alias("name")).where("name <> ''")
    segment_names(names.select("name").distinct(), word_counts(pages, F.col(html_column))).write.parquet(f"{path}/names")
    hosts = names.join(spark.read.parquet(f"{path}/names"), "name").select("host", F.explode("words").alias("word"))
    in_path = F.filter(F.split(F.regexp_replace(F.translate("path", _CAPITALS, _SMALL), r"\d+", "0"), _SEPARATORS), lambda word: word != "")

    decided = urls.where("rule IS NOT NULL")
    told = [
        decided.groupBy("host", "rule", "verdict").agg(F.sum("n").alias("n")).join(hosts, "host").select("word", "rule", "verdict", "n"),
        decided.select(F.explode(in_path).alias("word"), "rule", "verdict", "n"),
    ]
    evidence = told[0].union(told[1]).where(~F.array_contains(F.split("rule", _SEPARATORS), F.col("word")))
    learn_weights(evidence).write.parquet(f"{path}/weights")
    weights = spark.read.parquet(f"{path}/weights")
    open_urls = urls.where("rule IS NULL")
    of_hosts = open_urls.select("host").distinct().join(hosts, "host").join(weights, "word").groupBy("host").agg(F.sum("weight").alias("of_host"))
    of_paths = open_urls.select("path").distinct().select("path", F.explode(in_path).alias("word")).join(weights, "word").groupBy("path").agg(F.sum("weight").alias("of_path"))
    classes = {row.verdict: row.n for row in decided.groupBy("verdict").agg(F.sum("n").alias("n")).collect()}
    prior = log10((classes.get("allow", 0) + 1) / (classes.get("block", 0) + 1))
    score = F.coalesce("of_host", F.lit(0.0)) + F.coalesce("of_path", F.lit(0.0)) + prior
    judged = open_urls.join(of_hosts, "host", "left").join(of_paths, "path", "left").select("host", "path", F.lit(None).alias("rule"), F.when(score < 0, "block").otherwise("allow").alias("verdict"))
    judged.write.parquet(f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged").select("host", "path", F.col("verdict").alias("likelier"))
    fits = parsed.withColumn("fits", rule).join(judged, ["host", "path"], "left")
    return fits.select("others.*", "host", "path", "fits.rule", F.coalesce("fits.verdict", "likelier").alias("verdict"))


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns host and path, as a struct of rule and verdict, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, start = rule.partition("/")
        below = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.when(below & F.startswith("path", F.lit(slash + start)), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(pages: DataFrame, html: Column) -> DataFrame:
    """How often each word of up to LONGEST_WORD characters occurs in the text between the marks of all pages: word, n."""
    words = F.split(F.translate(F.regexp_replace(html, _MARKUP, " "), _CAPITALS, _SMALL), _SEPARATORS)
    return pages.select(F.explode(words).alias("word")).where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Each name (a column of distinct ones) with the likeliest row of words that it can be read as: name, words.

    Only the counts of words that stand in a name are brought to it, so no dictionary has to fit anywhere.
    """
    spark, path = names.sparkSession, run_dir(names.sparkSession, "words")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ends = F.sequence(F.col("start") + 1, F.least(F.length("name"), F.col("start") + LONGEST_WORD))
    short = names.where(F.length("name") <= LONGEST_NAME).select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
    spans = short.select("name", "start", F.explode(ends).alias("stop")).withColumn("word", F.expr("substring(name, start + 1, stop - start)"))
    known = spans.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "stop", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(name, {(k["start"], k["stop"]): k["n"] for k in found or []}, total) for name, found in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").select("name", "known").mapInArrow(split, "name string, words array<string>")


def split_name(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The words of highest probability that make up the name (Viterbi's algorithm).

    known counts the words that stand at (start, stop). Any other run of characters is a word too, but ten times less likely
    with each character. Of equally likely rows, the one with the longest last word wins.
    """
    if len(name) > LONGEST_NAME:
        return [name]
    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, stop - LONGEST_WORD), stop):
            n = known.get((start, stop), 0) or 10.0 ** (1 + start - stop)
            ways.append((best[start][0] + log10(n / (total + 1)), start))
        best.append(max(ways, key=lambda way: way[0]))
    words, stop = [], len(name)
    while stop:
        start = best[stop][1]
        words.append(name[start:stop])
        stop = start
    return words[::-1]


def learn_weights(told: DataFrame) -> DataFrame:
    """How much likelier each word is in allowed URLs than in blocked ones, as a log10 ratio: word, weight.

    told has n occurrences of a word in URLs of a verdict a row. One occurrence of each word is added to either side.
    """
    n = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)).alias(verdict)
    words = told.groupBy("word").agg(n("allow"), n("block"))
    size, allow, block = words.agg(F.count("*"), F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0))).first()
    share = lambda column, total: (F.col(column) + 1) / F.lit(float(total + size + 1))
    return words.select("word", F.log10(share("allow", allow) / share("block", block)).alias("weight"))
