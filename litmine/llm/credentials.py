"""Credentials in documents, told apart by how many owners use the same value.

Three kinds of span are always reported: values assigned to a name such as password, access key ids, and long
hexadecimal strings. A fourth kind, any long string that mixes digits with letters of both cases, is too common to
report as it is. The corpus decides: the digest of every value is counted over the repositories and owners that hold
it. A value that many owners hold, or very many repositories of one owner, is an example copied from documentation; one
that few hold looks like a live credential, and only then is a span of the fourth kind reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.session import run_dir

#: Kind, pattern, the group that holds the value, and the fewest characters that the value has.
BASE_KINDS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
MIXED_KIND = {"mixed": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24)}
KINDS = BASE_KINDS | MIXED_KIND


def find_credentials(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", repository_column: str = "doc_id", owner_column: str = "source", max_owners: int = 2, max_repositories: int = 20) -> DataFrame:
    """Credential spans of each document, by start and then by kind in the order of KINDS.

    Returns one row per id: doc_id and spans, an array of start, rank (of the kind), stop, kind, repositories, owners
    and live (whether at most max_owners owners and max_repositories repositories hold the value). Positions count code
    points; stop is exclusive.

    Null and empty texts have no spans. Rows that repeat an id count as one document with the spans of all its texts.
    A null owner or repository isn't counted. Rows without an id are one document.
    An empty table gives no rows.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"), F.col(repository_column).alias("repository"), F.col(owner_column).alias("owner"))
    found = (
        rows.select("doc_id", "repository", "owner", F.xxhash64("text").alias("text_key"), F.explode(F.array(*[_matches(rank, kind) for rank, kind in enumerate(KINDS)])).alias("m"))
        .where("m IS NOT NULL")
        .select("doc_id", "repository", "owner", "text_key", "m.rank", F.posexplode(F.arrays_zip("m.match", "m.gap")).alias("i", "at"))
        .where("at.match IS NOT NULL")
        .dropDuplicates(["doc_id", "text_key", "rank", "i"])
    )
    before = Window.partitionBy("doc_id", "text_key", "rank").orderBy("i")
    placed = found.withColumn("stop", F.sum(F.col("at.gap") + F.length("at.match")).over(before)).select(
        "doc_id", "repository", "owner", "rank", (F.col("stop") - F.length("at.match")).alias("start"), "stop", _value(F.col("at.match")).alias("value")
    )
    least = F.array(*[F.lit(size) for _, _, size in KINDS.values()])
    valued = placed.where(F.length("value") >= F.get(least, "rank")).withColumn("value", F.sha2("value", 256))
    # Written, so that the patterns run over the texts once and Spark can split a value that very many documents hold.
    path = run_dir(documents.sparkSession, "credentials")
    valued.write.parquet(f"{path}/values")
    valued = documents.sparkSession.read.parquet(f"{path}/values")
    held = valued.groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = valued.join(held, "value").withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).where(F.col("live") | (F.col("rank") < len(BASE_KINDS)))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    span = F.struct("start", "rank", "stop", F.get(names, "rank").alias("kind"), "repositories", "owners", "live")
    spans = judged.select("doc_id", span.alias("span"))
    return rows.select("doc_id", F.lit(None).cast(spans.schema["span"].dataType).alias("span")).union(spans).groupBy("doc_id").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def _matches(rank: int, kind: str) -> Column:
    """All matches of a kind in the text and the number of characters before each, or null without a match."""
    pattern = KINDS[kind][0]
    return F.when(
        F.col("text").rlike(pattern),
        F.struct(F.lit(rank).alias("rank"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"), F.transform(F.split("text", pattern), F.length).alias("gap")),
    )


def _value(match: Column) -> Column:
    """The secret part of a match."""
    value = match
    for rank, (pattern, group, _) in enumerate(KINDS.values()):
        if group:
            value = F.when(F.col("rank") == rank, F.regexp_extract(match, pattern, group)).otherwise(value)
    return value
