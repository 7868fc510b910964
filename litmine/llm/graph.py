"""Connected components of a table of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, component. The smallest nodes themselves are left out.

    links has columns a and b of one type; repeated links, self-links and nulls are harmless. Each turn hangs the larger
    neighbours of a node on its smallest one, then the smaller ones, until nothing changes; the number of turns grows
    with the logarithm of the longest chain. Each turn's links are written to the checkpoint folder, so a lost
    executor costs one turn.
    """
    shared_dir(links.sparkSession)
    now = _ordered(links).checkpoint()
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _ordered(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        low = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(low, "b").select(F.col("a"), "least").union(low.select("b", "least"))
        now = _ordered(small.toDF("a", "b")).checkpoint()
    return now.select(F.col("b").alias("node"), F.col("a").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node as a."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
