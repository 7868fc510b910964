"""Approximate statistics in bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct count; 1% keeps
# the estimate well inside a 5% error.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row `approx`: HyperLogLog++ estimate of the distinct values of `col`."""
    return df.agg(F.approx_count_distinct(col, rsd).alias("approx"))


def quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, value, max_length): approximate quantiles (each an observed value) and the exact maximum."""
    agg = df.agg(
        F.percentile_approx(col, qs, accuracy).alias("values"),
        F.max(col).alias("max_length"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))
    return agg.select(F.explode(pairs).alias("p"), "max_length").select(
        F.col("p.q").alias("q"), F.col("p.value").cast("long").alias("value"), F.col("max_length").cast("long")
    )


def heavy_hitters(df: DataFrame, col: str, phi: float) -> DataFrame:
    """(term, approx_tf) for every value holding at least a share `phi` of the rows.

    A frequent-items summary (Karp, Shenker and Papadimitriou's counter
    algorithm, `DataFrame.freqItems`) at support phi/2 yields at most 2/phi
    candidates, a superset of the values above phi.  Their counts are then
    taken exactly with a broadcast semi-join of that bounded candidate list,
    so the reported counts carry no error.
    """
    support = phi / 2
    candidates = df.select(col).freqItems([col], support).collect()[0][0]
    spark = df.sparkSession
    total = df.count()
    if not candidates:
        return spark.createDataFrame([], f"{col} string, approx_tf bigint")
    cand = spark.createDataFrame([(c,) for c in candidates], f"{col} string")
    counts = df.join(F.broadcast(cand), col).groupBy(col).agg(F.count(F.lit(1)).alias("approx_tf"))
    return counts.where(F.col("approx_tf") >= F.lit(phi * total)).select(col, F.col("approx_tf").cast("long"))
