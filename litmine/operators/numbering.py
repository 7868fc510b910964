"""Numbering rows 0 to N-1 in a total order without an unpartitioned window."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], out_col: str) -> DataFrame:
    """Add `out_col`, the 0-based position of each row in `order`.

    The rows are range-sorted across partitions; each row's position inside
    its partition plus the sizes of the partitions before it gives the number.
    Only one count per partition reaches the driver.  `order` must be a total
    order (unique keys) so that a recomputed partition gets the same numbers.
    """
    ranked = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    part = F.shiftright("_row_id", _POSITION_BITS)
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(out_col, (F.col("_offset") + position).cast("long"))
        .drop("_row_id", "_part", "_offset")
    )
