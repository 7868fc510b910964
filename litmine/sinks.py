"""Writing result tables so that a rerun replaces them whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing what a previous run left there.

    Spark's commit protocol moves task output into place only when the job
    commits and then writes `_SUCCESS`; readers use `read_committed`.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_table`, refusing one whose write never committed."""
    marker = os.path.join(path, "_SUCCESS")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(marker)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"{path} has no committed write")
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers n of the committed sub-tables `<path>/<prefix>=<n>` (those holding `_SUCCESS`)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class VersionedTable:
    """A keyed table kept as numbered snapshots `<path>/version=<n>`.

    Each merge writes a new snapshot from the previous one and new rows; the
    table is the highest committed snapshot.  Writing snapshot n again (a
    replayed batch) recomputes it from snapshot n-1, so replays change nothing,
    and a stopped write leaves no committed partial snapshot.
    """

    PREFIX = "version"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _dir(self, n: int) -> str:
        return os.path.join(self.path, f"{self.PREFIX}={n}")

    def versions(self) -> list[int]:
        return committed_versions(self.spark, self.path, self.PREFIX)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (below `before` when given), or None."""
        vs = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self._dir(vs[-1])) if vs else None

    def write(self, df: DataFrame, n: int) -> None:
        write_table(df, self._dir(n))

    def next_version(self) -> int:
        vs = self.versions()
        return vs[-1] + 1 if vs else 0
