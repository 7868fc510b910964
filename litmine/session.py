"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "litmine") -> SparkSession:
    """A session with the settings the jobs are written for: UTC time, adaptive
    execution with skew-join splitting, and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: `spark.checkpoint.dir`, or the checkpoint folder that the context already has.

    On a local master without either, a fresh temporary folder becomes the context's checkpoint folder; on a cluster
    the caller must name one, since the other executors would not see a machine-local folder.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="litmine-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def utc_wallclock(col, spark: SparkSession):
    """The UTC wall-clock reading of a timestamp column, whatever the session time zone."""
    from pyspark.sql import functions as F

    return F.to_utc_timestamp(col, spark.conf.get("spark.sql.session.timeZone"))


def utc_instant(text: str):
    """A literal instant from a UTC date-time text such as '2024-01-01 00:00:00'."""
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    return F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))
