"""The streaming jobs run over a data folder: each table file is read as a stream.

Each function takes (spark, data_dir) and an optional output folder (a fresh
folder below the shared checkpoint folder by default); running it again with
the same output folder resumes from its stream checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from litmine.plans import labeled_jobs, topic_jobs
from litmine.plans.corpus import stop_words
from litmine.session import read_table, run_dir
from litmine.sinks import write_table
from litmine.sources import articles
