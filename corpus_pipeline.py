"""From raw documents to token ids: known languages, shared lines, near duplicates, benchmark passages, encoding.

Every stage takes (spark, docs, data_dir) and works on all rows that the stage before it kept. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.llm.decontamination import find_contamination
from litmine.llm.language_id import UNKNOWN, identify_languages, learn_languages
from litmine.llm.line_dedup import dedup_lines
from litmine.llm.near_duplicates import near_duplicates
from litmine.llm.piece_encoding import decode_pieces, encode_pieces
from litmine.session import read_table, run_dir


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with a number in place of each column's name, so that no name clashes with a result, and the new names."""
    names = {name: f"column {i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those with a null text or without any letter go.

    Without any labelled document no language is known, and none stays. Repeated rows are judged one by one.
    """
    own, names = numbered(docs)
    known = learn_languages(own, names["text"], names["lang"], names["doc_id"])
    return identify_languages(own, known, names["text"]).where(F.col("lang_pred") != UNKNOWN).select(*names.values()).toDF(*names)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; n_chars tells their new length.

    A document whose every line with text stands in earlier ones goes altogether. Rows with the same id are one document.
    """
    own, names = numbered(docs)
    kept = dedup_lines(own, names["doc_id"], names["text"]).where((F.col("n_dropped") == 0) | F.col(names["text"]).rlike(r"\S"))
    return kept.select(*names.values()).toDF(*names).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents but for those that nearly equal one with a smaller id."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark")).where("n_hit > 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of data_dir; each stage's result is written before the next one reads it."""
    docs, work = read_table(spark, data_dir, "documents"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
