"""Article files stored as numbered text lines: reassembly and the body section.

An article is `==== Front` ... `==== Body` ... `==== Refs` ...; its document is
the text between the second and the third `====` marker of the file's lines
joined with single spaces.

Two shapes are offered.  The string shape (`assemble_documents`,
`extract_section`, `corpus_text`) builds one text per file, as a reader sees
it.  The line shape (`section_pieces`) keeps the body as one piece per line,
located from the marker positions alone; counting work (term statistics,
vectors) runs on it so that no file, however large, has to become one value in
one task.  Joining a file's pieces with single spaces gives its section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litmine.functions.text import MARKER, clean_text, is_blank, marker_count, section_piece, tokenize

BODY_PIECE = 2  # pieces counted from 0: before the first marker, front, body

# A marker layout of at most this many files is broadcast to the body-line join;
# a longer one is joined by shuffle, where adaptive execution splits hot files.
BROADCAST_LAYOUT_FILES = 200_000

LINES_TOGETHER = 1_000  # of a file, in one task


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no); rows repeated identically count once.

    Rows sharing (file, line_no) are identical copies, so a plain distinct (a
    hash aggregation on the three columns) removes them.
    """
    return lines.select("file", "line_no", "line").distinct()


def assemble_documents(lines: DataFrame) -> DataFrame:
    """Whole file text: its lines in line_no order joined with single spaces.

    Lines are taken exactly as stored; nothing is trimmed or normalised.  Copies of
    a row are dropped while a file's lines are gathered, so the text moves once.
    """
    ordered = F.array_sort(F.collect_set(F.struct("line_no", "line")))
    return lines.groupBy("file").agg(F.concat_ws(" ", F.transform(ordered, lambda s: s["line"])).alias("text"))


def extract_section(docs: DataFrame) -> DataFrame:
    """(file, section): the body section of assembled texts, null with fewer than two markers."""
    return docs.select("file", section_piece("text", BODY_PIECE).alias("section"))


def drop_missing(docs: DataFrame, col: str = "text") -> DataFrame:
    """Drop documents without a section; empty sections stay documents."""
    return docs.where(F.col(col).isNotNull())


def marker_layout(distinct: DataFrame) -> DataFrame:
    """Per file with markers: how many, and where the body section starts and ends.

    Only lines holding a marker are looked at.  `start_line` holds the second
    marker and `start_piece` is the piece of that line where the body begins;
    `end_line` holds the third marker (null when the body runs to the end).
    """
    marked = distinct.select("file", "line_no", marker_count("line").alias("m")).where(F.col("m") > 0)
    running = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = marked.withColumn("after", F.sum("m").over(running)).withColumn("before", F.col("after") - F.col("m"))
    starts = (F.col("before") < BODY_PIECE) & (F.col("after") >= BODY_PIECE)
    ends = (F.col("before") < BODY_PIECE + 1) & (F.col("after") >= BODY_PIECE + 1)
    return cum.groupBy("file").agg(
        F.sum("m").cast("int").alias("n_markers"),
        F.min(F.when(starts, F.col("line_no"))).alias("start_line"),
        F.max(F.when(starts, BODY_PIECE - F.col("before"))).cast("int").alias("start_piece"),
        F.min(F.when(ends, F.col("line_no"))).alias("end_line"),
    )


def _bodies(layout: DataFrame, layout_rows: int | None) -> DataFrame:
    bodies = layout.where(F.col("n_markers") >= BODY_PIECE).select("file", "start_line", "start_piece", "end_line")
    return F.broadcast(bodies) if layout_rows is not None and layout_rows <= BROADCAST_LAYOUT_FILES else bodies


def section_pieces(
    lines: DataFrame, layout: DataFrame | None = None, distinct: DataFrame | None = None, layout_rows: int | None = None
) -> DataFrame:
    """Body section of every article as (file, line_no, piece), one row per line in it.

    Files with fewer than two markers have no rows.  A file whose body is
    empty still has the row of the line holding its second marker.
    """
    distinct = distinct if distinct is not None else distinct_lines(lines)
    layout = layout if layout is not None else marker_layout(distinct)
    bodies = _bodies(layout, layout_rows)
    inside = (F.col("line_no") >= F.col("start_line")) & (
        F.col("end_line").isNull() | (F.col("line_no") <= F.col("end_line"))
    )
    piece_index = F.when(F.col("line_no") == F.col("start_line"), F.col("start_piece")).otherwise(F.lit(0))
    return (
        distinct.join(bodies, "file")
        .where(inside)
        .select("file", "line_no", F.when(F.col("line").contains(MARKER), section_piece("line", piece_index)).otherwise(F.col("line")).alias("piece"))
    )


def section_tokens(lines: DataFrame, layout: DataFrame, layout_rows: int | None = None) -> DataFrame:
    """(file, line_no, tokens): cleaned, lower-cased tokens of every body line, before stop words; copies of a line count once.

    Only body lines move, to be made distinct.  Neighbouring lines of a file stay together, so that its terms are
    counted where they are, while a long file is spread over many tasks.  The number of tasks is given, since adaptive
    execution would choose few by the size of the text, and cleaning takes long for its size.
    """
    place = "line_no.row" if isinstance(lines.schema["line_no"].dataType, StructType) else "line_no"
    pieces = section_pieces(lines, layout, lines.select("file", "line_no", "line"), layout_rows)
    stretch = F.floor(F.col(place) / LINES_TOGETHER).alias("stretch")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = pieces.select("file", "line_no", "piece", stretch).repartition(tasks, "file", "stretch").distinct()
    return distinct.select("file", "line_no", tokenize(clean_text("piece")).alias("tokens"))


def document_ids(layout: DataFrame) -> DataFrame:
    """The documents: one `doc_id` (the file URI) per file with a body section."""
    return layout.where(F.col("n_markers") >= BODY_PIECE).select(F.col("file").alias("doc_id"))


def section_text(pieces: DataFrame) -> DataFrame:
    """Join each file's body pieces in line order, copies of a piece once: (doc_id, section)."""
    ordered = F.array_sort(F.collect_set(F.struct("line_no", "piece")))
    return pieces.groupBy("file").agg(
        F.concat_ws(" ", F.transform(ordered, lambda s: s["piece"])).alias("section")
    ).withColumnRenamed("file", "doc_id")


def cleaned_text(pieces: DataFrame) -> DataFrame:
    """(doc_id, text): each file's body pieces, joined in line order as in `section_text`, and cleaned.

    Lines are cleaned where they are read, so that only the cleaned text of a long file is ever held as one value.
    Cleaning takes the white space after a match away: where the match ends a line, that is also the space before the
    next line and the white space that the next line begins with.
    """
    trimmed = F.ltrim("piece", F.lit(" \t\n\x0b\f\r"))
    # A line end is added to tell whether a match reaches the end of the line and takes it away.
    lines = pieces.select("file", "line_no", F.col("piece").substr(F.lit(1), F.length("piece") - F.length(trimmed)).alias("margin"), clean_text(F.concat(trimmed, F.lit("\n"))).alias("cleaned"))
    whole = F.col("cleaned").endswith("\n")
    ordered = Window.partitionBy("file").orderBy("line_no")
    taken = F.last(F.when(F.col("cleaned") != "\n", ~whole), ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    before = F.lag("line_no").over(ordered)
    margin = F.when(taken, "").when(before.isNull(), F.col("margin")).otherwise(F.concat(F.lit(" "), "margin"))
    text = F.concat(margin, F.when(whole, F.expr("left(cleaned, length(cleaned) - 1)")).otherwise(F.col("cleaned")))
    placed = lines.select("file", F.when(before.isNull() | (before != F.col("line_no")), F.struct("line_no", text.alias("text"))).alias("line"))  # null for a copy
    joined = F.concat_ws("", F.transform(F.array_sort(F.collect_list("line")), lambda s: s["text"]))
    return placed.groupBy(F.col("file").alias("doc_id")).agg(joined.alias("text"))


def corpus_text(lines: DataFrame) -> DataFrame:
    """Cleaned article documents (doc_id, text): body sections, cleaned.

    The marker layout is counted first so that a bounded one is broadcast.  Only
    lines with a marker are made distinct for it; copies of all others are dropped
    where a file's body is joined.
    """
    layout = marker_layout(distinct_lines(lines)).persist()
    return cleaned_text(section_pieces(lines, layout, lines.select("file", "line_no", "line"), layout.count()))


def section_audit(lines: DataFrame) -> DataFrame:
    """Per stored file: line counts, marker count and whether a usable body exists."""
    distinct = distinct_lines(lines)
    layout = marker_layout(distinct).persist()
    layout_rows = layout.count()
    counts = lines.groupBy("file").agg(
        F.countDistinct("line_no").alias("n_lines"), F.count(F.lit(1)).alias("n_rows")
    )
    blank = (
        section_pieces(lines, layout, distinct, layout_rows)
        .groupBy("file")
        .agg(F.bool_and(is_blank("piece")).alias("blank"))
    )
    n_markers = F.coalesce(F.col("n_markers"), F.lit(0))
    status = (
        F.when(n_markers < BODY_PIECE, "no_body")
        .when(F.col("blank"), "empty_body")
        .when(n_markers > BODY_PIECE + 1, "extra_markers")
        .otherwise("ok")
    )
    return (
        counts.join(layout.select("file", "n_markers"), "file", "left")
        .join(blank, "file", "left")
        .select(
            "file",
            "n_lines",
            (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"),
            n_markers.cast("int").alias("n_markers"),
            status.alias("status"),
        )
    )
