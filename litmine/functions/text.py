"""Text cleaning and tokenising as native Spark column expressions.

Everything here compiles to JVM regular expressions inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as part of a word: Unicode letters, non-spacing marks,
# decimal digits and underscore.
WORD_CHAR = r"[\p{L}\p{Mn}\p{Nd}_]"
NOT_WORD_CHAR = r"[^\p{L}\p{Mn}\p{Nd}_]"

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# One left-to-right pass; each match, with the whitespace after it, becomes one
# space.  Alternatives in the order they are tried at one position:
#   punctuation  ? . , ; ! : ( )  or a backslash,
#   any four consecutive decimal digits (no word boundary needed),
#   a whole word of one or two letters, judged on the original text.
NOISE_PATTERN = (
    r"(?:[?.,;!:()\\]"
    r"|\p{Nd}{4}"
    rf"|(?<!{WORD_CHAR})\p{{L}}{{1,2}}(?!{WORD_CHAR})"
    rf"){ASCII_WS}*"
)

# The section marker of article files.
MARKER = "===="


def clean_text(text: Column | str) -> Column:
    """Remove punctuation, four-digit runs and one- or two-letter words; null stays null."""
    return F.regexp_replace(_col(text), NOISE_PATTERN, " ")


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at runs of ASCII whitespace, dropping empty pieces.

    A no-break space does not split; nothing else is removed.
    """
    return F.array_remove(F.split(F.lower(_col(text)), f"{ASCII_WS}+"), "")


def strip_margin(line: Column | str) -> Column:
    """Drop a leading run of blanks or control characters followed by `|`, with the `|`."""
    return F.regexp_replace(_col(line), r"^[\x00-\x20]*\|", "")


def marker_count(text: Column | str) -> Column:
    """Non-overlapping occurrences of the section marker, scanning left to right."""
    c = _col(text)
    return ((F.length(c) - F.length(F.replace(c, F.lit(MARKER), F.lit("")))) / len(MARKER)).cast("int")


def section_piece(text: Column | str, index: Column | int) -> Column:
    """The piece `index` (from 0) of `text` cut at every marker; null if there is none."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.get(F.split(_col(text), MARKER, -1), idx)


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only ASCII whitespace."""
    return _col(text).rlike(f"^{ASCII_WS}*$")


def glob_regex(glob: str) -> str:
    """A regular expression matching a whole path against a glob.

    `*` matches any run of characters except `/`, `?` exactly one such
    character; everything else matches itself, case-sensitively.
    """
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_prefix(glob: str) -> str:
    """The literal start of a glob, before its first wildcard."""
    cut = [i for i in (glob.find("*"), glob.find("?")) if i >= 0]
    return glob[: min(cut)] if cut else glob


def matches_glob(col: Column | str, glob: str) -> Column:
    """True where the whole value matches `glob`.

    The literal prefix is tested first with `startswith`, which Spark pushes
    down to the Parquet reader, so row groups outside it are skipped.
    """
    c = _col(col)
    return c.startswith(glob_prefix(glob)) & c.rlike(glob_regex(glob))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
