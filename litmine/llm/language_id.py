"""Language of texts by cross-parsing: how few pieces of a language's sample a text can be put together from.

For every language a suffix automaton is built from a bounded sample of labelled text. Reading a text through it finds
the longest piece that occurs in the sample, then the next, and so on. A text in the sample's language needs few, long
pieces. The number of pieces times the logarithm of the sample's length, per letter, estimates the cross entropy, and
the language with the lowest estimate wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.words import slices, utf8

UNKNOWN = "und"
#: The sample of a language: texts of so many rows at most, and so many letters of them together.
SAMPLE_ROWS, SAMPLE_LETTERS = 400, 40_000
_GAP = 63
_PIECE = 512


@dataclass
class Automaton:
    """Reads every substring of a sample. A state has a bit for each symbol that leads on, and its next states in their order."""

    onward: np.ndarray
    first: np.ndarray
    targets: np.ndarray
    letters: int = 0

    def move(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The state after each state's symbol, or 0 where the sample has no such substring."""
        known, bit = self.onward[state], np.uint64(1) << code.astype(np.uint64)
        return np.where(known & bit, self.targets[self.first[state] + np.bitwise_count(known & (bit - np.uint64(1)))], 0)


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id") -> dict[str, Automaton]:
    """An automaton for each language, from at most SAMPLE_ROWS rows of each.

    The rows are the first by a hash; each gives an equal share of letters from a place chosen by a hash, so that neither a
    long text nor a common opening fills the sample. Rows without a language or text are left out; without any other rows, no
    language is learnt. Only the bounded automata reach the driver.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("drawn")).where("lang IS NOT NULL AND length(trim(text)) > 0")
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    known = lambda value: F.element_at(F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, value(n)))), F.col("lang"))
    few = rows.where(F.pmod("drawn", known(lambda n: max(1, n // (4 * SAMPLE_ROWS)))) == 0)
    length = known(lambda n: 4 * SAMPLE_LETTERS // min(n, SAMPLE_ROWS))
    start = F.pmod(F.xxhash64("drawn"), F.greatest(F.length("text") - length, F.lit(0)) + 1).cast("int") + 1
    first = Window.partitionBy("lang").orderBy("drawn", "text")
    sample = few.select("lang", "drawn", F.substr("text", start, length).alias("text")).withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_ROWS)

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        share = SAMPLE_LETTERS // len(group)
        letters = np.concatenate([symbols([t.encode()])[0][:share] for t in group.sort_values("place")["text"]])
        made = suffix_automaton(letters)
        return pd.DataFrame({"lang": [key[0]], "onward": [made.onward.tobytes()], "first": [made.first.tobytes()], "targets": [made.targets.tobytes()], "letters": [len(letters)]})

    learnt = sample.groupBy("lang").applyInPandas(build, "lang string, onward binary, first binary, targets binary, letters long").collect()
    return {r.lang: Automaton(np.frombuffer(r.onward, np.uint64), np.frombuffer(r["first"], np.int32), np.frombuffer(r.targets, np.int32), r.letters) for r in sorted(learnt)}


def identify_languages(documents: DataFrame, languages: dict[str, Automaton], text_column: str = "text") -> DataFrame:
    """The rows with the likeliest language of their whole text, lang_pred, and its score, in place of any such columns.

    score is 0 where the two best languages are equally likely, and nears 1 as the second falls behind; ties go to the
    first by name. A text without any letter, or null, is UNKNOWN with score 0, and so is every text if no language was
    learnt. An empty table gives no rows.
    """
    others = [name for name in documents.columns if name not in (text_column, "lang_pred", "score")]
    rows = documents.select(F.col(text_column).alias("text"), F.struct(*(f"`{name}`" for name in others), F.lit(0)).alias("others"))
    schema = T.StructType([*rows.schema, *T.StructType.fromDDL("lang_pred string, score double")])
    names = list(languages)
    shared = documents.sparkSession.sparkContext.broadcast([languages[name] for name in names])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(0))
            for part in slices(texts):
                own, found, scores = texts[part], [], []
                codes, borders = symbols(own)
                costs = np.array([pieces(codes, borders, language) * np.log2(language.letters + 1) for language in shared.value])
                for i, text in enumerate(own):
                    if not len(costs) or not any(map(str.isalpha, text.decode())):
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    order = np.argsort(costs[:, i], kind="stable")
                    found.append(names[order[0]])
                    scores.append(float(1 - costs[order[0], i] / costs[order[1], i]) if len(order) > 1 else 1.0)
                yield pa.record_batch([*batch.slice(part.start, len(own)).columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], schema.names)

    kept = [F.col("text").alias(text_column) if c == text_column else F.col(f"others.`{c}`") for c in documents.columns if c in (text_column, *others)]
    return rows.mapInArrow(name, schema).select(*kept, "lang_pred", "score")


def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as small numbers, and where each begins: a-z in either case, other letters by code, one gap between words."""
    points = np.frombuffer("\n".join(t.decode() for t in texts).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if sum(len(t.decode()) + 1 for t in texts) != len(points) + 1:  # lower case has more characters for a few letters
        parts = [np.frombuffer(t.decode().lower().encode("utf-32-le"), np.uint32) for t in texts]
        ends = np.cumsum([0] + [len(p) + 1 for p in parts])
    else:
        ends = np.cumsum([0] + [len(t.decode()) + 1 for t in texts])
    codes = np.where(points < 0x80, _GAP, 26 + points % (_GAP - 26)).astype(np.uint8)
    plain = (points >= 0x61) & (points <= 0x7A)
    codes[plain] = points[plain] - 0x61
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _GAP) | (codes[:-1] != _GAP)
    before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], before[np.minimum(ends, len(codes))]


def suffix_automaton(codes: np.ndarray) -> Automaton:
    """The smallest automaton that reads every substring of codes."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            onto = moves[at][code]
            if length[onto] == length[at] + 1:
                link[new] = onto
            else:
                copy = len(moves)
                moves.append(dict(moves[onto]))
                length.append(length[at] + 1)
                link.append(link[onto])
                link[onto] = link[new] = copy
                while at >= 0 and moves[at].get(code) == onto:
                    moves[at][code] = copy
                    at = link[at]
        last = new
    onward = np.array([sum(1 << code for code in out) for out in moves], np.uint64)
    first = np.cumsum([0] + [len(out) for out in moves[:-1]]).astype(np.int32)
    return Automaton(onward, first, np.array([out[code] for out in moves for code in sorted(out)] + [0], np.int32), len(codes))


def pieces(codes: np.ndarray, borders: np.ndarray, language: Automaton) -> np.ndarray:
    """How many longest matches each text is made of. Texts are read in stretches of _PIECE symbols, all stretches at once."""
    sizes = np.diff(borders)
    counts = -(-sizes // _PIECE)
    document = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = borders[document] + place * _PIECE
    size = np.minimum(_PIECE, borders[document + 1] - start)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    active = len(size) - np.searchsorted(size[::-1], np.arange(_PIECE), "right")
    state = np.zeros(len(size), np.int64)
    found = np.ones(len(size), np.int64)
    for step, n in enumerate(active):
        if not n:
            break
        code = codes[start[:n] + step]
        onward = language.move(state[:n], code)
        stuck = np.flatnonzero(onward == 0)
        onward[stuck] = language.move(np.zeros(len(stuck), np.int64), code[stuck])
        found[stuck] += 1
        state[:n] = onward
    return np.bincount(document[order], found, len(sizes))
