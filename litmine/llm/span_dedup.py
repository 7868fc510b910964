"""Removal of passages that repeat anywhere in the corpus, found as runs of consecutive sentences.

A sentence ends at a full stop, question or exclamation mark, comma, colon or semicolon, so that a passage
pasted into the middle of another sentence soon falls into step with its other copies. At every sentence begins one
run: the shortest series of at least two sentences that has min_words words.

Lists, code, poems and long sentences have too few such marks. So the words' hashes end sentences, too: in every stretch
of _SURE_WORDS words, and at either end of a text, min_words words are chosen and cut into two sentences, which are a run
as well. Copies of a passage of _SURE_WORDS words thus have at least one run in common, wherever they stand, and whole
copies of a text have all.

Equal runs are joined over the whole corpus; of each, only the first occurrence stays, and the sentences of any other
occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.words import SPACED_WORDS, Words, mix, slices, split_words, utf8
from litmine.session import run_dir

_ENDINGS = np.isin(np.arange(256), list(b".?!,:;"))
_BASE = 0x9E3779B97F4A7C15
_MIN_SENTENCES = 2
#: A repeated passage of so many words is found whatever marks it has.
_SURE_WORDS = 51


def remove_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 20) -> DataFrame:
    """Remove sentences that lie in a repeated run of sentences, except in its first occurrence by id and position.

    Words are compared with A-Z in lower case and white space ignored. Returns doc_id, text (what stays, with its white
    space), n_sentences and n_removed.

    Null and empty texts have no sentences and come out empty. A document with fewer than min_words words has no run and
    stays whole, as do rows without an id. Rows that repeat an id count as one document and all lose the sentences that
    any of them loses. An empty table gives no rows.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    of_id = T.StructField("doc_id", rows.schema["doc_id"].dataType)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in slices(texts):
                words = split_words(texts[part], SPACED_WORDS)
                at, length, key = _runs(words, _marked(words), min_words)
                own = np.searchsorted(words.first, at, "right") - 1
                yield pa.record_batch([batch.column(0).take(pa.array(own + part.start)), pa.array((at - words.first[own]).astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(key.view(np.int64))], ["doc_id", "start", "length", "run"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lost = utf8(batch.column(1)), batch.column(2).to_pylist()
            kept, counts, removed = [], [], []
            for part in slices(texts):
                words = split_words(texts[part], SPACED_WORDS)
                begins = _sentences(words, min_words)
                borders = np.searchsorted(begins, words.first)
                offset = 0
                for i, text in enumerate(texts[part]):
                    a, b = words.first[i], words.first[i + 1]
                    gone = _covered(lost[part.start + i], b - a)
                    own = begins[borders[i] : borders[i + 1]]
                    counts.append(len(own))
                    removed.append(int(gone[own - a].sum()))
                    if removed[-1]:
                        edges = np.append(words.starts[a:b] - offset, len(text))
                        edges[0] = 0
                        turns = np.flatnonzero(np.diff(gone, prepend=True, append=True))
                        text = b"".join(text[edges[k] : edges[m]] for k, m in turns.reshape(-1, 2))
                    kept.append(text)
                    offset += len(texts[part][i]) + 1
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])

    found = rows.where("doc_id IS NOT NULL").mapInArrow(runs, T.StructType([of_id, *T.StructType.fromDDL("start int, length int, run long")]))
    # Written, so that Spark can split a run that very many documents hold in the join below.
    path = run_dir(documents.sparkSession, "repeated-runs")
    found.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1").select("run", "first").write.parquet(path)
    repeated = documents.sparkSession.read.parquet(path)
    spans = found.join(repeated, "run").where("struct(doc_id, start) <> first").groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, T.StructType([of_id, *T.StructType.fromDDL("text string, n_sentences long, n_removed long")]))


def _marked(words: Words) -> np.ndarray:
    """First word of every text and of every sentence after a mark."""
    data = np.frombuffer(words.data, np.uint8)
    raw_end = _ENDINGS[data[words.ends - 1]]
    begins = np.ones(len(words.starts), bool)
    begins[1:] = raw_end[:-1]
    begins[words.first[:-1][words.first[:-1] < len(begins)]] = True
    return np.flatnonzero(begins)


def _sentences(words: Words, min_words: int) -> np.ndarray:
    """First word of every sentence, whether a mark or a hash ended the one before."""
    chosen = _chosen(_keys(words), words.first, min_words)
    begins = np.unique(np.concatenate([_marked(words), chosen, chosen + min_words // 2, chosen + min_words]))
    return begins[begins < len(words.hashes)]


def _runs(words: Words, begins: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and hash of every run; begins has the sentences that marks end."""
    document = np.searchsorted(words.first, begins, "right") - 1
    edges = np.append(begins, len(words.hashes))
    at = np.arange(len(begins))
    stop = np.maximum(np.searchsorted(edges, begins + min_words), at + _MIN_SENTENCES)
    whole = stop < len(edges)
    at, stop = at[whole], stop[whole]
    inside = edges[stop] <= words.first[document[at] + 1]
    at, stop = at[inside], stop[inside]
    key = _keys(words)
    chosen = _chosen(key, words.first, min_words)
    ends = chosen + min_words
    far = np.flatnonzero((np.diff(chosen) > min_words) & (np.diff(np.searchsorted(words.first, chosen, "right")) == 0))
    a, b = np.concatenate([edges[at], chosen, chosen[far]]), np.concatenate([edges[stop], ends, ends[far + 1]])
    a, b = np.unique(np.stack([a, b]), axis=1)
    return a, b - a, key(a, b)


def _keys(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Hashes of series of words, given their first words and the words after their last."""
    power = np.full(len(words.hashes) + 1, _BASE, np.uint64)
    back = np.full(len(words.hashes) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    power[0] = back[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * power[:-1], out=total[1:])

    def key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[b] - total[a]) * back[a] + (b - a).astype(np.uint64))

    return key


def _chosen(key: Callable[[np.ndarray, np.ndarray], np.ndarray], first: np.ndarray, min_words: int) -> np.ndarray:
    """Where runs of min_words words begin: the smallest key within each _SURE_WORDS words of a text, and both its ends."""
    every = np.arange(max(0, first[-1] - min_words + 1))
    keys = key(every, every + min_words)
    window, reach = max(1, _SURE_WORDS - min_words + 1), 1
    least = np.arange(len(keys))
    while reach < window and len(least):
        step = min(reach, window - reach)
        left, right = least[: max(0, len(least) - step)], least[step:]
        least, reach = np.where(keys[right] < keys[left], right, left), reach + step
    text = np.searchsorted(first, np.arange(len(least)), "right")
    inside = np.arange(len(least)) + window - 1 + min_words <= first[text]
    long = np.diff(first) >= min_words
    return np.unique(np.concatenate([least[inside], first[:-1][long], first[1:][long] - min_words]))


def _covered(spans: list[dict] | None, size: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        if span["start"] + span["length"] <= size:
            change[span["start"]] += 1
            change[span["start"] + span["length"]] -= 1
    return np.cumsum(change[:size]) > 0
