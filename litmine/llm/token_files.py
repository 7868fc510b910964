"""Token ids of a corpus in compressed files, in order of document id.

A token folder holds two Parquet tables. Table blocks has range-coded blocks of whole documents (see rans.py) with the
ids and lengths of their documents, the number of the part that wrote them and their place in it; parts and places
follow the order of the documents. Table frequencies has the one frequency table that every block is coded with.
Parquet as the container lets Spark commit, retry and split the files on any storage it can reach.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterator
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from litmine.llm.rans import Coder
from litmine.llm.words import slices, utf8

#: Documents are added to a block until it has this many tokens.
BLOCK_TOKENS = 1 << 19
_CACHED_WORDS = 1 << 20
_CACHED_BYTES = 64
#: Normaliser and splitter with which the tokens of a text are those of its words in lower case.
_BY_WORDS = (
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
)


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise every whole text, without special tokens around it, append end_id, and write the token folder path.

    Null and empty texts have the end id alone. Rows without an id come first; rows that repeat an id follow each other,
    ordered by their tokens. tokenizer_file is read where this is called and sent to the workers.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    of_id = T.StructField("doc_id", rows.schema["doc_id"].dataType)
    spelled = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.of_process(spelled.value)
        end = np.array([end_id], words.kind).tobytes()
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in slices(texts):
                yield pa.record_batch([batch.column(0).slice(part.start, part.stop - part.start), pa.array([words.encode(text) + end for text in texts[part]], pa.binary())], ["doc_id", "tokens"])

    rows.mapInArrow(tokenise, T.StructType([of_id, T.StructField("tokens", T.BinaryType())])).write.parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    kind = _kind(Tokenizer.from_str(spelled.value))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(np.iinfo(kind).max + 1 if kind == "<u2" else 0, np.int64)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                found = np.bincount(np.frombuffer(part, kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["token", "n"])

    tokens.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).write.parquet(f"{path}/frequencies")
    counts = spark.sparkContext.broadcast(_counts(spark, path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(counts.value)
        part, place, owners, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            coded = coder.encode(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{"part": part, "place": place, "documents": [{"doc_id": o, "n_tokens": len(h)} for o, h in zip(owners, held, strict=True)]} | coded], _blocks(batch.schema.field(0).type))

        for batch in batches:
            for owner, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                owners.append(owner)
                held.append(np.frombuffer(own, kind))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    place, owners, held, size = place + size, [], [], 0
        if held:
            yield block()

    blocks = f"part int, place long, documents array<struct<doc_id: {of_id.dataType.simpleString()}, n_tokens: int>>, n_tokens int, crc32 long, states binary, stream_places array<int>, stream binary"
    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "tokens").mapInArrow(encode, blocks).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start (tokens of all documents before it), n_tokens, and tokens.

    tokens holds the ids as little-endian unsigned 32-bit integers. A block that doesn't match its checksum is an error.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    counts = spark.sparkContext.broadcast(_counts(spark, path))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(parts, "part").select((F.col("before") + F.col("place")).alias("start"), "documents", "n_tokens", "crc32", "states", "stream_places", "stream")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(counts.value)
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = coder.decode(block).astype("<u4")
                documents = batch.column(1).slice(i, 1).flatten()
                sizes = documents.field("n_tokens").to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                own = [ids[end - size : end].tobytes() for size, end in zip(sizes, ends, strict=True)]
                yield pa.record_batch([documents.field("doc_id"), pa.array(block["start"] + ends - sizes), pa.array(sizes, pa.int64()), pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])

    of_id = placed.schema["documents"].dataType.elementType["doc_id"]
    return placed.mapInArrow(decode, T.StructType([of_id, *T.StructType.fromDDL("start long, n_tokens long, tokens binary")]))


class WordTokens(dict):
    """Tokens of words, as bytes, kept because most words come again; the first _CACHED_WORDS of them.

    A tokenizer that works as _BY_WORDS says never joins text across a space, so a text has the tokens of its words. A
    comma or full stop after one of the letters A-Z is a word of its own to it, too; other letters may end in a mark when
    in lower case. Any other tokenizer is given whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.kind = tokenizer, _kind(tokenizer)
        self.code = np.dtype(self.kind).char
        spec = json.loads(tokenizer.to_str())
        self.by_words = (spec["normalizer"], spec["pre_tokenizer"]) == _BY_WORDS and not spec["truncation"] and not spec["padding"] and all("<|" in token["content"] for token in spec["added_tokens"])

    @classmethod
    def of_process(cls, spelled: str) -> WordTokens:
        """The words of this worker process, which runs one task after another; another tokenizer starts them anew."""
        state = sys.modules.setdefault("litmine_worker_state", ModuleType("litmine_worker_state"))
        if getattr(state, "spelled", None) != spelled:
            state.spelled, state.words = spelled, cls(Tokenizer.from_str(spelled))
        return state.words

    def encode(self, text: bytes) -> bytes:
        if not self.by_words or b"<|" in text:
            return self._ids(text)
        # A few letters join with a combining mark, which begins with one of these bytes, in lower case only.
        plain = text if b"\xcc" in text or b"\xcd" in text else text.lower()
        return b"".join(map(self.__getitem__, plain.replace(b"\n", b" ").split(b" ")))

    def __missing__(self, word: bytes) -> bytes:
        found = self[word[:-1]] + self[word[-1:]] if word[-1:] in (b",", b".") and word[-2:-1].isalpha() else self._ids(word)
        if len(word) <= _CACHED_BYTES and len(self) < _CACHED_WORDS:
            self[word] = found
        return found

    def _ids(self, text: bytes) -> bytes:
        return array(self.code, self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()


def _kind(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _counts(spark: SparkSession, path: str) -> np.ndarray:
    """How often each token id occurs in a token folder; one number per id of the vocabulary at most."""
    table = spark.read.parquet(f"{path}/frequencies").toPandas().astype(np.int64)
    counts = np.zeros(int(table["token"].max()) + 1 if len(table) else 0, np.int64)
    counts[table["token"]] = table["n"]
    return counts


def _blocks(of_id: pa.DataType) -> pa.Schema:
    documents = pa.list_(pa.struct([("doc_id", of_id), ("n_tokens", pa.int32())]))
    return pa.schema([("part", pa.int32()), ("place", pa.int64()), ("documents", documents), ("n_tokens", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("stream_places", pa.list_(pa.int32())), ("stream", pa.binary())])
