"""SentencePiece encoding that keeps, for every piece, the bytes of the original text that it stands for.

Text is first normalised as the model asks: at each place the longest entry of the model's compiled character map is
replaced, and every normalised character remembers where in the original it came from. Pieces are cut from the
normalised text, so their ends lead back to byte offsets of the original. Decoding joins the pieces again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from litmine.llm.words import slices, utf8

SPACE = "▁"
_CACHED_WORDS = 1 << 19
_CACHED_CHARS = 64


def encode_pieces(documents: DataFrame, model_file: str, add_end: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: doc_id, ids, and offsets, the original byte at which each piece begins and the last one ends.

    Piece i stands for bytes offsets[i] to offsets[i + 1]; several pieces that spell one character in bytes share its
    first offset, but for the last. The end id stands for no bytes. Null and empty texts have the end id alone. One row
    comes out for each row. model_file is read where this is called and sent to the workers.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model = rows.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in slices(texts):
                found = [encoder.encode(text, add_end) for text in texts[part]]
                yield pa.record_batch([batch.column(0).slice(part.start, part.stop - part.start), _lists([ids for ids, _ in found]), _lists([offsets for _, offsets in found])], ["doc_id", "ids", "offsets"])

    return rows.mapInArrow(encode, T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), *T.StructType.fromDDL("ids array<int>, offsets array<int>")]))


def decode_pieces(encoded: DataFrame, model_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The text of each list of ids: doc_id, ids, text. Control ids say nothing; a null list is null text."""
    rows = encoded.select(F.col(id_column).alias("doc_id"), F.col(ids_column).cast("array<int>").alias("ids"))
    model = rows.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model.value)
        for batch in batches:
            lists, texts, at = batch.column(1), [], 0
            ids = lists.flatten().to_numpy()
            for size in lists.value_lengths().to_pylist():
                texts.append(None if size is None else decoder.decode(ids[at : at + size].tolist()))
                at += size or 0
            yield pa.record_batch([batch.column(0), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 bytes, and its zero-ended replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest entry that the text has at a place, and its replacement; 0 without one."""
        length, value = 0, 0
        node = _offset(self.units[0])
        for step in range(at, len(text)):
            node ^= text[step]
            unit = self.units[node]
            if unit & 0x800000FF != text[step]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                length, value = step + 1 - at, self.units[node] & 0x7FFFFFFF
        return length, self.replacements[value : self.replacements.index(0, value)] if length else b""


def _offset(unit: int) -> int:
    return unit >> 10 << (unit >> 6 & 8)


class Normaliser:
    """Normalised text of a model, with the original byte that each character comes from."""

    def __init__(self, spec) -> None:
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.trim, self.space = spec.add_dummy_prefix, spec.remove_extra_whitespaces, SPACE if spec.escape_whitespaces else " "

    def __call__(self, text: bytes) -> tuple[str, np.ndarray]:
        """The normalised text, and one original offset for each of its characters and its end."""
        if self.map:
            plain, origin = self._mapped(text)
        else:
            plain, lead = text.decode(), np.frombuffer(text, np.uint8)
            origin = np.append(np.flatnonzero(lead & 0xC0 != 0x80), len(text))
        if self.trim:
            spaces = np.frombuffer(plain.encode("utf-32-le"), "<u4") == 0x20
            keep = ~spaces | np.append(False, ~spaces[:-1])
            if len(keep) and spaces[-1]:
                keep[np.flatnonzero(keep)[-1:]] &= ~spaces[np.flatnonzero(keep)[-1:]]
            plain = "".join(np.array(list(plain), dtype=object)[keep])
            kept = np.flatnonzero(keep)
            origin = np.append(origin[kept], origin[kept[-1] + 1] if len(kept) else len(text))
        if self.prefix and plain:
            plain, origin = " " + plain, np.append(origin[:1], origin)
        return plain.replace(" ", self.space), origin

    def _mapped(self, text: bytes) -> tuple[str, np.ndarray]:
        found, origin, at = [], [], 0
        while at < len(text):
            length, new = self.map.longest(text, at)
            if not length:
                length = 1 + sum(text[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                new = text[at : at + length]
            characters = new.decode()
            found.append(characters)
            origin += [at] * len(characters)
            at += length
        return "".join(found), np.array([*origin, len(text)], np.int64)


class Encoder(dict):
    """Pieces of words: ids and lengths in characters, as pairs of numbers in bytes, kept because most words come again.

    A word is text between two spaces with the space before it. Models whose pieces never have a space after another
    character give a text the pieces of its words; texts of other models are encoded whole.
    """

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(spec.normalizer_spec)
        self.by_word = not any(SPACE in piece.piece.lstrip(SPACE) for piece in spec.pieces)
        self.lengths = [len(p.piece) if p.type in (p.NORMAL, p.USER_DEFINED) else 1 if p.type == p.BYTE and int(p.piece[1:-1], 16) < 0x80 else -1 for p in spec.pieces]
        self.end = spec.trainer_spec.eos_id
        spec.normalizer_spec.Clear()
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=spec.SerializeToString())

    def encode(self, text: bytes, add_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the original offset of each piece's begin and of the end."""
        normal, origin = self.normalise(text)
        if not self.by_word or not normal.startswith(SPACE):
            found = self._pieces(normal)
        elif SPACE * 2 in normal:
            found = b"".join(self[word[1:]] for word in re.findall(f"{SPACE}+[^{SPACE}]*", normal))
        else:
            found = b"".join(map(self.__getitem__, normal[1:].split(SPACE)))
        ids, sizes = np.frombuffer(found, np.int32).reshape(-1, 2).T
        offsets = origin[np.append(0, np.cumsum(sizes))]
        return (np.append(ids, np.int32(self.end)), np.append(offsets, offsets[-1])) if add_end else (ids, offsets)

    def __missing__(self, word: str) -> bytes:
        found = self._pieces(SPACE + word)
        if len(word) <= _CACHED_CHARS:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def _pieces(self, normal: str) -> bytes:
        ids = self.plain.encode(normal)
        sizes = [self.lengths[i] for i in ids]
        if -1 in sizes:  # parts of characters or unknown ones, whose lengths only the library can tell
            ends = np.array([piece.end for piece in self.plain.encode(normal, return_type="proto").pieces])
            characters = np.append(0, np.cumsum(np.frombuffer(normal.encode(), np.uint8) & 0xC0 != 0x80))
            sizes = np.diff(characters[ends], prepend=0).tolist()
        return array("i", [number for pair in zip(ids, sizes, strict=True) for number in pair]).tobytes()


class Decoder:
    """Text of piece ids."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.prefix = spec.normalizer_spec.add_dummy_prefix or spec.normalizer_spec.remove_extra_whitespaces
        unknown = spec.trainer_spec.unk_surface.encode()
        says = {2: lambda p: unknown, 3: lambda p: b"", 6: lambda p: bytes([int(p.piece[1:-1], 16)])}
        self.pieces = [says.get(p.type, lambda p: p.piece.replace(SPACE, " ").encode())(p) for p in spec.pieces]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.pieces.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).astype(np.int32)))
