"""SentencePiece encoding that keeps each piece's place in the original text.

A text is normalised first: at each position the longest entry of the model's
compiled character map is replaced, and the source of every byte written is
recorded.  The pieces of the normalised text are then projected through that
record to byte spans of the original.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from velotrail.llm.columns import portions, utf8

MARK = "▁".encode()


class CharacterMap:
    """A model's compiled map: a double-array trie, then the texts to write, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.written = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest entry that ``text`` has at ``at``, and the entry's length."""
        node, found = self._children(0, self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node = self._children(node, unit)
            if unit & 0x100:
                found = self.units[node] & 0x7FFFFFFF, i + 1 - at
        if found is None:
            return None
        return self.written[found[0]:self.written.index(0, found[0])], found[1]

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class Normaliser:
    """Writes a text as the model reads it, with the source of each byte."""

    def __init__(self, proto: model_format.ModelProto):
        self.spec = proto.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        self.kept = sorted((p.piece.encode() for p in proto.pieces if p.type == p.USER_DEFINED), key=len, reverse=True)
        self.space = MARK if self.spec.escape_whitespaces else b" "

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text``."""
        if self.map or self.kept or self.spec.remove_extra_whitespaces:
            return self._by_longest_entry(text)
        if not text:
            return b"", np.zeros(1, np.int32)
        widths = np.ones(len(text), np.int64)
        widths[np.frombuffer(text, np.uint8) == 32] = len(self.space)
        before = self.space if self.spec.add_dummy_prefix else b""
        source = np.concatenate([np.zeros(len(before), np.int32), np.repeat(np.arange(len(text), dtype=np.int32), widths),
                                 np.array([len(text)], np.int32)])
        return before + text.replace(b" ", self.space), source

    def _entry(self, text: bytes, at: int) -> tuple[bytes, int]:
        for symbol in self.kept:
            if text.startswith(symbol, at):
                return symbol, len(symbol)
        if self.map and (found := self.map.longest(text, at)):
            return found
        length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        return text[at:at + length], length

    def _by_longest_entry(self, text: bytes) -> tuple[bytes, np.ndarray]:
        single, at = self.spec.remove_extra_whitespaces, 0
        while single and at < len(text) and (entry := self._entry(text, at))[0] == b" ":
            at += entry[1]
        if at == len(text):
            return b"", np.array([at], np.int32)
        written, source = [], []
        if self.spec.add_dummy_prefix:
            written.append(self.space)
            source += [at] * len(self.space)
        after_space = single
        while at < len(text):
            new, length = self._entry(text, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = single and new.endswith(b" ")
                written.append(new := new.replace(b" ", self.space))
                source += [at] * len(new)
            at += length
        normal = b"".join(written)
        while single and normal.endswith(self.space):
            normal = normal[:-len(self.space)]
            at = source[len(normal)]
        return normal, np.array([*source[:len(normal)], at], np.int32)


class Codec:
    """Encodes and decodes texts exactly as the library does with the same model."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark spaces behind words are not supported")
        self.normalise = Normaliser(proto)
        self.decode = SentencePieceProcessor(model_proto=model).decode
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = {i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN}
        plain = model_format.ModelProto.FromString(model)
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=plain.SerializeToString())

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends): each piece's id and its byte span in ``text``."""
        normal, source = self.normalise(text)
        ids = self.plain.encode(normal.decode())
        if self.unknown.isdisjoint(ids):
            widths = self.widths[ids]
        else:
            widths = [p.end - p.begin for p in self.plain.encode(normal.decode(), return_type="proto").pieces]
        ends = np.cumsum(widths, dtype=np.int64)
        return np.array(ids, np.int32), source[ends - widths], source[ends]


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encoded(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, starts, ends) for each row: piece ids and their byte spans in the UTF-8 text.

    No begin or end ids are added.  A null or empty text has no pieces.  Texts
    are encoded whole, however long.  The model file is read once here, and its
    bytes go with the tasks.  Rows, repeated ones too, are kept as they are.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches):
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in portions(texts, 1 << 21):
                rows = [codec(model).encode(t) for t in texts[part]]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in rows)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], *lists], ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decoded(ids: Column | str, model_path: str) -> Column:
    """The text that the model's ids stand for; empty for none."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array([codec(model).decode(x.values.to_numpy().tolist()) if x.is_valid and len(x.values) else ""
                         for x in batch], pa.string())

    return decode.asNondeterministic()(ids)
