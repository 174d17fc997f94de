"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

The model's normalisation is redone here with its compiled character map, which
yields for every normalised byte the source byte it came from. The library
encodes; its pieces, laid end to end, are the normalised text, so the alignment
turns each piece into a span of original bytes.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import read, text_or_empty

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Ids after which a batch of rows is handed on.
BATCH_IDS = 500_000


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0
    while at < len(message):
        key, at = _varint(message, at)
        kind = key & 7
        if kind == 0:
            value, at = _varint(message, at)
        else:
            size = {1: 8, 5: 4}.get(kind)
            if size is None:
                size, at = _varint(message, at)
            value, at = message[at:at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if compiled else ()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at ``at``."""
        if not self.units:
            return None
        found, unit = None, self.units[0]
        node = self._offset(unit)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start:self.replacements.index(b"\0", start)]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)


class Normalizer(NamedTuple):
    characters: CharacterMap
    dummy_prefix: bool
    trim_spaces: bool
    escape_spaces: bool

    @classmethod
    def of_model(cls, model: bytes) -> Normalizer:
        spec = next((dict(_fields(value)) for field, value in _fields(model) if field == 3), {})
        return cls(CharacterMap(spec.get(2, b"")), *(bool(spec.get(i, 1)) for i in (3, 4, 5)))

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source byte of each of its bytes and of its end."""
        source = text.encode("utf-8", "replace")
        if self.characters.units or self.trim_spaces:
            normal, places = self._mapped(source)
        else:
            normal, places = source, np.arange(len(source) + 1)
        if self.dummy_prefix and normal:
            normal, places = b" " + normal, np.concatenate([places[:1], places])
        if self.escape_spaces:
            widths = np.append(np.where(np.frombuffer(normal, np.uint8) == 32, 3, 1), 1)
            normal, places = normal.replace(b" ", SPACE.encode()), np.repeat(places, widths)
        return normal, places

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """``source`` with characters replaced and spaces trimmed, and the source byte of each byte."""
        out, origin = bytearray(), []
        at, blank = 0, True
        while at < len(source):
            entry = self.characters.longest(source, at)
            if entry is None:
                lead = source[at]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                made = source[at:at + length]
            else:
                length, made = entry
            for j in range(len(made)):
                if made[j] == 32 and self.trim_spaces and blank:
                    continue
                blank = made[j] == 32
                out.append(made[j])
                origin.append(at if entry else at + j)
            at += length
        end = len(source)
        while self.trim_spaces and out.endswith(b" "):
            out.pop()
            end = origin.pop()
        return bytes(out), np.array([*origin, end], np.int64)


class PieceEncoder:
    """Encodes, decodes and locates pieces with one SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            self.normalize = Normalizer.of_model(file.read())
        self.widths = np.array([self._width(piece) for piece in range(self.library.vocab_size())])

    def _width(self, piece: int) -> int:
        """Bytes of normalised text that a piece stands for."""
        if self.library.is_control(piece):
            return 0
        return 1 if self.library.is_byte(piece) else len(self.library.id_to_piece(piece).encode())

    def encode(self, text: str) -> np.ndarray:
        """The library's ids for ``text``, between those of begin and end."""
        return self.library.encode(text, add_bos=True, add_eos=True, return_type="numpy")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids)

    def spans(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Start and end, in bytes of ``text``, of each id; begin and end ids are empty spans."""
        _, places = self.normalize(text)
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        return places[np.stack([ends - widths, ends], 1)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def piece_spans(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document with its ids and, for each, start and end bytes in the text.

    A NULL text counts as empty and gives the begin and end ids alone. Rows with
    the same id are encoded each. Columns other than ``doc_id`` are left out.
    """
    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)

        def rows(keys: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
            spans = np.concatenate([spans for _, spans in found])
            lists = [np.concatenate([ids for ids, _ in found]).astype(np.int32), spans[:, 0], spans[:, 1]]
            return pa.RecordBatch.from_arrays(
                [keys, *(pa.ListArray.from_arrays(offsets, pa.array(values)) for values in lists)],
                ["doc_id", "ids", "starts", "ends"])

        for batch in batches:
            first, size, found = 0, 0, []
            for i, text in enumerate(batch.column(1).to_pylist(), 1):
                ids = encoder.encode(text)
                found.append((ids, encoder.spans(text, ids)))
                size += len(ids)
                if size >= BATCH_IDS or i == batch.num_rows:
                    yield rows(batch.column(0).slice(first, i - first), found)
                    first, size, found = i, 0, []

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        located, "doc_id long, ids array<int>, starts array<long>, ends array<long>")


def encode_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """The number of ids of every document, and digests of the ids and of the text decoded from them."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            lists = batch.column(1)
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            ids = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            decoded = [encoder.decode(own).encode("utf-8", "replace") for own in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, ids), pa.int64()),
                 pa.array([_sha256(own.astype("<u4").tobytes()) for own in ids], pa.string()),
                 pa.array(map(_sha256, decoded), pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return piece_spans(docs, model_path).select("doc_id", "ids").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents through the 32,000-piece model in the folder TOKENIZER_DIR names."""
    return encode_digests(read(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
