"""Byte-level BPE through sentencepiece: encoding to token ids and decoding back to bytes.

The vocabulary is a table of byte strings and their merge ranks. It is written straight into a sentencepiece
BPE model: every byte becomes one character, a piece's score is its negative rank, so the lowest rank merges
first, and the normaliser changes nothing. Texts are split by a pattern, and each match is encoded alone.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import texts_by_id
from lakeload.llm.token_table import TokenTable, ragged

#: The split pattern that the public rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes stand for the characters from here on, none of which is white space.
_FIRST = 0x100
_BYTE_TO_CHARACTER = {k: _FIRST + k for k in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte string of each id, from a file with a base64 string and a rank on each line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, lines)}
    return [ranks.get(k, b"") for k in range(max(ranks) + 1)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def as_characters(text: bytes) -> str:
    return text.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the positions in the vocabulary."""
    normal, unknown, unused, bpe = 1, 2, 5, 2
    pieces = []
    for rank, text in enumerate(vocabulary):
        piece = as_characters(text) if text else f"{rank}"  # a gap in the ranks
        pieces.append(_field(1, _field(1, piece.encode()) + _field(2, float(-rank)) + _field(3, normal if text else unused)))
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def encoder(vocabulary: list[bytes]) -> TokenTable:
    """Token ids of single matches of the split pattern."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
    return TokenTable(lambda matches: processor.encode([as_characters(x.encode()) for x in matches], num_threads=1))


def _encode(vocabulary, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, split = encoder(vocabulary.value), regex.compile(pattern)
        for batch in batches:
            for row, _, offsets in W.slices(batch.column(1)):
                found = [split.findall(x or "") for x in batch.column(1).slice(row, len(offsets) - 1).to_pylist()]
                ids, sizes = table.ids([x for matches in found for x in matches])
                ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(x) for x in found]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))], ["doc_id", "ids"]
                )

    return run


def encode_texts(docs: DataFrame, vocabulary: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """doc_id, ids: the token ids of every whole text. Null and empty texts have none."""
    docs = texts_by_id(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.mapInArrow(_encode(shared, pattern), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def _decode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = np.frombuffer(b"".join(vocabulary.value), np.uint8)
        sizes = np.array([len(x) for x in vocabulary.value])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            counts = batch.column(1).value_lengths().fill_null(0).to_numpy()
            rows = np.append(0, np.cumsum(counts))
            ids = batch.column(1).flatten().to_numpy()
            first = 0
            while first < len(counts):  # bounds the memory for the bytes' positions
                last = max(first + 1, int(np.searchsorted(rows, rows[first] + W.SLICE_BYTES, "right")) - 1)
                own = ids[rows[first] : rows[last]]
                ends = np.append(0, np.cumsum(sizes[own]))[rows[first : last + 1] - rows[first]]
                data = joined[ragged(starts[own], sizes[own])]
                texts = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns), texts.cast(pa.binary())], ["doc_id", "ids", "decoded"])
                first = last

    return run


def decode_ids(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Add decoded: the bytes that each row's ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids")).mapInArrow(_decode(shared), f"doc_id {id_type}, ids array<int>, decoded binary")
