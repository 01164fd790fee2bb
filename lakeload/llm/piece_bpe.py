"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The text is normalised as the model says and starts as single characters. An agenda holds every pair of neighbouring
symbols that make up a piece, the best score first and, of equal scores, the leftmost. The top pair is merged, and the
new symbol's own pairs join the agenda, until it is empty. Characters without a piece become the pieces of their bytes.

Two characters that never stand side by side in a piece are never merged, so a text is cut at such places and each
distinct part is merged once. Short parts share one agenda in flat arrays, which merges the top pair of each at a time.
Every batch is compared with the sentencepiece library, and any difference is an error.

Null and empty texts have no ids, and repeated rows are encoded each. A very long part without a cut takes memory in
proportion to its length. Models with pieces marked as unused are refused: the library splits those again.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from lakeload.llm import words as W
from lakeload.llm.frames import schema_of, texts_by_id
from lakeload.llm.token_table import TokenTable

#: The library writes a space as this character.
SPACE = "▁"
#: Parts of up to so many characters are merged many at a time.
SHORT = 40


class PieceMerger:
    """Token ids of normalised texts, by merging their best pairs first."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        every = range(len(processor))
        if any(map(processor.is_unused, every)):
            raise ValueError("vocabularies with unused pieces are not supported")
        plain = [k for k in every if not (processor.is_control(k) or processor.is_unknown(k) or processor.is_byte(k))]
        self.ids = {processor.id_to_piece(k): k for k in plain}
        self.scores = {piece: processor.get_score(k) for piece, k in self.ids.items()}
        self.bytes = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.parts = regex.compile(self._part_pattern(), regex.DOTALL)
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Tables for merging many parts at a time: symbols as numbers, and the pairs of them that make up a piece."""
        numbers, self.unknown = dict(self.ids), max(self.ids.values()) + 1
        for character in {c for piece in self.ids for c in piece} - set(numbers):
            numbers[character] = self.unknown + len(numbers)
        self.base = max(numbers.values()) + 2
        self.characters = np.full(0x110000, self.base - 1, np.int64)  # the last number is in no pair
        for symbol, number in numbers.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = number
        _, ranks = np.unique([-score for score in self.scores.values()], return_inverse=True)
        pairs = [
            (numbers[piece[:k]] * self.base + numbers[piece[k:]], rank, self.ids[piece])
            for piece, rank in zip(self.scores, ranks.tolist(), strict=True)
            for k in range(1, len(piece))
            if piece[:k] in numbers and piece[k:] in numbers
        ]
        self.pairs, self.ranks, self.merged = np.array([*sorted(pairs), (np.iinfo(np.int64).max, 0, 0)]).T.copy()

    def merge_all(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part."""
        short = [k for k, part in enumerate(parts) if len(part) <= SHORT]
        found = dict(zip(short, self._merge_short([parts[k] for k in short]), strict=True))
        return [found[k] if k in found else self.merge(part) for k, part in enumerate(parts)]

    def _merge_short(self, parts: list[str]) -> list[list[int]]:
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        owners = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        symbols, done = self.characters[points], []
        while len(symbols):
            keys = symbols[:-1] * self.base + symbols[1:]
            at = np.searchsorted(self.pairs, keys)
            fits = (self.pairs[at] == keys) & (owners[:-1] == owners[1:])
            lefts = np.flatnonzero(fits)
            firsts = np.flatnonzero(np.diff(owners[lefts], prepend=-1))
            active = np.zeros(len(parts), bool)
            active[owners[lefts]] = True
            ready = ~active[owners]
            done.append((owners[ready], symbols[ready]))
            if not len(lefts):
                break
            order = self.ranks[at[lefts]] * len(symbols) + lefts  # the best score first, then the leftmost
            tops = np.minimum.reduceat(order, firsts) % len(symbols)
            symbols[tops] = self.merged[at[tops]]
            stay = ~ready
            stay[tops + 1] = False
            owners, symbols = owners[stay], symbols[stay]
        if not done:
            return []
        owners, symbols = map(np.concatenate, zip(*done, strict=True))
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(len(parts) + 1)).tolist()
        flat = symbols[order].tolist()
        found = [flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for part in set(owners[symbols >= self.unknown].tolist()):  # characters without a piece
            found[part] = self.merge(parts[part])
        return found

    def _part_pattern(self) -> str:
        """Matches the longest parts that no merge can reach across."""
        joined = {character for piece in self.ids if len(piece) > 1 for character in piece} - {SPACE}
        inside = "".join(map(regex.escape, sorted(joined)))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return f"[{inside}{SPACE}]+|."
        return f"{SPACE}*[{inside}]+|{SPACE}+|." if inside else f"{SPACE}+|."

    def merge(self, part: str) -> list[int]:
        """The ids of one part of a text."""
        symbols: list[str] = list(part)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        scores, last = self.scores, len(symbols)
        agenda = [(-scores[pair], k, pair) for k, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in scores]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == last or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < last:
                before[following] = left
                if (longer := pair + symbols[following]) in scores:
                    heappush(agenda, (-scores[longer], left, longer))
            if (previous := before[left]) >= 0 and (longer := symbols[previous] + pair) in scores:
                heappush(agenda, (-scores[longer], previous, longer))
        found = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found.extend(self.bytes[value] for value in symbol.encode())
        return found


def _encode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        merger = PieceMerger(processor)
        table, split = TokenTable(merger.merge_all), merger.parts.findall
        for batch in batches:
            for row, _, offsets in W.slices(batch.column(1)):
                texts = batch.column(1).slice(row, len(offsets) - 1).to_pylist()
                parts = [split(processor.normalize(text)) if text else [] for text in texts]
                ids, sizes = table.ids([part for found in parts for part in found])
                ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(found) for found in parts]))]
                flat, cuts = ids.tolist(), ends.tolist()
                if [flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] != processor.encode(texts, num_threads=1):
                    raise ValueError("merging gave other ids than the sentencepiece library")
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), lists], ["doc_id", "ids"])

    return run


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids: the token ids of every whole text, without begin or end ids. The model is a serialised one."""
    docs = texts_by_id(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_encode(shared), f"{schema_of(docs, 'doc_id')}, ids array<int>")


def _decode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                texts = processor.decode([ids or [] for ids in part.column(1).to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return run


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add decoded: the text that each row's ids stand for, as the library decodes them."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select("doc_id", "ids").mapInArrow(_decode(shared), f"{schema_of(encoded, 'doc_id')}, ids array<int>, decoded string")
