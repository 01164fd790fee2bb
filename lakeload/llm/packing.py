"""Packing of documents into training sequences with their lexical neighbours.

Documents with like words are put in shards of about SHARD_BYTES of text. Each shard has a BM25 inverted index
of its documents. A seed document starts a sequence; its nearest unused neighbours follow until the sequence
is full. The last of them is cut there, and its rest starts the next sequence, as the next seed. So only the
last sequence of a shard can need padding.

The seed is searched by all of its words that other documents of the shard have too. If none of its neighbours
is left, the search goes on from the last document placed; if that finds nothing, the next unused document follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm import words as W
from lakeload.llm.content_shards import with_shards
from lakeload.llm.frames import texts_by_id
from lakeload.llm.token_table import TokenTable, ragged
from lakeload.llm.word_parts import PartEncoder

LENGTH = 2048
SHARD_BYTES = 8_000_000
K1, B = 1.2, 0.75
#: So many parts of texts are remembered.
KNOWN_PARTS = 500_000
_tables: dict[int, tuple[PartEncoder, TokenTable]] = {}


def token_table(tokenizer: str) -> tuple[PartEncoder, TokenTable]:
    """Token ids of parts of texts, kept while a worker lives. tokenizer: its JSON.

    This gives the ids of whole texts for tokenizers that drop white space and split there.
    """
    key = hash(tokenizer)
    if key not in _tables:
        encoder = PartEncoder(tokenizer)
        _tables.clear()
        _tables[key] = encoder, TokenTable(encoder.ids, KNOWN_PARTS)
    return _tables[key]


def token_ids(texts: pa.Array, encoder: PartEncoder, table: TokenTable, end_id: int) -> list[np.ndarray]:
    """Each text's token ids, with end_id behind them."""
    out = []
    for _, joined, offsets in W.slices(texts):
        data = joined.tobytes()
        found = [encoder.cut(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        ids, sizes = table.ids([x for pieces in found for x in pieces])
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([len(x) for x in found])]
        out += [np.append(x, end_id) for x in np.split(ids, ends)[:-1]]
    return out


def neighbour_search(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
    """A BM25 index of the texts: (number of the seed, which texts are free) -> free neighbours, best first."""
    parts = [W.hash_words(joined, offsets, fold_case=True) for _, joined, offsets in W.slices(texts)]
    counts = np.concatenate([np.diff(p.bounds) for p in parts])
    rows = np.repeat(np.arange(len(texts)), counts)
    terms, term = np.unique(np.concatenate([p.hashes for p in parts]), return_inverse=True)
    pairs, often = np.unique(term * len(texts) + rows, return_counts=True)
    term, row = np.divmod(pairs, len(texts))
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    spread = np.diff(starts)
    rarity = np.log1p((len(texts) - spread + 0.5) / (spread + 0.5))
    weight = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * counts[row] / max(counts.mean(), 1)))
    by_row = np.argsort(row, kind="stable")
    by_row = by_row[spread[term[by_row]] > 1]
    # Words of many texts have a row of weights over all texts, which is far faster to add up than a list.
    common = np.flatnonzero(spread > max(len(texts) / 8, 1))
    place = np.full(len(terms), -1)
    place[common] = np.arange(len(common))
    dense = np.zeros((len(common), len(texts)))
    listed = place[term] >= 0
    dense[place[term[listed]], row[listed]] = weight[listed]
    firsts = np.searchsorted(row[by_row], np.arange(len(texts) + 1))

    def search(seed: int, free: np.ndarray) -> np.ndarray:
        query = term[by_row[firsts[seed] : firsts[seed + 1]]]
        if not len(query):
            return np.zeros(0, np.int64)
        places = place[query]
        rare = query[places < 0]
        found = ragged(starts[rare], spread[rare])
        scores = (np.bincount(row[found], weight[found], len(texts)) + dense[places[places >= 0]].sum(0)) * free
        best = np.flatnonzero(scores)
        return best[np.argsort(-scores[best], kind="stable")]

    return search


def pack(sizes: list[int], search: Callable[[int, np.ndarray], np.ndarray], length: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece; every token of every document is in one."""
    free = np.ones(len(sizes), bool)
    pieces, sequence, offset, order = [], 0, 0, 0
    queue: Iterator[int] = iter(())
    last = None  # the document placed last, if the sequence goes on and it has not been searched
    while True:
        document = next((x for x in queue if free[x]), None)
        if document is None and last is not None:
            queue = iter(search(last, free).tolist())
            document = next(queue, None)
        if document is None:
            while order < len(sizes) and not free[order]:
                order += 1
            if order == len(sizes):
                return pieces
            document = order
        free[document], start = False, 0
        seeded = offset == 0
        while start < sizes[document]:
            if offset == length:
                sequence, offset, seeded = sequence + 1, 0, True
            size = min(length - offset, sizes[document] - start)
            pieces.append((document, start, size, sequence, offset))
            start, offset = start + size, offset + size
        last = None
        if offset == length:
            sequence, offset, queue = sequence + 1, 0, iter(())
        elif seeded:
            queue = iter(search(document, free).tolist())
        else:
            last = document


def _pack_shard(tokenizer, end_id: int, length: int):
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks().sort_by("doc_id")
        texts = shard.column("text").combine_chunks()
        ids = token_ids(texts, *token_table(tokenizer.value), end_id)
        pieces = np.array(pack([len(x) for x in ids], neighbour_search(texts), length), np.int64)
        document, start, size, sequence, offset = pieces.T
        return pa.table(
            {
                "doc_id": shard.column("doc_id").take(pa.array(document)),
                "start": start,
                "length": size,
                "ids": pa.array([ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(document, start, size, strict=True)], pa.binary()),
                "doc_tokens": np.array([len(x) for x in ids])[document],
                "sequence_id": sequence + (shard.column("shard")[0].as_py() << 32),
                "offset": offset,
            }
        )

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ids holds the piece's token ids as little-endian unsigned 32-bit numbers; start and offset are its places
    in the document and in the sequence. A null or empty text is only the end id. Repeated rows are packed as
    often as they stand. Columns other than doc_id and text are not read.
    """
    docs = texts_by_id(docs)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return with_shards(docs, shard_bytes).groupBy("shard").applyInArrow(_pack_shard(shared, end_id, length), schema)
