"""Removal of passages that stand earlier in the corpus, to the exact word.

A window is `window` consecutive words of one document. A word goes if a window covers it whose word
sequence also starts earlier: in a document with a smaller doc_id, or earlier in the same one.

1. A count-min sketch of fixed size finds windows that may be repeated. Every window is counted by its
   smallest 8-word gram, so neighbouring windows share a counter and equal windows always do. Each task
   sketches its own rows; the merged sketch can only overestimate, so no repeated window is lost.
2. Only windows estimated repeated are grouped exactly. Runs of them travel as chunks cut at
   content-defined places: of equal chunks, all but the earliest go as a whole, which takes the volume
   out of groups of copies before single windows are shuffled.

The sketch is the only broadcast: ROWS * CELLS / 8 bytes (32 MB) at any input size. Once a corpus has far
more distinct grams than CELLS, the sketch lets more windows through and the second pass grows; results
stay the same. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import same, schema_of, texts_by_id

WINDOW = 20
#: For training corpora: spares phrases and short quotations.
LONG_WINDOW = 50
ROWS, CELL_BITS = 2, 27
CELLS = 1 << CELL_BITS
_BLOCK = 1 << 16
_FLUSH = 1 << 21
_CHUNK = np.uint64(32)


def sliding(best: Callable, x: np.ndarray, n: int) -> np.ndarray:
    """The minimum or maximum (best: np.minimum or np.maximum) of every n neighbours."""
    width, y = 1, x
    while width * 2 <= n:
        y = best(y[:-width], y[width:])
        width *= 2
    size = len(x) - n + 1
    return best(y[:size], y[n - width : n - width + size])


def gram_minima(found: W.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each gram, smallest gram of each window, which windows lie in one row)."""
    gram = min(8, window)
    grams = W.hash_runs(found.hashes, gram)
    n = len(found.hashes) - window + 1
    if n <= 0:
        return grams, grams[:0], np.zeros(0, bool)
    return grams, sliding(np.minimum, grams, window - gram + 1), W.whole_runs(found.bounds, n, window)


def sketch_cells(grams: np.ndarray) -> list[np.ndarray]:
    """Each gram's cell in every row of the sketch, rows laid end to end."""
    spread = W.mix(grams)
    return [((spread >> np.uint64(k * 32)) & np.uint64(CELLS - 1)) + np.uint64(k * CELLS) for k in range(ROWS)]


def _sketches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            cells = np.sort(np.concatenate([*held, np.zeros(0, np.uint64)]))
            held.clear()
            twice = np.ones(len(cells), bool)
            twice[2:] = cells[2:] != cells[:-2]  # a third equal cell adds nothing
            cells = cells[twice]
            blocks, firsts = np.unique(cells // np.uint64(_BLOCK), return_index=True)
            offsets = np.append(firsts, len(cells)).astype(np.int64) * 2
            data = (cells % np.uint64(_BLOCK)).astype(np.uint16)
            packed = pa.Array.from_buffers(pa.large_binary(), len(blocks), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), packed.cast(pa.binary())], ["block", "cells"])

        size = 0
        for batch in batches:
            for _, joined, offsets in W.slices(batch.column(0)):
                grams, minima, whole = gram_minima(W.hash_words(joined, offsets), window)
                if not whole.any():
                    continue
                span = len(grams) - len(minima) + 1
                edge = np.zeros(span - 1, np.uint64)
                chosen = sliding(np.maximum, np.concatenate([edge, np.where(whole, minima, 0), edge]), span)
                held.extend(sketch_cells(grams[grams == chosen]))
                size += len(held[-1]) * ROWS
                if size >= _FLUSH:
                    yield flush()
                    size = 0
        yield flush()

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            seen = counts.setdefault(block, np.zeros(_BLOCK, np.uint8))
            cells = np.frombuffer(cells.as_buffer(), np.uint16)
            again = cells[1:][cells[1:] == cells[:-1]]
            seen[cells] = np.minimum(seen[cells] + 1, 2)
            seen[again] = 2
    kept = {k: np.packbits(v == 2, bitorder="little").tobytes() for k, v in counts.items() if (v == 2).any()}
    yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.int32()), pa.array(list(kept.values()), pa.binary())], ["block", "bits"])


def repeated_cells(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """The merged sketch as one bit per cell: set if the cell was counted twice or more."""
    sketches = docs.select("text").mapInArrow(_sketches(window), "block int, cells binary")
    merged = sketches.repartition("block").mapInArrow(_merge, "block int, bits binary")
    bits = np.zeros(ROWS * CELLS // 8, np.uint8)
    size = _BLOCK // 8
    for row in merged.toLocalIterator():
        bits[row.block * size : (row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bits


def _chunks(window: int, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            for row, joined, offsets in W.slices(batch.column(1)):
                found = W.hash_words(joined, offsets)
                _, minima, maybe = gram_minima(found, window)
                for cells in sketch_cells(minima):
                    maybe &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
                if not maybe.any():
                    continue
                hashes = W.hash_runs(found.hashes, window)
                at, echo = np.flatnonzero(maybe), maybe.copy()  # an equal window stands earlier in the same document
                rows = np.searchsorted(found.bounds, at, "right").astype(np.uint64)
                echo[at[np.unique(W.mix(hashes[at] ^ W.mix(rows)), return_index=True)[1]]] = False
                yield from _chunk_rows(batch, row, found, hashes, echo, echo & False, sure=True)
                yield from _chunk_rows(batch, row, found, hashes, maybe & ~echo, hashes % _CHUNK == 0, sure=False)

    return run


def _chunk_rows(batch, row: int, found: W.Words, hashes: np.ndarray, chosen: np.ndarray, cuts: np.ndarray, sure: bool) -> Iterator[pa.RecordBatch]:
    """Runs of chosen windows, also divided at the cuts. sure: they are known to be repeated and need no hashes."""
    starts = chosen.copy()
    starts[1:] &= ~chosen[:-1] | cuts[1:]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return
    sizes = np.add.reduceat(chosen.astype(np.int64), starts)
    rows = np.searchsorted(found.bounds, starts, "right") - 1
    places = [
        batch.column(0).take(pa.array(rows + row)),
        pa.array((starts - found.bounds[rows]).astype(np.int32)),
        pa.array(sizes.astype(np.int32)),
    ]
    if sure:
        contents = [pa.nulls(len(starts), pa.int64()), pa.nulls(len(starts), pa.binary())]
    else:
        up, down = W.powers(len(hashes))
        keys = W.mix(np.add.reduceat(np.where(chosen, hashes * up, 0), starts) * down[starts])
        ends = np.append(0, np.cumsum(sizes)) * 8
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(hashes[chosen])])
        contents = [pa.array(keys.view(np.int64)), packed.cast(pa.binary())]
    yield pa.RecordBatch.from_arrays([contents[0], *places, contents[1]], ["chunk", "doc_id", "start", "n", "hashes"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(2).to_numpy()
        joined, _ = W.utf8(batch.column(3))
        rows = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.frombuffer(joined.tobytes(), np.int64)),
                batch.column(0).take(pa.array(rows)),
                pa.array((batch.column(1).to_numpy()[rows] + inner).astype(np.int32)),
            ],
            ["hash", "doc_id", "start"],
        )


def _with_first(df: DataFrame, key: str) -> DataFrame:
    """Each row with `later`: whether an equal key stands earlier. Rows of a hot key are never gathered."""
    place = F.struct("doc_id", "start")
    firsts = df.groupBy(F.col(key).alias("_key")).agg(F.min(place).alias("_first"))
    return df.join(firsts, df[key] == firsts["_key"]).withColumn("later", place > F.col("_first")).drop("_key", "_first")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, start, n: runs of n windows, from word `start` on, whose words also start earlier."""
    docs = texts_by_id(docs)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window))
    own_id = schema_of(docs, "doc_id")
    chunks = docs.mapInArrow(_chunks(window, sketch), f"chunk long, {own_id}, start int, n int, hashes binary")
    marked = _with_first(chunks, "chunk")
    singles = marked.where(~F.col("later")).select("doc_id", "start", "n", "hashes").mapInArrow(_single_windows, f"hash long, {own_id}, start int")
    return (
        chunks.where("chunk is null")
        .select("doc_id", "start", "n")
        .unionByName(marked.where("later").select("doc_id", "start", "n"))
        .unionByName(_with_first(singles, "hash").where("later").select("doc_id", "start", F.lit(1).alias("n")))
    )


def _cut(window: int, layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for row, joined, offsets in W.slices(batch.column(1)):
                rows = len(offsets) - 1
                found = W.hash_words(joined, offsets)
                own = spans.slice(row, rows)
                edges = np.zeros(len(found.hashes) + 1, np.int64)
                of = np.repeat(np.arange(rows), own.value_lengths().fill_null(0).to_numpy())
                start, n = (own.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                start += found.bounds[of]
                np.add.at(edges, start, 1)
                np.add.at(edges, np.minimum(start + n - 1 + window, found.bounds[of + 1]), -1)
                gone = np.cumsum(edges[:-1]) > 0
                texts = keep_words(joined, offsets, found, gone, layout)
                ends = np.append(0, np.cumsum(gone))[found.bounds]
                own = [c.slice(row, rows) for c in (batch.column(0), *batch.columns[3:])]
                yield pa.RecordBatch.from_arrays(
                    [own[0], texts, pa.array(np.diff(found.bounds)), pa.array(np.diff(ends)), *own[1:]],
                    ["doc_id", "text", "n_words", "n_removed", "carried"][: 4 + len(own[1:])],
                )

    return run


def keep_words(joined: np.ndarray, offsets: np.ndarray, found: W.Words, gone: np.ndarray, layout: bool) -> pa.Array:
    """The rows' texts without the words marked gone. layout: keep white space as it is, else single spaces."""
    keep = ~W.part_mask(joined, offsets, found.starts, gone)
    if not layout:
        joined = joined.copy()
        keep &= ~np.isin(joined, list(W.WHITE_SPACE))
        left = np.flatnonzero(~gone)
        rows = np.searchsorted(found.bounds, left, "right") - 1
        later = np.zeros(len(left), bool)
        later[1:] = rows[1:] == rows[:-1]
        gaps = found.starts[left[later]] - 1
        joined[gaps] = 0x20
        keep[gaps] = True
    return W.text_array(joined, offsets, keep)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, layout: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, n_words, n_removed: every document's text without repeated passages.

    Null and empty texts stay empty. Rows that share a doc_id count as one document and should be equal.
    layout=False joins the kept words by single spaces. Of the other columns, only those in `carry` are read;
    they come back in a struct named carried.
    """
    spans = repeated_passages(docs, window).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    docs = texts_by_id(docs, carry)
    rows = docs.join(spans, same(docs["doc_id"], spans["_id"]), "left").select("doc_id", "text", "spans", *docs.columns[2:])
    return rows.mapInArrow(_cut(window, layout), ", ".join([schema_of(docs, "doc_id", "text"), "n_words long, n_removed long", schema_of(docs, "carried")]).rstrip(", "))
