"""Removal of runs of lines that stand earlier in the corpus, found by winnowing.

Lines are compared by their words, without regard to A-Z case and white space; lines without a word do not
count. Every GRAM neighbouring lines are hashed, and of every SPAN neighbouring hashes the smallest is a
fingerprint. So any repeated run of GRAM + SPAN - 1 lines shares a fingerprint with its earlier copy. Lines of
LONG words or more, and the only line of a document, are fingerprints by themselves, so that a paragraph is found
without its neighbours; shorter lines count only together with those beside them. Each later fingerprint is matched with the earliest equal one only, and the match is extended line by line in
both directions. All matched lines of the later document go; the earliest copy always stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import same, schema_of, settled, texts_by_id

GRAM, SPAN = 2, 2
LONG = 20


def fingerprints(lines: np.ndarray, bounds: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of `gram` lines, which of them are fingerprints)."""
    hashes = W.hash_runs(lines, gram)
    whole = W.whole_runs(bounds, len(hashes), gram)
    chosen = np.zeros(len(hashes) + 2 * (span - 1), bool)
    edge = np.full(span - 1, 2**64 - 1, np.uint64)  # windows also reach over the edges, so that short rows have one
    ranks = np.concatenate([edge, np.where(whole, hashes, np.uint64(2**64 - 1)), edge])
    if len(hashes):
        windows = np.lib.stride_tricks.sliding_window_view(ranks, span)
        chosen[np.arange(len(windows)) + span - 1 - np.argmin(windows[:, ::-1], axis=1)] = True
    return hashes, chosen[span - 1 : span - 1 + len(hashes)] & whole


def _line_table(gram: int, span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, joined, offsets in W.slices(batch.column(1)):
                found = W.hash_lines(joined, offsets)
                hashes, chosen = fingerprints(found.hashes, found.bounds, gram, span)
                alone = np.flatnonzero((found.sizes >= LONG) | (np.diff(found.bounds) == 1)[found.row_of_word()])
                at = np.append(np.flatnonzero(chosen), alone)
                order = np.argsort(at, kind="stable")
                marks, at = np.append(hashes[chosen], found.hashes[alone])[order], at[order]
                prints = pa.StructArray.from_arrays(
                    [pa.array(marks.view(np.int64)), pa.array((at - found.bounds[found.row_of_word()[at]]).astype(np.int32))], ["hash", "pos"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(offsets) - 1),
                        pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.hashes.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(at, found.bounds).astype(np.int32)), prints),
                    ],
                    ["doc_id", "lines", "prints"],
                )

    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the lines that two documents share at one shift, keep the runs that hold a matched fingerprint."""
    for batch in batches:
        ids, starts, sizes = [], [], []
        own, earlier = batch.column(3), batch.column(4)
        for row, (shift, places) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            a, b = own[row].values.to_numpy(), earlier[row].values.to_numpy()
            low, high = max(0, shift), min(len(a), len(b) + shift)
            equal = np.concatenate([[False], a[low:high] == b[low - shift : high - shift], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1]) + low
            for k in np.unique(np.searchsorted(edges[::2], places, "right") - 1):
                ids.append(row)
                starts.append(edges[2 * k])
                sizes.append(edges[2 * k + 1] - edges[2 * k])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())], ["doc_id", "start", "n"])


def repeated_line_runs(docs: DataFrame, gram: int = GRAM, span: int = SPAN) -> DataFrame:
    """doc_id, start, n: runs of n lines with words, from number `start` on, that also stand earlier."""
    docs = texts_by_id(docs)
    own_id = schema_of(docs, "doc_id")
    table = settled(docs.mapInArrow(_line_table(gram, span), f"{own_id}, lines array<long>, prints array<struct<hash: long, pos: int>>"))
    prints = table.select("doc_id", F.inline("prints"))
    place = F.struct("doc_id", "pos")
    firsts = prints.groupBy(F.col("hash").alias("_hash")).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    matches = (
        prints.join(firsts, F.col("hash") == F.col("_hash"))
        .where(place > F.col("first"))
        .groupBy("doc_id", F.col("first.doc_id").alias("first_id"), (F.col("pos") - F.col("first.pos")).alias("shift"))
        .agg(F.collect_set("pos").alias("places"))
    )
    own = table.select(F.col("doc_id").alias("_own"), F.col("lines").alias("own_lines"))
    first = table.select(F.col("doc_id").alias("_first"), F.col("lines").alias("first_lines"))
    pairs = matches.join(own, same(matches["doc_id"], own["_own"])).join(first, same(F.col("first_id"), first["_first"]))
    return pairs.select("doc_id", "shift", "places", "own_lines", "first_lines").mapInArrow(_extend, f"{own_id}, start int, n int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, joined, offsets in W.slices(batch.column(1)):
            found = W.hash_lines(joined, offsets)
            gone = np.zeros(len(found.hashes), bool)
            for k, spans in enumerate(batch.column(2).slice(row, len(offsets) - 1).to_pylist()):
                for span in spans or ():
                    start = found.bounds[k] + span["start"]
                    gone[start : min(start + span["n"], found.bounds[k + 1])] = True
            keep = ~W.part_mask(joined, offsets, found.starts, gone)
            removed = np.diff(np.append(0, np.cumsum(gone))[found.bounds])
            own = [c.slice(row, len(offsets) - 1) for c in (batch.column(0), *batch.columns[3:])]
            yield pa.RecordBatch.from_arrays(
                [own[0], W.text_array(joined, offsets, keep), pa.array(np.diff(found.bounds)), pa.array(removed), *own[1:]],
                ["doc_id", "text", "n_lines", "n_removed", "carried"][: 4 + len(own[1:])],
            )


def remove_repeated_line_runs(docs: DataFrame, gram: int = GRAM, span: int = SPAN, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, n_lines, n_removed: every document's text without runs of lines that stand earlier.

    n_lines counts lines with a word. Null and empty texts stay empty. Rows that share a doc_id count as one
    document and should be equal. Of the other columns, only those in `carry` are read; they come back in a
    struct named carried.
    """
    runs = repeated_line_runs(docs, gram, span)
    runs = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    docs = texts_by_id(docs, carry)
    rows = docs.join(runs, same(docs["doc_id"], runs["_id"]), "left").select("doc_id", "text", "runs", *docs.columns[2:])
    cut = rows.mapInArrow(_cut, ", ".join([schema_of(docs, "doc_id", "text"), "n_lines long, n_removed long", schema_of(docs, "carried")]).rstrip(", "))
    return cut.withColumn("text", F.when(F.col("n_removed") > 0, F.expr("rtrim('\\n', text)")).otherwise(F.col("text")))
