"""Shards of a given size, each of documents with like words.

A document is a vector: each of its words adds its rarity to one of DIMENSIONS sums, or takes it off. On a
sample, a tree of planes cuts the vectors in two again and again, each time across their principal direction
and so that the parts hold whole shards. Every document then goes down the tree. Related documents so meet in
a shard whatever the number of shards. Documents that no plane parts, such as copies of one text, are spread
over as many shards as they fill.

The sample has SAMPLE documents, or SAMPLED_PER_SHARD for each shard if that is more.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import schema_of

DIMENSIONS, COUNTERS = 256, 1 << 18
SAMPLE, SAMPLED_PER_SHARD = 20_000, 16
#: Bytes that a document counts besides its text, so that empty ones are spread too.
OVERHEAD = 64


def distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of rows, row and counter of each row's distinct words), in runs of rows."""
    for _, joined, offsets in W.slices(texts):
        found = W.hash_words(joined, offsets, fold_case=True)
        pairs = np.unique(found.row_of_word() * COUNTERS + (found.hashes % np.uint64(COUNTERS)).astype(np.int64))
        yield len(offsets) - 1, *np.divmod(pairs, COUNTERS)


def vectors(rows: int, row: np.ndarray, counter: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    signed = np.where(counter & DIMENSIONS, rarity[counter], -rarity[counter])
    sums = np.bincount(row * DIMENSIONS + counter % DIMENSIONS, signed, rows * DIMENSIONS).reshape(rows, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class ShardTree:
    """Planes grown on a sample's texts; leaves are (first shard, number of shards)."""

    def __init__(self, batches: list[pa.Array], shards: int):
        found = [x for texts in batches for x in distinct_words(texts)]
        often = sum((np.bincount(counter, minlength=COUNTERS) for _, _, counter in found), np.zeros(COUNTERS, np.int64))
        total = sum(rows for rows, _, _ in found)
        self.rarity = np.where(often > 1, np.log(max(total, 1) / np.maximum(often, 1)), 0).astype(np.float32)
        self.planes: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.next: list[list[int]] = []  # a node's number, or -1 - the leaf's
        self.leaves: list[tuple[int, int]] = []
        points = np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *(vectors(*x, self.rarity) for x in found)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(W.utf8(texts)[1]) for texts in batches)]) + OVERHEAD
        self.root = self._grow(points, sizes, 0, shards)

    def _grow(self, points: np.ndarray, sizes: np.ndarray, first: int, shards: int) -> int:
        if shards > 1 and len(points) > 1:
            centred = points - points.mean(0)
            plane = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            values = points @ plane
            order = np.argsort(values, kind="stable")
            share = np.cumsum(sizes[order]) / sizes.sum()
            gaps = np.flatnonzero(np.diff(values[order]) > 1e-5)
            if len(gaps):
                gap = gaps[np.argmin(np.abs(share[gaps] - (shards // 2) / shards))]
                cut = (values[order[gap]] + values[order[gap + 1]]) / 2
                below, left = values < cut, min(max(round(share[gap] * shards), 1), shards - 1)
                node = len(self.planes)
                self.planes.append(plane)
                self.cuts.append(cut)
                self.next.append([])
                self.next[node] = [
                    self._grow(points[below], sizes[below], first, left),
                    self._grow(points[~below], sizes[~below], first + left, shards - left),
                ]
                return node
        self.leaves.append((first, shards))
        return -len(self.leaves)

    def places(self, texts: pa.Array) -> np.ndarray:
        """Each text's leaf: its first shard and number of shards."""
        out = [np.zeros((0, 2), np.int64)]
        planes, cuts, following = np.array(self.planes), np.array(self.cuts), np.array(self.next)
        for found in distinct_words(texts):
            points, node = vectors(*found, self.rarity), np.full(found[0], self.root)
            while len(inner := np.flatnonzero(node >= 0)):
                at = node[inner]
                above = np.einsum("ij,ij->i", points[inner], planes[at]) >= cuts[at]
                node[inner] = following[at, above.astype(int)]
            out.append(np.array(self.leaves)[-1 - node])
        return np.concatenate(out)


def with_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """doc_id, text and shard. Texts must not be null."""
    count, total = docs.agg(F.count("*"), F.sum(F.octet_length("text") + F.lit(OVERHEAD).cast("long"))).first()
    shards = max(1, -(-(total or 0) // shard_bytes))
    if shards == 1:
        return docs.select("doc_id", "text", F.lit(0).cast("long").alias("shard"))
    share = min(1.0, max(SAMPLE, SAMPLED_PER_SHARD * shards) / count)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ShardTree([batch.column(0) for batch in batches], shards)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["tree"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    tree = docs.sparkSession.sparkContext.broadcast(bytes(sample.repartition(1).mapInArrow(grow, "tree binary").first()[0]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown = pickle.loads(tree.value)
        for batch in batches:
            first, parts = grown.places(batch.column(1)).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(parts)], ["doc_id", "text", "first", "parts"])

    placed = docs.select("doc_id", "text").mapInArrow(place, f"{schema_of(docs, 'doc_id', 'text')}, first long, parts long")
    return placed.select("doc_id", "text", (F.col("first") + F.pmod(F.xxhash64("doc_id"), "parts")).alias("shard"))
