"""The documents that best match each of a set of items by their words, ranked exactly, by a dual-tree search.

Terms are runs of ASCII letters and digits and of all other non-ASCII characters, without regard to A-Z case. A document
is a vector of the worth that each item term has in it, and its score for an item is the sum over the item's terms.
Documents and items are both put into trees. A node of documents holds each term's highest worth in it, and a node of
items all terms of its items, so their product is a bound on every score between the two. Both trees are searched from
the top together, and a pair of nodes is dropped once its bound is below the weakest of the scores that its items need
to be beaten. All scores are whole numbers below 2**53, so sums of doubles are exact.

Each task keeps the best documents of each item over its own documents, and a ranking of those gives the result. Items
are broadcast in blocks of at most BLOCK, so neither their number nor that of the documents is bounded.

Null texts have no terms. Rows without a doc_id are left out, and a repeated row is a further document. Items with the same
item_id are one item with the terms of all. A text of any length is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import schema_of, settled
from lakeload.llm.token_table import ragged

#: Items that are searched for at once.
BLOCK = 2_000
#: Cells of a task's matrix of documents by terms.
CELLS = 1 << 21
LEAF_ITEMS, LEAF_DOCS, FANOUT = 8, 16, 8

PROFILES = "doc_id long, n_terms long, terms array<int>, counts array<int>"

_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_VALUES = np.where(_LETTERS, np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64), np.uint64(0))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def hash_terms(joined: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of the rows' terms, and each row's bounds in them."""
    inside = _LETTERS[joined]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = W.powers(len(joined))
    return W.mix(np.add.reduceat(_VALUES[joined] * up, starts) * down[starts]), np.searchsorted(starts, offsets)


def _profile(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each document has each of the items' terms."""
        known = vocabulary.value
        for batch in batches:
            for row, joined, offsets in W.slices(batch.column(1)):
                hashes, bounds = hash_terms(joined, offsets)
                found = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                hit = known[found] == hashes
                pairs, counts = np.unique(owners[hit] * len(known) + found[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(bounds)) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (pairs % len(known), counts)]
                ids = batch.column(0).slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return run


def _frequencies(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many of a task's documents each term is."""
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "df"])

    return run


def maxima(matrix: np.ndarray, size: int) -> np.ndarray:
    """Each column's maximum over every `size` neighbouring rows."""
    return np.maximum.reduceat(matrix, np.arange(0, len(matrix), size)) if len(matrix) else matrix


class ItemTree:
    """Items in an order that puts like ones side by side, and their nodes on two levels."""

    def __init__(self, terms: list[np.ndarray], k: int):
        first = [tuple(own[:2]) for own in terms]  # terms are numbered from the rarest on
        self.order = sorted(range(len(terms)), key=first.__getitem__)
        self.k, self.best = k, [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(terms)
        self.weakest = np.zeros(len(terms), np.int64)
        self.leaves = []
        for start in range(0, len(terms), LEAF_ITEMS):
            items = self.order[start : start + LEAF_ITEMS]
            own = np.unique(np.concatenate([terms[k] for k in items]))
            members = np.zeros((len(items), len(own)))
            for row, item in enumerate(items):
                members[row, np.searchsorted(own, terms[item])] = 1
            self.leaves.append((np.array(items), own, members))
        self.nodes = [
            (self.leaves[start : start + FANOUT], reduce(np.union1d, [own for _, own, _ in self.leaves[start : start + FANOUT]]))
            for start in range(0, len(self.leaves), FANOUT)
        ]

    def search(self, worth: np.ndarray, ids: np.ndarray) -> None:
        """Take the best of some documents into account. worth has a row for each term and a column for each document."""
        low = maxima(worth.T, LEAF_DOCS)
        high = maxima(low, FANOUT)
        for leaves, terms in self.nodes:
            weakest = min(self.weakest[items].min() for items, _, _ in leaves)
            wide = np.flatnonzero(high[:, terms].sum(axis=1) >= max(weakest, 1))
            within = ragged(wide * FANOUT, np.minimum(FANOUT, len(low) - wide * FANOUT))
            for items, own, members in leaves if len(within) else ():
                bounds = low[np.ix_(within, own)] @ members.T  # for each item alone, which is tighter than for the leaf
                order = np.argsort(-bounds.max(axis=1))
                nodes, bounds = within[order], bounds[order]
                while len(nodes := nodes[keep := (bounds >= np.maximum(self.weakest[items], 1)).any(axis=1)]):
                    bounds = bounds[keep]
                    docs = ragged(nodes[:FANOUT] * LEAF_DOCS, np.minimum(LEAF_DOCS, len(ids) - nodes[:FANOUT] * LEAF_DOCS))
                    scores = (members @ worth[np.ix_(own, docs)]).astype(np.int64)
                    for item, row in zip(items, scores, strict=True):
                        self._take(item, row, ids[docs])
                    nodes, bounds = nodes[FANOUT:], bounds[FANOUT:]

    def _take(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= max(self.weakest[item], 1)
        if good.any():
            scores, ids = (np.append(a, b[good]) for a, b in zip(self.best[item], (scores, ids), strict=True))
            top = np.lexsort((ids, -scores))[: self.k]
            self.best[item] = scores[top], ids[top]
            if len(top) == self.k:
                self.weakest[item] = scores[top[-1]]


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each item's k best of a task's documents."""
        terms, numbers, weights, n_docs, n_all = shared.value
        tree = ItemTree(terms, k)
        step = max(LEAF_DOCS, CELLS // len(weights))
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = batch.column(2).value_lengths().to_numpy()
            bounds = np.append(0, np.cumsum(sizes))
            found, counts = numbers[batch.column(2).flatten().to_numpy()], batch.column(3).flatten().to_numpy().astype(np.int64)
            rarest = np.full(len(ids), len(weights))
            rarest[sizes > 0] = np.minimum.reduceat(found, bounds[:-1][sizes > 0]) if len(found) else 0
            order = np.argsort(rarest, kind="stable")  # documents with the same rare term share a node
            for start in range(0, len(ids), step):
                docs = order[start : start + step]
                at = ragged(bounds[docs], sizes[docs])
                column = np.repeat(np.arange(len(docs)), sizes[docs])
                length = 100 - 50 + 50 * lengths[docs] * n_docs // max(n_all, 1)
                worth = np.zeros((len(weights), len(docs)))
                worth[found[at], column] = weights[found[at]] * (1_000_000_000 * counts[at] // (1000 * counts[at] + 20 * length[column]))
                tree.search(worth, ids[docs])
        for item, (scores, ids) in enumerate(tree.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int32)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return run


def _rank_for_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    joined, offsets = W.utf8(pa.array(["\n".join(filter(None, row.texts)) for row in items], pa.string()))
    hashes, bounds = hash_terms(joined, offsets)
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return spark.createDataFrame([], "item int, doc_id long, score long")
    profiles = settled(docs.mapInArrow(_profile(spark.sparkContext.broadcast(vocabulary)), PROFILES))
    n_docs, n_all = profiles.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequencies = profiles.select("terms").mapInArrow(_frequencies(len(vocabulary)), "term long, df long").groupBy("term").sum("df")
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in frequencies.collect():  # one row for each term of the block's items
        df[term] = n
    rarest_first = np.argsort(df, kind="stable")
    numbers = np.argsort(rarest_first)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df[rarest_first]], np.int64)
    found = np.searchsorted(vocabulary, hashes)
    own = [np.unique(numbers[terms[df[terms] > 0]]) for terms in np.split(found, bounds[1:-1])]
    shared = spark.sparkContext.broadcast((own, numbers, weights, n_docs, n_all))
    return profiles.mapInArrow(_search(shared, k), "item int, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block: int = BLOCK) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: each item's k best documents with a score above 0, equal scores by doc_id.

    docs has doc_id (whole numbers) and text, items has item_id and text.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = items.groupBy("item_id").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    numbered = settled(grouped.withColumn("block", F.floor((F.row_number().over(Window.orderBy("item_id")) - 1) / block)))
    found = []
    for (number,) in sorted(numbered.select("block").distinct().collect()):
        own = numbered.where(F.col("block") == number).orderBy("item_id").collect()
        names = docs.sparkSession.createDataFrame([(k, row.item_id) for k, row in enumerate(own)], f"item int, {schema_of(items, 'item_id')}")
        found.append(_rank_for_block(docs, own, k).join(F.broadcast(names), "item"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"{schema_of(items, 'item_id')}, rank int, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
