"""Quality scores by supervised subword embeddings.

A text's features are its words and its character n-grams inside words (word edges included), hashed into
BUCKETS learned vectors. The vectors are averaged over the whole text and go through a softmax layer with
two outputs. Numpy trains both by stochastic gradient descent on at most SAMPLE labelled texts, chosen by a
hash of doc_id. Since the layers are linear, scoring needs only one number per bucket: its vector's share of
the difference between the outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import texts_by_id

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4)
#: Stands for any word that repeats the one before it, so that stutter is learned whatever the word.
REPEATED = 1
SAMPLE = 6_000
EPOCHS = 5
RATE = 0.5


@dataclass
class QualityModel:
    #: By bucket: what a feature adds to the log odds of label 1.
    weights: np.ndarray
    #: The log odds of a text without features.
    prior: float


def features(joined: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each feature, its row). A text of white space only has none."""
    found = W.hash_words(joined, offsets)
    rows = [found.row_of_word()]
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (rows[0][1:] == rows[0][:-1])) + 1
    found.hashes[again] = REPEATED
    buckets = [found.hashes % np.uint64(BUCKETS)]
    codes = np.frombuffer(joined.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.append(0, np.cumsum((joined & 0xC0) != 0x80))[offsets]
    blank = np.isin(codes, list(W.WHITE_SPACE))
    codes[blank] = 32
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    for n in GRAMS:
        size = len(codes) - n + 1
        if size <= 0:
            continue
        inside, value = row[:size] == row[n - 1 :], np.full(size, n, np.uint64)
        for k in range(n):
            value = value * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + size]
            if 0 < k < n - 1:
                inside &= ~blank[k : k + size]
        buckets.append(W.mix(value[inside]) % np.uint64(BUCKETS))
        rows.append(row[:size][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(rows)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit the vectors and the output layer. Without labelled texts, every score is 0.5."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    outputs = np.zeros((DIMENSIONS, 2), np.float32)
    all_ids, all_shares, sizes = np.zeros(0, np.int32), np.zeros(0, np.float32), [np.zeros(1, np.int64)]
    for _, joined, offsets in W.slices(texts):
        buckets, rows = features(joined, offsets)
        keys, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
        # Two large arrays that grow in place: no second copy is made, and their memory goes back after training.
        for kept, more in ((all_ids, keys % BUCKETS), (all_shares, counts / np.bincount(rows)[keys // BUCKETS])):
            kept.resize(len(kept) + len(more), refcheck=False)
            kept[len(kept) - len(more) :] = more
        sizes.append(np.bincount(keys // BUCKETS, minlength=len(offsets) - 1))
    ends = np.cumsum(np.concatenate(sizes))
    steps, step = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(texts)):
            ids, share = all_ids[ends[k] : ends[k + 1]], all_shares[ends[k] : ends[k + 1]]
            hidden = share @ vectors[ids]
            odds = hidden @ outputs
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[k]] -= 1
            wrong *= RATE * (1 - step / steps)
            back = outputs @ wrong
            outputs -= np.outer(hidden, wrong)
            # a bucket's own step is scaled up, as its share of a long text is tiny
            vectors[ids] -= np.minimum(share * len(ids), 1)[:, None] * back
            step += 1
    known = np.clip(np.mean(labels), 0.01, 0.99) if len(labels) else 0.5
    return QualityModel((vectors @ (outputs[:, 1] - outputs[:, 0])).astype(np.float32), float(np.log(known / (1 - known))))


def fit(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> QualityModel:
    """Train on up to `size` labelled documents. labels: doc_id, label (0 or 1; others are left out).

    One Spark task holds this bounded sample and trains; only the finished weights come back.
    """
    chosen = labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(size)
    sample = texts_by_id(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("label", "ascending")])
            model = train(table.column("text").combine_chunks(), table.column("label").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.prior])], ["weights", "prior"])

    found = sample.repartition(1).mapInArrow(run, "weights binary, prior double").first()
    if found is None:
        return train(pa.array([], pa.string()), np.zeros(0, np.int64))
    return QualityModel(np.frombuffer(found.weights, np.float32), found.prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability of label 1, from the whole text. Null, empty and blank texts get the share of label 1 in the sample."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, prior = shared.value.weights, shared.value.prior
        out = [np.zeros(0)]
        for _, joined, offsets in W.slices(texts):
            buckets, rows = features(joined, offsets)
            counts = np.bincount(rows, minlength=len(offsets) - 1)
            odds = np.bincount(rows, weights[buckets], len(counts)) / np.maximum(counts, 1)
            out.append(np.where(counts == 0, prior, odds))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -500, 500))))

    return score(text)
