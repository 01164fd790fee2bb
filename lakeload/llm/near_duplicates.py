"""Groups of near-duplicate documents: circulant MinHash, banding, exact Jaccard.

A document's set is its distinct shingles of `shingle` neighbouring words (A-Z as a-z); with fewer words,
the whole sequence is the only one. Two documents are linked if their sets' Jaccard similarity is at least
`threshold` (a fraction of two integers); links are confirmed on the full sets.

Signatures need two permutations only: the first scatters the shingles over POSITIONS places, the second,
shifted by k places, gives coordinate k as its smallest value. With BANDS bands of BAND_ROWS coordinates, a
pair at similarity 0.85 shares no band with a probability of less than 1 in a billion.

Documents with equal sets are one class, and only one of them is compared. In buckets of up to SMALL
classes all pairs are compared. In larger ones each class is first compared with the bucket's centre: the
class that shares most buckets with others, which in a group of edited copies is the text they were made from.

Classes that are then still apart from a large bucket's centre are compared with the classes of other groups
by an exact prefix filter: with every set's shingles in one order, rarest first, two sets that are alike enough
have a shingle in common among their first ones. Shingles are ordered by counters of a fixed number; if many
shingles share a counter, more pairs are compared and the links stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.components import components
from lakeload.llm.frames import same, settled, texts_by_id

SHINGLE = 5
THRESHOLD = (80, 100)
BANDS, BAND_ROWS = 40, 5
POSITIONS = 1 << 20
SMALL = 12
COUNTERS = 1 << 22
#: A shingle that more classes have is dealt to several tasks.
HOT = 2000
#: So many texts are compared with one that comes right before them.
PART = 500


def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the shifted one with its first values repeated behind it."""
    rng = np.random.default_rng(20)
    scatter, shifted = (rng.permutation(POSITIONS).astype(np.uint32) for _ in range(2))
    return scatter, np.append(shifted, shifted[: BANDS * BAND_ROWS])


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, each row's distinct shingle hashes in order), in runs of rows."""
    for row, joined, offsets in W.slices(texts):
        found = W.hash_words(joined, offsets, fold_case=True)
        runs, sets = W.hash_runs(found.hashes, shingle), []
        for start, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
            if end - start >= shingle:
                sets.append(np.unique(runs[start : end - shingle + 1]))
            else:  # the sequence's length is part of its hash
                sets.append(W.hash_runs(np.append(found.hashes[start:end], np.uint64(end - start)), end - start + 1) if end > start else runs[:0])
        yield row, sets


def _signatures(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter, shifted = permutations()
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), shingle):
                sizes = np.array([len(x) for x in sets])
                flat = np.concatenate(sets)
                filled, firsts = sizes > 0, (np.cumsum(sizes) - sizes)[sizes > 0]
                keys = np.zeros((2, len(sets)), np.uint64)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                if len(flat):
                    keys[0, filled] = np.add.reduceat(W.mix(flat), firsts)
                    keys[1, filled] = np.add.reduceat(W.mix(~flat), firsts)
                    places = scatter[flat % np.uint64(POSITIONS)]
                    for band in range(BANDS):
                        key = np.full(len(firsts), band + 1, np.uint64)
                        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                            key = W.mix(key) + np.minimum.reduceat(shifted[k:][places], firsts)
                        bands[filled, band] = W.mix(key)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array(sizes),
                        *(pa.array(k.view(np.int64)) for k in keys),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return run


def _candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of classes to compare first (id, hub), and the large buckets' classes (id, bucket, centre)."""
    placed = classes.select("id", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy(F.col("bucket").alias("_bucket")).agg(F.count("*").alias("size")).where("size > 1")
    placed = settled(placed.join(sizes, F.col("bucket") == F.col("_bucket")).drop("_bucket"))
    company = placed.groupBy(F.col("id").alias("_id")).agg(F.sum("size").alias("company"))
    large = placed.where(F.col("size") > SMALL).join(company, F.col("id") == F.col("_id")).select("id", "bucket", "company")
    centres = large.groupBy(F.col("bucket").alias("_bucket")).agg(F.max(F.struct("company", "id"))["id"].alias("other"))
    small = placed.where(F.col("size") <= SMALL).select("id", "bucket")
    others = small.select(F.col("id").alias("other"), F.col("bucket").alias("_bucket"))
    pairs = [
        large.join(centres, F.col("bucket") == F.col("_bucket")).where("id <> other"),
        small.join(others, F.col("bucket") == F.col("_bucket")).where("id > other"),
    ]
    members = large.join(centres, F.col("bucket") == F.col("_bucket")).select("id", "bucket", F.col("other").alias("centre"))
    return pairs[0].select("id", F.col("other").alias("hub")).unionByName(pairs[1].select("id", F.col("other").alias("hub"))).distinct(), members


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """id, group, apart: the classes of large buckets that are not one group; apart: not in the group of a bucket's centre."""
    groups = [found.select(F.col("node").alias(f"_{k}"), F.col("component").alias(f"{k}_group")) for k in ("id", "centre")]
    placed = members.join(groups[0], F.col("id") == F.col("_id"), "left").join(groups[1], F.col("centre") == F.col("_centre"), "left")
    placed = placed.select("id", "bucket", F.coalesce("id_group", "id").alias("group"), F.coalesce("centre_group", "centre").alias("main"))
    placed = placed.withColumn("apart", F.col("group") != F.col("main"))
    mixed = placed.where("apart").select(F.col("bucket").alias("_bucket")).distinct()
    return placed.join(mixed, F.col("bucket") == F.col("_bucket"), "left_semi").groupBy("id", "group").agg(F.max("apart").alias("apart"))


def _counters(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column(0), shingle):
                cells, counts = np.unique(np.concatenate(sets) % np.uint64(COUNTERS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts)], ["cell", "n"])

    return run


def _prefixes(shingle: int, threshold: tuple[int, int], counters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counters.value
        for batch in batches:
            for row, sets in shingle_sets(batch.column(3), shingle):
                hashes, places, counts = [], [], []
                for found in sets:
                    n = often[found % np.uint64(COUNTERS)]
                    first = np.lexsort((found, n))[: len(found) - -(-threshold[0] * len(found) // threshold[1]) + 1]
                    first, place = first[n[first] > 1], np.flatnonzero(n[first] > 1)  # the others are in one set only
                    hashes.append(found[first])
                    places.append(place)
                    counts.append(n[first])
                rows = pa.array(np.repeat(np.arange(row, row + len(sets)), [len(x) for x in places]))
                sizes = np.repeat([len(x) for x in sets], [len(x) for x in places])
                columns = [np.concatenate(hashes).view(np.int64), np.concatenate(places), np.concatenate(counts).astype(np.int64), sizes]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(rows) for k in range(3)), *map(pa.array, columns)], ["id", "group", "apart", "hash", "place", "often", "size"]
                )

    return run


def _alike_prefixes(apart: DataFrame, docs: DataFrame, shingle: int, threshold: tuple[int, int]) -> DataFrame:
    """Pairs of different groups, one of them apart, that can reach the threshold by their rarest common shingle."""
    texts = settled(apart.join(docs, F.col("id") == F.col("doc_id")).select("id", "group", "apart", "text"))
    often = np.zeros(COUNTERS, np.int32)
    counted = texts.select("text").mapInArrow(_counters(shingle), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    often[counted.column("cell").to_numpy()] = np.minimum(counted.column("n").to_numpy(), 2**31 - 1)
    shared = docs.sparkSession.sparkContext.broadcast(often)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"id {id_type}, group {id_type}, apart boolean, hash long, place long, often long, size long"
    first = settled(texts.mapInArrow(_prefixes(shingle, threshold, shared), schema))
    parts = F.ceil(F.col("often") / HOT)
    left = first.where("apart").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    right = first.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    right = right.select(*(F.col(k).alias(f"other_{k}") for k in ("id", "group", "hash", "part", "place", "size")))
    # sets that are alike enough have this many shingles in common, none of them before the first
    common = (threshold[0] * (F.col("size") + F.col("other_size"))) <= (threshold[0] + threshold[1]) * F.least(
        F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")
    )
    met = (F.col("hash") == F.col("other_hash")) & (F.col("part") == F.col("other_part"))
    return left.join(right, met & (F.col("group") != F.col("other_group")) & common).select("id", F.col("other_id").alias("hub")).distinct()


def _confirm(shingle: int, threshold: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare texts with their hub's, which comes right before them."""
        hub = np.zeros(0, np.uint64)
        for batch in batches:
            first, alike = batch.column(2).to_pylist(), []
            for row, sets in shingle_sets(batch.column(3), shingle):
                for found, is_hub in zip(sets, first[row : row + len(sets)], strict=True):
                    hub = found if is_hub else hub
                    common = len(np.intersect1d(hub, found, assume_unique=True))
                    alike.append(not is_hub and threshold[1] * common >= threshold[0] * (len(hub) + len(found) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "hub"]).filter(pa.array(alike, pa.bool_()))

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, threshold: tuple[int, int] = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles, component_id (the least doc_id that links lead to), kept (whether that is the document itself).

    Documents without a word or without a doc_id are linked with nothing and kept. Rows that share a doc_id
    count as one document and should be equal. Columns other than doc_id and text are not read.
    """
    docs = texts_by_id(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = settled(docs.mapInArrow(_signatures(shingle), f"doc_id {id_type}, n_shingles long, key_1 long, key_2 long, bands array<long>"))
    key = ["n_shingles", "key_1", "key_2"]
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min(F.struct("doc_id", "bands")).alias("least"))
    classes = settled(classes.select(*key, F.col("least.doc_id").alias("id"), "least.bands"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links (a above b) of the pairs that are alike. A hub's text goes once to each PART of those to compare with it."""
        parts = pairs.groupBy(F.col("hub").alias("_hub")).agg(F.ceil(F.count("*") / PART).alias("parts"))
        placed = pairs.join(parts, F.col("hub") == F.col("_hub")).select("id", "hub", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        hubs = placed.select(F.col("hub").alias("id"), "hub", "part").distinct()
        texts = placed.unionByName(hubs).join(docs, F.col("id") == F.col("doc_id")).select("id", "hub", (F.col("id") == F.col("hub")).alias("first"), "text", "part")
        texts = texts.repartition("hub", "part").sortWithinPartitions("hub", "part", F.desc("first")).drop("part")
        links = texts.mapInArrow(_confirm(shingle, threshold), f"id {id_type}, hub {id_type}")
        return links.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"))

    pairs, members = _candidates(classes)
    found = components(confirmed(pairs))
    more = confirmed(_alike_prefixes(_apart(members, found), docs, shingle, threshold))
    found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    classes = classes.join(found, F.col("id") == F.col("node"), "left").select(*(F.col(k).alias(f"_{k}") for k in key), F.coalesce("component", "id").alias("group_id"))
    joined = rows.join(classes, [F.col(k) == F.col(f"_{k}") for k in key], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), same(F.col("doc_id"), component).alias("kept"))
