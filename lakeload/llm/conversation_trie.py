"""The trie of conversation prefixes: which conversations start alike, and how much text their shared starts save.

Each turn adds to a chained digest, so equal digests mean equal beginnings. A node is a distinct digest. Its table is
a minimal perfect hash: every digest gets a slot of its own, checked against the digest that holds the slot, and counts
are scattered into flat arrays by slot. Sums over subtrees go through the array of parent slots, deepest nodes first.

Subtrees of up to SUBTREE conversations are tabulated whole, many to a task. The nodes above them, which more
conversations share, are the crown. It has at most CROWN nodes, since the size of a subtree grows with the input beyond
that, and it gathers the sums of the subtrees below it. So no beginning is too common for one task. One conversation's
digests, 24 bytes a turn, pass through one task in order.

Turns without a number come first, and turns of equal number follow in the order of their content's digest. A null role
or text counts as empty, a repeated row is a further turn, and rows without a conversation id are left out. Without
conversations there are no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import words as W
from lakeload.llm.frames import settled

SUBTREE = 50_000
CROWN = 100_000
#: Turns that are tabulated at a time, unless one subtree has more.
BLOCK = 200_000
ROOT = bytes(16)
NO_ENDS = sha256(b"").hexdigest()

PATHS = "conv_id long, path binary, sizes array<long>"
PARTS = "top binary, above binary, parent_conv_id long, depth long, " + PATHS
COUNTS = "digest binary, parent binary, depth long, size long, conv_id long, n_convs long"
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, above binary"
)


def perfect_slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each row of an (n, 2) array, and their number: equal rows share one, and no slot stays empty.

    Rows are hashed into cells. A cell whose rows all equal the row that holds it becomes a slot; the rows of all other
    cells are hashed again in the next round.
    """
    slots, used, left = np.zeros(len(keys), np.int64), 0, np.arange(len(keys))
    seed = np.uint64(0)
    while len(left):
        cells = (W.mix(keys[left, 0] ^ W.mix(keys[left, 1] + seed)) % np.uint64(2 * len(left))).astype(np.int64)
        holder = np.zeros(2 * len(left), np.int64)
        holder[cells] = left
        clash = np.zeros(len(holder), bool)
        clash[cells[(keys[holder[cells]] != keys[left]).any(axis=1)]] = True
        placed = ~clash[cells]
        taken = np.zeros(len(holder), bool)
        taken[cells[placed]] = True
        slots[left[placed]] = used + (np.cumsum(taken) - 1)[cells[placed]]
        used += int(taken.sum())
        left, seed = left[~placed], seed + np.uint64(1)
    return slots, used


def add_up(parents: np.ndarray, depths: np.ndarray, *values: np.ndarray) -> None:
    """Add each node's values to its parent's, deepest nodes first. The top nodes' parent is -1."""
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[parents[level] >= 0]
        for value in values:
            np.add.at(value, parents[level], value[level])


@dataclass
class NodeTable:
    """The distinct nodes on some conversations' paths, as flat arrays by slot."""

    slots: np.ndarray
    #: The position, among all steps of the paths, of one that leads to the node: the first.
    steps: np.ndarray
    #: Slots; -1 where the path starts.
    parents: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray
    convs: np.ndarray
    n_convs: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, bounds: np.ndarray, first_depths: np.ndarray, sizes: np.ndarray, convs: np.ndarray) -> NodeTable:
        """Path r has the steps from bounds[r] up to bounds[r + 1]; a node's conversation is that of its first step."""
        slots, count = perfect_slots(keys)
        lengths = np.diff(bounds)
        inner = np.ones(len(slots), bool)
        inner[bounds[:-1][lengths > 0]] = False
        before = np.where(inner, np.append(-1, slots[:-1]), -1) if len(slots) else slots
        steps = np.zeros(count, np.int64)
        steps[slots[::-1]] = np.arange(len(slots))[::-1]
        depths = np.repeat(first_depths - bounds[:-1], lengths) + np.arange(len(slots))
        owners = np.repeat(convs, lengths)
        return cls(slots, steps, before[steps], depths[steps], sizes[steps], owners[steps], np.bincount(slots, minlength=count))


def _read_paths(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    joined, offsets = W.utf8(batch.column("path"))
    convs = batch.column("conv_id").to_numpy(zero_copy_only=False)
    return joined.view(np.uint64).reshape(-1, 2), offsets // 16, batch.column("sizes").flatten().to_numpy(), convs


def _binaries(keys: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary())


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's chained digests and text sizes, from its turns in order."""
    done: list[tuple] = []
    current, node, path, sizes, held = None, ROOT, [], [], 0

    def flush() -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.list_(pa.int64())), strict=True)], ["conv_id", "path", "sizes"])

    for batch in batches:
        for conv, digest, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conv != current:
                if current is not None:
                    done.append((current, b"".join(path), sizes))
                    held += len(path) + 1
                current, node, path, sizes = conv, ROOT, [], []
                if held >= BLOCK:
                    yield flush()
                    done, held = [], 0
            if digest is not None:
                node = blake2b(node + digest, digest_size=16).digest()
                path.append(node)
                sizes.append(size)
    if current is not None:
        done.append((current, b"".join(path), sizes))
        yield flush()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a batch's conversations pass each node."""
    for batch in batches:
        keys, bounds, sizes, convs = _read_paths(batch)
        t = NodeTable.of(keys, bounds, np.ones(len(convs), np.int64), sizes, convs)
        smallest = np.full(len(t.steps), np.iinfo(np.int64).max)
        np.minimum.at(smallest, t.slots, np.repeat(convs, np.diff(bounds)))
        own = keys[t.steps]
        parents = np.where((t.parents >= 0)[:, None], own[t.parents], np.uint64(0)) if len(own) else own
        yield pa.RecordBatch.from_arrays(
            [_binaries(own), _binaries(parents), *map(pa.array, (t.depths, t.sizes, smallest, t.n_convs))], [x.split()[0] for x in COUNTS.split(", ")]
        )


def _leave_crown(crown):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each path where it leaves the crown; top is null if it ends there."""
        known = crown.value
        for batch in batches:
            rows = []
            for conv, path, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                above, k = ROOT, 0
                while k < len(sizes) and (node := path[16 * k : 16 * k + 16]) in known:
                    above, k = node, k + 1
                rows.append((path[16 * k : 16 * k + 16] or None, above, known[above], k + 1, conv, path[16 * k :], sizes[k:]))
            types = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [x.split()[0] for x in PARTS.split(", ")])

    return run


def _tabulate(batch: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of some whole subtrees. Each subtree's conversations come in the order of their ids."""
    keys, bounds, sizes, convs = _read_paths(batch)
    t = NodeTable.of(keys, bounds, batch.column("depth").to_numpy(), sizes, convs)
    children = np.bincount(t.parents[t.parents >= 0], minlength=len(t.steps))
    leaves, saved = (children == 0).astype(np.int64), (t.n_convs - 1) * t.sizes
    add_up(t.parents, t.depths, leaves, saved)
    last = t.slots[bounds[1:] - 1]
    order = np.argsort(last, kind="stable")
    ends = np.full(len(t.steps), NO_ENDS, object)
    for group in np.split(order, np.flatnonzero(np.diff(last[order])) + 1):
        ends[last[group[0]]] = sha256(",".join(map(str, convs[group].tolist())).encode()).hexdigest()
    path = np.searchsorted(bounds, t.steps, "right") - 1  # the path of each node's first step
    top = t.parents < 0
    above = pa.array(np.where(top, path, 0), mask=~top)
    parent_convs = np.where(top, batch.column("parent_conv_id").to_numpy()[path], t.convs[t.parents])
    values = [t.convs, t.depths, parent_convs, t.n_convs, children, leaves, saved]
    return pa.RecordBatch.from_arrays([*map(pa.array, values), pa.array(ends, pa.string()), batch.column("above").take(above)], [x.split()[0] for x in NODES.split(", ")])


def _tabulate_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tabulate about BLOCK turns at a time. Rows come in the order of their subtree's top."""
    held, turns = [], 0
    for batch in filter(len, batches):
        tops = batch.column("top")
        if turns >= BLOCK:  # the block ends with its last subtree
            same = np.flatnonzero(np.array(tops.to_pylist(), object) != held[-1].column("top")[-1].as_py())
            end = int(same[0]) if len(same) else len(batch)
            held.append(batch.slice(0, end))
            if end == len(batch):
                continue
            yield _tabulate(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
            batch, held, turns = batch.slice(end), [], 0
        held.append(batch)
        turns += len(batch.column("sizes").flatten())
    if held:
        yield _tabulate(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each crown node, the digest of the ids of the conversations that end there. Rows come in that order."""
    node, running = None, sha256()
    done: list[tuple] = []
    for batch in batches:
        nodes = np.array(batch.column(0).to_pylist(), object)
        convs = batch.column(1).to_pylist()
        cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(convs)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            ids = ",".join(map(str, convs[start:end])).encode()
            if nodes[start] == node:
                running.update(b"," + ids)
                continue
            if node is not None:
                done.append((node, running.hexdigest()))
            node, running = nodes[start], sha256(ids)
    if node is not None:
        done.append((node, running.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.binary(), pa.string()), strict=True)], ["digest", "ends_sha256"])


def _crown_rows(crown: dict, n_convs: int, smallest: int, below: dict) -> list[tuple]:
    """The crown's nodes, with the sums of the subtrees below them."""
    index = {digest: k for k, digest in enumerate([ROOT, *crown])}
    nodes = [(ROOT, None, 0, 0, smallest, n_convs), *crown.values()]
    parents = np.array([-1, *(index[row[1]] for row in nodes[1:])])
    depths, sizes, convs, counts = (np.array([row[k] for row in nodes], np.int64) for k in (2, 3, 4, 5))
    children, leaves, saved = (np.array([below.get(digest, (0, 0, 0))[k] for digest in index], np.int64) for k in range(3))
    children += np.bincount(parents[1:], minlength=len(nodes))
    leaves[children == 0] = 1
    saved += (counts - 1) * sizes
    add_up(parents, depths, leaves, saved)
    parent_convs = [None, *convs[parents[1:]].tolist()]
    return list(zip(index, convs.tolist(), depths.tolist(), parent_convs, counts.tolist(), children.tolist(), leaves.tolist(), saved.tolist(), strict=True))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree: int = SUBTREE) -> DataFrame:
    """One row for each distinct beginning of the conversations in turns (conv_id, turn, role, text).

    conversations may name further ones by conv_id, which count even if they have no turns. The columns: conv_id, the
    smallest id that begins so; depth in turns; parent_conv_id, that of the beginning one turn shorter; n_convs;
    n_children; n_leaves, the longest beginnings that continue it; saved_tokens, the UTF-8 bytes of text that storing
    every shared turn once saves from here on; ends_sha256, a digest of the ids of conversations that end here.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    steps = turns.select("conv_id", "turn", content.alias("content"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = steps.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
    paths = settled(ordered.select("conv_id", "content", "size").mapInArrow(_follow, PATHS))

    n_convs, smallest, n_steps = paths.agg(F.count("*"), F.min("conv_id"), F.sum(F.size("sizes"))).first()
    if not n_convs:
        return spark.createDataFrame([], NODES).drop("above")
    limit = max(subtree, n_steps // CROWN)
    firsts = [F.any_value(c).alias(c) for c in ("parent", "depth", "size")]
    counts = paths.mapInArrow(_count, COUNTS).groupBy("digest").agg(*firsts, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    crown = {bytes(row.digest): tuple(row) for row in counts.where(F.col("n_convs") > limit).collect()}
    crown = {digest: (digest, bytes(row[1]), *row[2:]) for digest, row in crown.items()}

    known = spark.sparkContext.broadcast({ROOT: smallest} | {digest: row[4] for digest, row in crown.items()})
    parts = paths.mapInArrow(_leave_crown(known), PARTS)
    subtrees = parts.where("top is not null").repartition("top").sortWithinPartitions("top", "conv_id")
    nodes = settled(subtrees.mapInArrow(_tabulate_subtrees, NODES))
    sums = nodes.where("above is not null").groupBy("above").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens"))
    below = {bytes(row[0]): tuple(row)[1:] for row in sums.collect()}

    rows = _crown_rows(crown, n_convs, smallest, below)
    top = spark.createDataFrame(rows, "digest binary, " + NODES.replace(", ends_sha256 string, above binary", ""))
    ends = parts.where("top is null").select("above", "conv_id").repartition("above").sortWithinPartitions("above", "conv_id")
    top = top.join(ends.mapInArrow(_hash_ends, "digest binary, ends_sha256 string"), "digest", "left")
    return nodes.drop("above").unionByName(top.drop("digest").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
