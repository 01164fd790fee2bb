"""Words of whole texts as 64-bit hashes, computed for many rows at once on their UTF-8 bytes.

A word is a maximal run of characters other than the six ASCII white-space characters.
Memory is a small multiple of the longest text, or of SLICE_BYTES if all texts are shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[_IS_SPACE] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Word hashes of some rows. Row r has the words from bounds[r] up to bounds[r + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    #: Byte position of each word in the rows' joined bytes.
    starts: np.ndarray
    #: For lines: how many words each has.
    sizes: np.ndarray | None = None

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' UTF-8 bytes, joined, and the len + 1 positions where they start and end. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    joined = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return joined, offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about SLICE_BYTES: (first row, joined bytes, row positions in them)."""
    joined, offsets = utf8(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, joined[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(joined: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Hash every word of the rows. fold_case: A-Z count as a-z."""
    rows = len(offsets) - 1
    if not len(joined):
        return Words(np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64), np.zeros(0, np.int64))
    inside = ~_IS_SPACE[joined]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64), starts)
    up, down = powers(len(joined))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[joined]
    values *= up
    return Words(mix(np.add.reduceat(values, starts) * down[starts]), np.searchsorted(starts, offsets), starts)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each run of `length` neighbouring hashes; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n])


def whole_runs(bounds: np.ndarray, n: int, length: int) -> np.ndarray:
    """Of the n runs that hash_runs gives, mark those that lie in one row."""
    whole = np.ones(max(n, 0), bool)
    for back in range(1, length):
        cut = bounds[1:-1] - back
        whole[cut[(cut >= 0) & (cut < n)]] = False
    return whole


def part_mask(joined: np.ndarray, offsets: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Mark the bytes of the chosen parts; a part goes from its start to the next part or the end of its row."""
    cuts = np.union1d(starts, offsets[:-1][offsets[:-1] < len(joined)])
    marked = np.zeros(len(cuts), bool)
    marked[np.searchsorted(cuts, starts)] = chosen
    return np.repeat(marked, np.diff(np.append(cuts, len(joined))))


def text_array(joined: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The rows' texts, made of the bytes to keep."""
    ends = np.append(0, np.cumsum(keep))[offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(joined[keep])]).cast(pa.string())


def hash_lines(joined: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every line that has a word, by its words without regard to A-Z case and white space."""
    found = hash_words(joined, offsets, fold_case=True)
    breaks = np.flatnonzero(joined == 0x0A) + 1
    lines = np.union1d(breaks[breaks < len(joined)], offsets[:-1][offsets[:-1] < len(joined)])
    if not len(found.hashes):
        return Words(found.hashes, found.bounds, found.starts, np.zeros(0, np.int64))
    line = np.searchsorted(lines, found.starts, "right") - 1
    firsts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    up, down = powers(len(found.hashes))
    hashes = mix(np.add.reduceat(found.hashes * up, firsts) * down[firsts])
    starts = lines[line[firsts]]
    return Words(hashes, np.searchsorted(starts, offsets), starts, np.diff(np.append(firsts, len(found.hashes))))
