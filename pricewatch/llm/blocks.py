"""Documents as flat arrays, for vectorised text work inside Spark tasks.

An Arrow batch of texts already is one buffer of UTF-8 bytes with an offset per row.
The functions here slice it into blocks that fit the processor's cache and derive
words, hashes of any token range, and window passages from a block without a Python
loop over rows or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def blocks(column: pa.Array, budget: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole rows.

    A block holds at least one row and about ``budget`` bytes; a longer text is a
    block of its own. Null reads as empty. ``offsets`` has one entry more than rows.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, raw_offsets, raw = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(raw_offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + budget, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))


def byte_tokens(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte."""
    return _BYTE_CODES[data]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class PrefixHash:
    """Polynomial prefix hashes of a token array: any range hashes in constant time."""

    def __init__(self, tokens: np.ndarray):
        power, self.inverse = _power_tables(len(tokens) + 1)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * power[:-1], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal token ranges give equal values, wherever they start."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` tokens from each position that has as many."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words of a block, and each document's first word number.

    A word is a run of bytes outside ``gap`` that stays within its document.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def passages(hashes: PrefixHash, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut every document's windows into passages that equal windows share.

    Each window of ``window`` tokens picks its smallest ``gram``-token hash, the
    leftmost of equals, as its anchor; consecutive windows with the same anchor form a
    passage. Equal windows pick the same anchor at the same distance, so a window can
    only repeat in passages of the same anchor. Returns, per passage, the anchor's hash,
    the hash of all its tokens, its first window's start, the anchor's distance from
    there, and its number of windows.
    """
    n = int(offsets[-1]) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    grams = hashes.grams(gram)
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    least, size, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, window - gram + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[:size - span], least[span - size:])
    anchor = (least[:n] & low).astype(np.int64)
    step = np.zeros(n + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= window)
    step[offsets[long]] += 1
    step[offsets[long + 1] - window + 1] -= 1
    valid = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    fresh = np.ones(n + 1, bool)
    fresh[1:-1] = (anchor[1:] != anchor[:-1]) | ~valid[1:] | ~valid[:-1]
    start = np.flatnonzero(valid & fresh[:-1])
    end = np.flatnonzero(valid & fresh[1:]) + 1
    at = anchor[start]
    return grams[at], hashes.of(start, end + window - 1), start, at - start, end - start
