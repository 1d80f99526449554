"""Remove text that a suffix sort finds at an earlier place of the corpus.

Suffixes are compared by their longest common extension, which prefix polynomial hashes
and a binary search find in a logarithmic number of steps. Mergesort puts equal suffixes
next to each other, oldest first; neighbours that agree over the full length by hash are
compared byte by byte before anything is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.blocks import PrefixHash, byte_tokens
from pricewatch.llm.repeats import LEAD_BITS, NO_ID, covered, repeated_windows, unpack
from pricewatch.session import read_table

_CHECKED = 1 << 16


class SuffixOrder:
    """Compare and sort suffixes of one byte array by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.hashes = PrefixHash(byte_tokens(data))

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes x and y, by binary search."""
        known = np.zeros(len(x), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            longer = known + step
            fits = longer <= self.length
            end = np.where(fits, longer, known)
            same = fits & (self.hashes.raw(x + known, x + end) == self.hashes.raw(y + known, y + end))
            known[same] = longer[same]
            step >>= 1
        return known

    def less(self, x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        same = self.common(x, y)
        end = same == self.length
        at = np.where(end, 0, same)
        return np.where(end, or_equal, self.data[x + at] < self.data[y + at])

    def sort(self, suffixes: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Stable mergesort within segments, which are numbered and contiguous.

        All runs of a level merge at once: an element moves by its rank in the
        neighbouring run, which a binary search with hashed comparisons finds.
        """
        begin = np.searchsorted(segment, segment, "left")
        size = np.searchsorted(segment, segment, "right") - begin
        suffixes, run = suffixes.copy(), 1
        while len(active := np.flatnonzero(size > run)):
            x, base = suffixes[active], begin[active]
            local = active - base
            number = local // run
            low = (number ^ 1) * run
            from_left = number % 2 == 0
            partner = np.minimum(low, size[active])
            low, high = partner.copy(), np.minimum(partner + run, size[active])
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self.less(suffixes[base[open_] + middle], x[open_], ~from_left[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            suffixes[base + (number & ~1) * run + local % run + low - partner] = x
            run *= 2
        return suffixes

    def equal(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Hash agreement over the full length, confirmed on the bytes."""
        same = self.common(x, y) == self.length
        span, rows = np.arange(self.length), np.flatnonzero(same)
        for part in np.array_split(rows, len(rows) * self.length // (_CHECKED * 16) + 1):
            same[part] = (self.data[x[part, None] + span] == self.data[y[part, None] + span]).all(axis=1)
        return same


def earlier_windows(length: int):
    """Solver for contested passages: sort their suffixes, mark all but the first of equals."""
    def solve(anchor, ids, marks, place, pieces):
        _, lead, count = unpack(place)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offset = np.cumsum([0] + [len(p) for p in pieces])[:-1]
        row = np.repeat(np.arange(len(pieces)), count)
        window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        # Equal windows lie equally far before their anchor: each distance sorts apart.
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        slot = (np.cumsum(new)[row] << (LEAD_BITS + 1)) | (lead[row] - window + (1 << LEAD_BITS))
        order = np.argsort(slot, kind="stable")
        row, window, slot = row[order], window[order], slot[order]
        suffix = offset[row] + window
        tool = SuffixOrder(data, length)
        found = tool.sort(suffix, slot)
        position = np.empty(len(data), np.int64)
        position[suffix] = np.arange(len(suffix))
        index = position[found]
        after = np.flatnonzero(slot[1:] == slot[:-1]) + 1
        later = np.zeros(len(found), bool)
        later[after] = tool.equal(found[after - 1], found[after])
        # A repeated row of the table is the same place, not a later one.
        first = np.maximum.accumulate(np.where(later, 0, np.arange(len(found))))
        a, b = row[index], row[index[first]]
        later &= (ids[a] != ids[b]) | (marks[a] != marks[b]) | (place[a] != place[b])
        a, w = a[later], window[index[later]]
        return a, w, np.ones(len(a), np.int64)
    return solve


def _drop(length: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, kept, spans = batch.column(2), [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                ranges = []
                if places[i].is_valid:
                    start, end = covered(places[i].values.to_numpy(), length)
                    ranges = list(zip(start.tolist(), end.tolist()))
                edges = [0, *(x for r in ranges for x in r), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in ranges])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in kept], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "n_kept", "kept", "spans"])
    return drop


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove each byte that a ``length``-byte string covers which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one;
    overlapping strings count, and all are judged on the texts as they came. Returns one
    row per input row: the id, ``kept`` (the remaining bytes, joined), ``n_kept`` (their
    number) and ``spans`` (the maximal removed byte ranges, ends exclusive). Other input
    columns are not returned, so none can clash. A null or empty text keeps zero bytes and
    has no spans; a null id counts as the smallest; rows that repeat both id and text are
    one document and do not remove each other, other rows of one id are ordered by a hash of
    their text; a text of any length is searched as a whole by one task, which needs some 65
    times its size; an empty table gives an empty one.
    """
    keyed = docs.select(F.coalesce(F.col(id_column), F.lit(NO_ID)).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = repeated_windows(keyed, length, gram=2 * length // 5, solve=earlier_windows(length))
    kept = found.mapInArrow(_drop(length), "id long, n_kept long, kept binary, "
                            "spans array<struct<start:long,end:long>>")
    return kept.select(F.nullif(F.col("id"), F.lit(NO_ID)).alias(id_column), "n_kept", "kept", "spans")


def repeated_bytes_removed(spark, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats of 100 bytes, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.col("n_kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
