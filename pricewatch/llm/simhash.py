"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints meet where enough of their bit blocks are equal. Inside a meeting, a table of
Hamming distances to fixed pivot fingerprints rules most pairs out: two fingerprints within
``bits`` of each other differ by no more than that in their distance to any pivot. Survivors
are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.components import connected_components
from pricewatch.llm.groups import with_group
from pricewatch.session import materialize, read_table

SEED = 42
PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 16, np.uint64)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of all word shingles, repeats included."""
    joined = b" ".join(text.lower().split())  # bytes: only A-Z and ASCII blanks are touched
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    if len(starts) > shingle:
        parts = map(joined.__getitem__, map(slice, starts[:len(starts) - shingle + 1], ends[shingle - 1:]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["id", "print"])
    return run


def group_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one meeting as all close pairs would.

    Each fingerprint is visited once and compared with those not yet reached, so a large
    group of close copies gives one link per member, not one per pair.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.abs(table[left] - table[x]).max(axis=1) <= bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[x]) <= bits
            links += [(x, y) for y in left[near].tolist()]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _links(bits: int):
    """Rows arrive sorted by meeting; a meeting that a batch cuts is finished with the next."""
    def found(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        links = [(prints[a + x], prints[a + y]) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1
                 for x, y in group_links(prints[a:b].view(np.uint64), bits)]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            held = rows[:, cut:]
            yield found(*rows[:, :cut])
        yield found(*held)
    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents that a chain of fingerprints within ``bits`` bits connects.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Other input columns are not returned,
    so none can clash. Words are split at blanks, with A-Z in lower case; a text with fewer
    words than a shingle is one shingle; a null, empty or blank text has fingerprint zero.
    Repeated rows fall in one group; a null id is never a group's name unless the group has
    no other; an empty table gives an empty one.
    """
    prints = materialize(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                         .mapInArrow(_fingerprints(shingle), "id long, print long"), "fingerprints")
    firsts = materialize(prints.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("size")), "distinct-prints")
    # Of 2 * bits blocks, at least bits stay equal between fingerprints within that distance.
    edges = [round(64 * k / (2 * bits)) for k in range(2 * bits + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, bits)]
    meetings = firsts.select(F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for k, m in enumerate(masks)
    ))).alias("key"), "print")
    links = meetings.repartition("key").sortWithinPartitions("key").mapInArrow(_links(bits), "node long, root long")
    linked = firsts.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("root", F.coalesce("root", "print"))
    named = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    members = materialize(linked.join(named, "root").select("print", "component_id", "size"), "grouped-prints")
    return with_group(prints, members, "print", "size").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Per document: fingerprint over three-word shingles and its group at three bits or fewer."""
    return near_duplicates(read_table(spark, folder, "documents"))
