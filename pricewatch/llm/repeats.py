"""Find every window of text that also occurs at an earlier place of a corpus.

Comparing all windows would move the corpus many times over. Instead documents are cut
into passages (see ``blocks.passages``) whose windows can only repeat in passages with
the same anchor:

1. Passages meet by anchor, as four numbers each. A passage whose whole content starts
   earlier is repeated; an anchor that occurs once is dropped.
2. What is left are contested passages: equal anchors, different surroundings. Only their
   text is fetched, meets by anchor, and a solver decides window by window.

Text that very many documents share must not meet in one task. Each task first settles
repeats among its own rows, so that it sends one row of a passage whatever the number of
copies; and an anchor with very many surroundings is split into its windows, which meet by
their content instead.

Places are ordered by document id, then by start. Nulls count as the smallest id. Rows
that share an id are told apart by a 64-bit hash of their text, their mark; rows that
share both are one document. Id and mark together are the key that rows meet by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.blocks import PrefixHash, blocks, byte_tokens, mix, passages, words
from pricewatch.session import materialize

#: A place packs, from its low bits: windows, distance to the anchor, start.
COUNT_BITS, LEAD_BITS, START_BITS = 15, 15, 31
#: Windows of more tokens could overflow a place.
LONGEST_WINDOW = 1 << 15
NO_ID = -(1 << 63)
#: Marks a place that is known to be repeated and only passes through a meeting.
SETTLED = -(1 << 63)
#: Anchors with more contested passages than this are split into windows.
CROWD = 1000

_PASSAGES = "anchor long, passage long, id long, mark long, place long"
_VERDICTS = "id long, mark long, place long, anchor long"
_PIECES = "anchor long, id long, mark long, place long, piece binary"

#: Takes anchors, ids, marks, places and texts of contested passages in that order; returns the row, first window and number of windows of each repeated run.
Solver = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list], tuple[np.ndarray, np.ndarray, np.ndarray]]


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, distance to the anchor and number of windows of places."""
    count = place & ((1 << COUNT_BITS) - 1)
    lead = (place >> COUNT_BITS) & ((1 << LEAD_BITS) - 1)
    return (place >> (COUNT_BITS + LEAD_BITS)) & ((1 << START_BITS) - 1), lead, count


def pack(start, lead, count):
    return ((start << LEAD_BITS | lead) << COUNT_BITS) | count


def _lone_key(ids, marks, place):
    """A key for rows that need no meeting: it spreads them evenly."""
    return mix((ids ^ marks ^ (place * 31)).view(np.uint64)).view(np.int64)


def _tokens(data: np.ndarray, offsets: np.ndarray, by_word: bool):
    """Token hashes, token offsets per document, and the byte range of each token."""
    if not by_word:
        return byte_tokens(data), offsets, None, None
    start, end, first = words(data, offsets)
    return PrefixHash(byte_tokens(data)).of(start, end), first, start, end


def _leads(groups: tuple, ids: np.ndarray, marks: np.ndarray, place: np.ndarray, across_documents: bool) -> tuple:
    """For rows sorted by groups, id, mark and place: where groups start, and what repeats."""
    new = np.ones(len(ids), bool)
    new[1:] = np.logical_or.reduce([g[1:] != g[:-1] for g in groups])
    firsts = np.flatnonzero(new)
    lead = firsts[np.cumsum(new) - 1]
    repeated = ids != ids[lead]
    if not across_documents:
        repeated |= (marks != marks[lead]) | (place != place[lead])
    return new, firsts, repeated


def _cut(by_word: bool, window: int, gram: int, across_documents: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
            found = []
            for row, _, data, offsets in blocks(batch.column(2)):
                tokens, first, _, _ = _tokens(data, offsets, by_word)
                anchor, passage, start, lead, count = passages(PrefixHash(tokens), first, window, gram)
                owner = np.searchsorted(first, start, "right") - 1
                place = pack(start - first[owner], lead, count)
                found.append((anchor.view(np.int64), passage.view(np.int64), ids[row + owner], marks[row + owner], place))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                order = np.lexsort(columns[::-1])
                anchor, passage, own, mark, place = (c[order] for c in columns)
                _, _, repeated = _leads((anchor, passage), own, mark, place, across_documents)
                anchor[repeated] = _lone_key(own[repeated], mark[repeated], place[repeated])
                place[repeated] |= SETTLED
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, passage, own, mark, place)],
                                                 ["anchor", "passage", "id", "mark", "place"])
    return cut


def _judge(across_documents: bool):
    """Verdicts on passages that arrive sorted by anchor, passage, id, mark and place.

    A repeated passage comes out with a null anchor, a contested one with its anchor.
    Only the first places of the last passage wait for the next batch.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sent, many = np.zeros((5, 0), np.int64), np.zeros(0, bool), False
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            sent = np.concatenate([sent, np.zeros(batch.num_rows, bool)])
            anchor, passage, ids, marks, place = rows
            new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            new_passage, firsts, repeated = _leads((anchor, passage), ids, marks, place, across_documents)
            repeated |= place < 0
            group = np.cumsum(new_anchor) - 1
            contested = np.add.reduceat(new_passage.astype(np.int64), np.flatnonzero(new_anchor)) > 1
            contested[0] |= many and bool(held.shape[1]) and anchor[0] == held[0, 0]
            out = (repeated | contested[group]) & ~sent
            keep = (np.arange(len(anchor)) >= firsts[-1]) & ~repeated
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[out]), pa.array(marks[out]), pa.array(place[out] & ~SETTLED),
                 pa.array(anchor[out], mask=repeated[out])], ["id", "mark", "place", "anchor"])
            held, sent, many = rows[:, keep], (sent | out)[keep], bool(contested[-1])
    return judge


def _split(passage: tuple, window: int, by_word: bool, across_documents: bool, seen: dict) -> Iterator[tuple]:
    """The windows of a crowded passage, keyed by content; ``seen`` has those of earlier rows."""
    _, own, mark, place, piece = passage
    start, lead, count = unpack(place)
    tokens = piece.split() if by_word else piece
    for k in range(count):
        text = b" ".join(tokens[k:k + window]) if by_word else tokens[k:k + window]
        at = pack(start + k, lead - k, 1)
        first = seen.setdefault(text, (own, mark, at))
        if first[0] != own or (not across_documents and first != (own, mark, at)):
            yield (own ^ mark ^ (at * 31)) & ((1 << 62) - 1), own, mark, at | SETTLED, None
        else:
            yield xxhash.xxh64_intdigest(text) - (1 << 63), own, mark, at, text


def _pieces(by_word: bool, window: int, across_documents: bool):
    """The text of each contested passage; columns: id, mark, text, found (place, anchor, crowded)."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)
            found, out, seen = batch.column(3), [], {}
            for row, end, data, offsets in blocks(texts):
                _, first, begins, ends = _tokens(data, offsets, True) if by_word else (None, offsets, None, None)
                raw = data.tobytes()
                for i in range(row, end):
                    at, named, crowded = (c.to_numpy(zero_copy_only=False) for c in found[i].values.flatten())
                    order = np.argsort(at)
                    at, named, crowded = at[order], named[order], crowded[order]
                    start, _, count = unpack(at)
                    start = start + first[i - row]
                    stop = start + count + window - 1
                    if by_word:
                        start, stop = begins[start], ends[stop - 1]
                    for anchor, place, s, e, many in zip(named.tolist(), at.tolist(), start.tolist(), stop.tolist(),
                                                         crowded.tolist()):
                        row_out = (anchor, ids[i], marks[i], place, raw[s:e])
                        out += _split(row_out, window, by_word, across_documents, seen) if many else [row_out]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.binary()))],
                    ["anchor", "id", "mark", "place", "piece"])
    return pieces


def _settle(solve: Solver):
    """Apply the solver to whole anchors, as many at a time as a batch brings."""
    def run(rows: pa.Table) -> pa.RecordBatch:
        done = pc.less(rows.column(3), 0)
        settled, rows = rows.filter(done), rows.filter(pc.invert(done))
        ids, marks, place = (settled.column(k).to_numpy() for k in range(1, 4))
        place = place & ~SETTLED
        if rows.num_rows:
            anchor, own, mark, at = (rows.column(k).to_numpy() for k in range(4))
            row, first, count = solve(anchor, own, mark, at, rows.column(4).to_pylist())
            start, _, _ = unpack(at[row])
            ids, marks = np.concatenate([ids, own[row]]), np.concatenate([marks, mark[row]])
            place = np.concatenate([place, pack(start + first, 0, count)])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(marks), pa.array(place), pa.nulls(len(ids), pa.int64())],
                                          ["id", "mark", "place", "anchor"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not rows.num_rows:
                continue
            anchor = rows.column(0).to_numpy()
            cut = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if anchor[0] != anchor[-1] else 0
            held = rows.slice(cut)
            if cut:
                yield run(rows.slice(0, cut))
        if held is not None:
            yield run(held)
    return settle


def repeated_windows(docs: DataFrame, window: int, gram: int, solve: Solver,
                     by_word: bool = False, across_documents: bool = False) -> DataFrame:
    """Join each text with its windows that start earlier: id, text, places.

    ``docs`` has columns id (long, no nulls) and text (string, no nulls). Windows are
    ``window`` bytes, or words; with ``across_documents`` only places in documents with
    a smaller id count as earlier. ``places`` is null where nothing repeats.
    """
    if window > LONGEST_WINDOW:
        raise ValueError(f"a window has at most {LONGEST_WINDOW} tokens")
    key = ["id", "mark"]
    docs = docs.select("id", F.xxhash64("text").alias("mark"), "text")
    verdicts = materialize(
        docs.mapInArrow(_cut(by_word, window, gram, across_documents), _PASSAGES)
        .repartition("anchor").sortWithinPartitions("anchor", "passage", *key, "place")
        .mapInArrow(_judge(across_documents), _VERDICTS), "repeat-verdicts")
    texts = docs.repartition(*key)
    contested = verdicts.where("anchor is not null")
    crowds = contested.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("many"))
    contested = (contested.join(crowds, "anchor", "left").groupBy(*key)
                 .agg(F.collect_set(F.struct("place", "anchor", F.coalesce("many", F.lit(False)).alias("crowded")))
                      .alias("found")))
    settled = (texts.join(contested, key).select(*key, "text", "found").sortWithinPartitions(*key)
               .mapInArrow(_pieces(by_word, window, across_documents), _PIECES)
               .repartition("anchor").sortWithinPartitions("anchor", *key, "place")
               .mapInArrow(_settle(solve), _VERDICTS))
    places = (verdicts.where("anchor is null").unionByName(settled)
              .groupBy(*key).agg(F.collect_set("place").alias("places")))
    return texts.join(places, key, "left").select("id", "text", "places")


def covered(places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal token ranges that the windows of a text's places cover."""
    start, _, count = unpack(places)
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + count + window - 1)[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])[:len(start)]
    last = np.concatenate([new[1:], [True]])[:len(start)]
    return start[new], end[last]
