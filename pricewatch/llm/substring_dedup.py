"""Remove long word sequences that documents with smaller ids already have.

Contested passages of one anchor form a reference shard. A suffix automaton grows over the
shard in document order; each document's words first stream through it for matching
statistics (the longest match that ends at each word), and every stretch in which the
match reaches the threshold is a maximal repeated span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.repeats import NO_ID, covered, repeated_windows
from pricewatch.session import read_table


class SuffixAutomaton:
    """All factors of the word sequences added so far."""

    def __init__(self):
        self.next, self.link, self.length, self.last = [{}], [-1], [0], 0

    def add(self, sequence: list) -> None:
        for word in [*sequence, object()]:  # a unique end keeps sequences apart
            self._extend(word)

    def _extend(self, word) -> None:
        follow, link, length = self.next, self.link, self.length
        state, new = self.last, len(follow)
        follow.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            target = follow[state][word]
            if length[target] != length[state] + 1:
                clone = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and follow[state].get(word) == target:
                    follow[state][word] = clone
                    state = link[state]
                link[target] = clone
                target = clone
            link[new] = target
        self.last = new

    def matches(self, sequence: list) -> Iterator[int]:
        """Length of the longest known factor that ends at each word."""
        state = size = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield size


def matching_windows(length: int):
    """Solver for contested passages: stream each document through the shard before it."""
    def solve(anchor, ids, marks, place, pieces):
        out, row, total = [], 0, len(pieces)
        while row < total:
            end = row
            while end < total and anchor[end] == anchor[row]:
                end += 1
            shard = SuffixAutomaton()
            while row < end:
                same = row
                while same < end and ids[same] == ids[row]:
                    same += 1
                sequences = [pieces[k].split() for k in range(row, same)]
                if len(shard.next) > 1:
                    for k, sequence in enumerate(sequences, row):
                        out += [(k, i - length + 1) for i, n in enumerate(shard.matches(sequence)) if n >= length]
                if same < end:
                    for sequence in sequences:
                        shard.add(sequence)
                row = same
        found = np.array(out, np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1], np.ones(len(found), np.int64)
    return solve


def _drop(length: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, kept, spans, counts = batch.column(2), [], [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                sequence, ranges = text.split(), []
                if places[i].is_valid:
                    start, end = covered(places[i].values.to_numpy(), length)
                    ranges = list(zip(start.tolist(), end.tolist()))
                counts.append(len(sequence))
                edges = [0, *(x for r in ranges for x in r), len(sequence)]
                kept.append(b" ".join([w for a, b in zip(edges[::2], edges[1::2]) for w in sequence[a:b]]))
                spans.append([{"start": a, "end": b} for a, b in ranges])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "n_words", "kept", "spans"])
    return drop


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove each word in a run of ``length`` words that a document with a smaller id has.

    Words are what blanks (space, tab to carriage return) separate, unchanged; runs are
    judged on the texts as they came. Returns one row per input row: the id, ``n_words``,
    ``kept`` (the remaining words, joined by one space) and ``spans`` (the maximal removed
    word ranges, ends exclusive). Other input columns are not returned, so none can clash.
    A null or blank text has no words; a null id counts as the smallest; rows with the same
    id never remove each other; a text of any length is searched as a whole by one task; an
    empty table gives an empty one.
    """
    keyed = docs.select(F.coalesce(F.col(id_column), F.lit(NO_ID)).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = repeated_windows(keyed, length, gram=2 * length // 5, solve=matching_windows(length),
                             by_word=True, across_documents=True)
    kept = found.mapInArrow(_drop(length), "id long, n_words long, kept string, "
                            "spans array<struct<start:long,end:long>>")
    return kept.select(F.nullif(F.col("id"), F.lit(NO_ID)).alias(id_column), "n_words", "kept", "spans")


def repeated_passages_removed(spark, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats of 50-word runs, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
