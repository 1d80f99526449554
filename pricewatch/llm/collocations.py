"""Mine the phrases of each language whose words occur together far more than apart.

1. Texts are cut into pieces at punctuation and into words. Each task packs its words into
   shards: the shard's own word list, and its text as numbers into that list.
2. The word lists give every word's count. A phrase is at most as frequent as its words, so
   only frequent words get a number and phrases of others are left out without loss.
3. Each shard counts its phrases of two to four words in counting quotient filters. A phrase
   is one number, its packed word numbers. An invertible permutation spreads it evenly over all
   numbers; its upper bits choose filter and slot (the quotient), and the rest (the remainder)
   is stored in full. So a filter is compact, counts without error and can be turned back into
   phrases.
4. Filters of the same number range merge across shards. However frequent a phrase is, each
   shard sends it once.

The scores follow from the merged counts by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.llm.blocks import blocks, mix, words
from pricewatch.operators.sequence import sequential_ids
from pricewatch.session import materialize, read_table

LONGEST = 4
SHARD_WORDS = 1 << 21
#: Phrase counts that one merge takes on average, over all shards.
MERGED_COUNTS = 1 << 21
#: Words whose phrases a task numbers at once, and the upper bits by which it deals them into parts.
BLOCK_WORDS, PART_BITS = 1 << 17, 3
#: Rows of a word list that a task hands over at once.
LISTED_ROWS = 1 << 16
UNKNOWN = "und"

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A"):ord("Z") + 1] += 32

_SHARD = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("local", pa.int32()),
                    ("n", pa.int64()), ("text", pa.binary())])
_FILTER = pa.schema([("range", pa.int64()), ("quotient", pa.int32()), ("used", pa.int32()), ("runs", pa.binary()),
                     ("remainders", pa.binary()), ("counts", pa.binary())])
_PHRASE = pa.schema([("ids", pa.list_(pa.int64())), ("n", pa.int64())])


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """Runs of rows: first, end, their words, the words of each row, and which words start a piece."""
    for row, end, data, offsets in blocks(column, 1 << 18):
        data = _SMALL[data]
        start, stop, first = words(data, offsets, _GAP)
        breaks = np.cumsum(_BREAK[data])
        new = np.ones(len(start), bool)
        new[1:] = breaks[start[1:]] != breaks[start[:-1]]
        new[first[:-1][first[:-1] < len(start)]] = True
        ends = np.concatenate([[0], np.cumsum(stop - start)])
        kept = data[~_GAP[data]]
        yield row, end, pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(kept)]), \
            np.diff(first), new


def pack_text(local: np.ndarray, new: np.ndarray) -> bytes:
    """Word numbers and piece starts; all lowest bytes come first, so that the empty highest ones compress."""
    text = local.astype("<u4")
    text <<= 1
    text |= new
    return text.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_text(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    text = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return text >> 1, (text & 1).astype(bool)


def _distinct(parts: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Distinct values, and each value's place among them; takes the values out of ``parts``."""
    coded = pa.chunked_array(parts).dictionary_encode()
    parts.clear()
    return coded.chunk(0).dictionary, np.concatenate([part.indices.to_numpy() for part in coded.chunks])


def _shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[pa.RecordBatch]:
    """Pack texts (columns: lang, text) into shards: one row per distinct word, and one with the text."""
    number, langs = TaskContext.get().partitionId() << 32, {}
    found, owners, starts, size = [], [], [], 0

    def shard() -> Iterator[pa.RecordBatch]:
        names = pa.array(list(langs))
        known, code = _distinct(found)
        code = code.astype(np.int64)
        code *= len(names)
        code += np.concatenate(owners)
        owners.clear()
        pairs, local = _distinct([pa.array(code)])
        del code
        n = np.bincount(local)
        often = np.argsort(-n, kind="stable")  # frequent words get small numbers, which take little room
        place = np.empty(len(often), np.uint32)
        place[often] = np.arange(len(often))
        text = pack_text(place[local], np.concatenate(starts))
        starts.clear()
        del local, place
        yield pa.RecordBatch.from_pylist([{"shard": number, "text": text}], _SHARD)
        del text
        for first in range(0, len(often), LISTED_ROWS):
            at = often[first:first + LISTED_ROWS]
            pair, count = pairs.to_numpy()[at], len(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, number)), names.take(pa.array(pair % len(names))),
                 known.take(pa.array(pair // len(names))).cast(pa.binary()).cast(pa.string()),
                 pa.array(np.arange(first, first + count, dtype=np.int32)), pa.array(n[at]), pa.nulls(count, pa.binary())],
                schema=_SHARD)

    for batch in batches:
        of_row = np.array([langs.setdefault(lang, len(langs)) for lang in batch.column(0).to_pylist()], np.int32)
        for row, end, own, per_row, new in _pieces(batch.column(1)):
            found.append(own)
            owners.append(np.repeat(of_row[row:end], per_row))
            starts.append(new)
            size += len(new)
            if size >= shard_words:
                yield from shard()
                size, number = 0, number + 1
    if size:
        yield from shard()


class Permutation:
    """Spread packed phrases over all numbers of ``4 * bits`` bits, and back.

    A number is two halves of ``2 * bits`` bits, of two word numbers each. Every round mixes
    one half into the other, which the same round undoes.
    """

    def __init__(self, bits: int):
        self.bits, self.half = np.uint64(bits), 2 * bits
        self.mask = np.uint64((1 << self.half) - 1)

    def _rounds(self, a: np.ndarray, b: np.ndarray, order) -> tuple[np.ndarray, np.ndarray]:
        for k in order:
            a, b = (a ^ (mix(b + np.uint64(k)) & self.mask), b) if k % 2 else (a, b ^ (mix(a + np.uint64(k)) & self.mask))
        return a, b

    def spread(self, phrase: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Upper 64 bits (or all) and the bits below them."""
        a, b = self._rounds(phrase[0] << self.bits | phrase[1], phrase[2] << self.bits | phrase[3], (1, 2, 3, 4))
        if self.half <= 32:
            return a << np.uint64(self.half) | b, np.zeros(len(b), np.uint64)
        low = np.uint64(2 * self.half - 64)
        return a << np.uint64(64 - self.half) | b >> low, b & ~(~np.uint64(0) << low)

    def restore(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        if self.half <= 32:
            a, b = high >> np.uint64(self.half), high & self.mask
        else:
            kept = np.uint64(2 * self.half - 64)
            a, b = high >> np.uint64(64 - self.half), (high << kept | low) & self.mask
        word = (np.uint64(1) << self.bits) - np.uint64(1)
        return [x for half in self._rounds(a, b, (4, 3, 2, 1)) for x in (half >> self.bits, half & word)]


def summed(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in order, with the sum of their counts."""
    order = np.argsort(high)
    ordered = high[order]
    same = np.flatnonzero(ordered[1:] == ordered[:-1])
    if (low[order[same + 1]] != low[order[same]]).any():
        order = np.lexsort((low, high))
        ordered = high[order]
    high, low = ordered, low[order]
    first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(high)])
    return high[first], low[first], np.add.reduceat(n[order], first) if len(first) else n


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64)


def pack_filter(high: np.ndarray, low: np.ndarray, n: np.ndarray, width: int) -> dict:
    """A counting quotient filter of distinct numbers in order, whose ``high`` part has ``width`` bits.

    The upper ``quotient`` bits are a slot's number, about one slot for each number; ``runs``
    holds how many numbers share each slot. The remainders follow in the same order, without
    the bytes that are zero in all of them.
    """
    quotient = min(len(n).bit_length(), width)
    rest = width - quotient
    bytes_ = np.column_stack([low, high & np.uint64((1 << rest) - 1)]).astype("<u8").view(np.uint8).reshape(-1, 16)
    used = [k for k in range(16) if bytes_[:, k].any()]
    runs = np.bincount((high >> np.uint64(rest)).astype(np.int64), minlength=1 << quotient)
    return {"quotient": quotient, "used": sum(1 << k for k in used), "runs": _packed(runs),
            "remainders": bytes_[:, used].tobytes(), "counts": _packed(n)}


def unpack_filter(row: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of a filter and their counts."""
    runs = _unpacked(row["runs"], 1 << row["quotient"])
    size = int(runs.sum())
    used = [k for k in range(16) if row["used"] >> k & 1]
    bytes_ = np.zeros((size, 16), np.uint8)
    bytes_[:, used] = np.frombuffer(row["remainders"], np.uint8).reshape(size, len(used))
    low, high = bytes_.view("<u8").T
    slots = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    return slots << np.uint64(width - row["quotient"]) | high, low, _unpacked(row["counts"], size)


def _phrases(ids: np.ndarray, new: np.ndarray, more: int, spread) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spread phrases of ``more`` + 1 frequent words (with an id above 0) within a piece, some at a time."""
    for start in range(0, len(ids) - more, BLOCK_WORDS):
        own, fresh = ids[start:start + BLOCK_WORDS + more], new[start:start + BLOCK_WORDS + more]
        good = own[:len(own) - more] > 0
        for k in range(1, more + 1):
            good &= ((own > 0) & ~fresh)[k:len(own) - more + k]
        at = np.flatnonzero(good)
        yield spread([own[at + k].astype(np.uint64) if k <= more else np.zeros(len(at), np.uint64) for k in range(LONGEST)])


def _count_shard(bits: int, range_bits: int):
    """Count a shard's phrases; takes its text and the numbers of its frequent words.

    Phrases are first dealt into parts by their upper bits, so that only one part at a time is
    sorted and counted.
    """
    spread, width = Permutation(bits).spread, min(64, 4 * bits) - range_bits
    part_bits = min(PART_BITS, range_bits)
    inside, below = np.uint64(width + range_bits - part_bits), np.min_scalar_type((1 << max(0, 4 * bits - 64)) - 1)

    def count(texts: pa.Table, numbers: pa.Table) -> pa.Table:
        filters = []
        for data in texts.column("text").to_pylist():
            local, new = unpack_text(data)
            number = np.zeros(int(local.max()) + 1, np.uint32)
            number[numbers.column("local").to_numpy()] = numbers.column("id").to_numpy()
            ids, parts = number[local], [[] for _ in range(1 << part_bits)]
            del local
            for more in range(1, LONGEST):
                for high, low in _phrases(ids, new, more, spread):
                    part = high >> inside if part_bits else np.zeros(len(high), np.uint64)
                    for k, found in enumerate(parts):
                        own = part == k
                        found.append((high[own], low[own].astype(below)))
            for k in range(len(parts)):
                high, low = (np.concatenate(x) for x in zip(*parts[k])) if parts[k] else (np.zeros(0, np.uint64),) * 2
                parts[k] = None
                high, low, n = summed(high, low.astype(np.uint64), np.ones(len(high), np.int64))
                first, last = (p << range_bits - part_bits for p in (k, k + 1))
                edges, own_filters = np.searchsorted(high, np.arange(first + 1, last, dtype=np.uint64) << np.uint64(width)), []
                for number_range, a, b in zip(range(first, last), [0, *edges], [*edges, len(high)]):
                    if a < b:
                        own = high[a:b] & np.uint64((1 << width) - 1)
                        own_filters.append({"range": number_range, **pack_filter(own, low[a:b], n[a:b], width)})
                filters.append(pa.Table.from_pylist(own_filters, _FILTER))
        return pa.concat_tables(filters) if filters else _FILTER.empty_table()
    return count


def _merge(bits: int, range_bits: int, least: int):
    """Merge all shards' filters of one range and give its frequent phrases."""
    restore, width = Permutation(bits).restore, min(64, 4 * bits) - range_bits

    def merge(filters: pa.Table) -> pa.Table:
        parts = [unpack_filter(row, width) for row in filters.to_pylist()]
        numbers = [np.concatenate(part) for part in zip(*parts)]
        parts.clear()
        high, low, n = summed(*numbers)
        often = n >= least
        top = np.uint64(filters.column("range")[0].as_py()) << np.uint64(width)
        ids = np.column_stack(restore(high[often] | top, low[often])).astype(np.int64)
        ends = np.arange(len(ids) + 1, dtype=np.int32) * LONGEST
        return pa.Table.from_arrays([pa.ListArray.from_arrays(ends, ids.ravel()), pa.array(n[often])], schema=_PHRASE)
    return merge


def phrase_counts(docs: DataFrame, least: int, lang_column: str = "lang", text_column: str = "text",
                  shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least`` times in a language, and its number of words.

    The first table has lang, words (array) and n, the second lang and total.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shards = materialize(texts.mapInArrow(lambda batches: _shards(batches, shard_words), "shard long, lang string, word string, local int, n long, text binary"),
                         "phrase-shards")
    listed = shards.where("word is not null").drop("text")
    totals = materialize(listed.groupBy("lang").agg(F.sum("n").alias("total")), "language-words")
    frequent = materialize(sequential_ids(listed.groupBy("lang", "word").agg(F.sum("n").alias("n"))
                                          .where(F.col("n") >= least), ["lang", "word"], "id"), "frequent-words")
    single = frequent.select("lang", F.array("word").alias("words"), "n")
    bits = max(12, frequent.count().bit_length())
    if bits > 32:
        raise ValueError("more than 4 billion frequent words: raise the least count")
    size = totals.agg(F.sum("total")).first()[0] or 0
    range_bits = min(20, (2 * size // MERGED_COUNTS).bit_length())

    numbers = listed.join(frequent.select("lang", "word", "id"), ["lang", "word"]) \
        .select(F.col("shard").alias("of_shard"), "local", "id")
    filters = (shards.where("text is not null").select("shard", "text").groupBy("shard").cogroup(numbers.groupBy("of_shard"))
               .applyInArrow(_count_shard(bits, range_bits), "range long, quotient int, used int, runs binary, "
                                                             "remainders binary, counts binary"))
    merged = materialize(filters.groupBy("range").applyInArrow(_merge(bits, range_bits, least), "ids array<long>, n long"),
                         "phrase-counts")
    named = (merged.select("ids", "n", F.posexplode("ids").alias("at", "id")).where("id > 0")
             .join(frequent.select("id", "lang", "word"), "id").groupBy("ids", "n", "lang")
             .agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")))
    return materialize(single.unionByName(named.select("lang", "words", "n")), "phrases"), totals


def collocations(docs: DataFrame, least: int = 30, first: int = 2000, lang_column: str = "lang",
                 text_column: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``first`` phrases of each language by how much more often their parts meet than occur.

    Texts are compared with A-Z in small letters. Phrases have two to four words, lie within a
    piece between punctuation marks or line ends, and occur ``least`` times (``a``; overlaps
    count). Cut in two, a phrase scores 2,000,000 a / (l + r), rounded down, where ``l`` and ``r``
    count its parts; the worst cut counts, the earliest of equals. Phrases that mostly (80%)
    occur inside one longer phrase are left out. Returns lang, ``rank``, ``phrase``, a, l, r,
    ``n`` (words of the language) and ``score``; equal scores go by a, then by phrase.
    A null language is ``und``; null and empty texts have no words; repeated rows count each
    time; other columns are not read, so none can clash; a text of any length is read as a
    whole by one task; an empty table gives an empty one.
    """
    counts, totals = phrase_counts(docs, least, lang_column, text_column, shard_words)
    joined = F.concat_ws(" ", "words")
    known = counts.select("lang", joined.alias("part"), F.col("n").alias("count"))
    phrases = counts.where(F.size("words") > 1).select("lang", joined.alias("phrase"), "words", F.col("n").alias("a"))

    size = F.size("words")
    cuts = (phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", 1, F.col("k"))).alias("left"),
                    F.concat_ws(" ", F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.withColumnsRenamed({"part": side, "count": name}), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    worst = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
             .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    spans = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(long).alias("long"))
                      for long in range(2, LONGEST) for at in range(1, LONGEST - long + 2)])
    inside = (phrases.select("lang", "words", "a", F.explode(spans).alias("span"))
              .where((F.col("span.long") < size) & (F.col("span.at") + F.col("span.long") - 1 <= size))
              .groupBy("lang", F.concat_ws(" ", F.slice("words", F.col("span.at"), F.col("span.long"))).alias("phrase"))
              .agg(F.max("a").alias("longer")))
    kept = worst.join(inside, ["lang", "phrase"], "left").where("longer is null or longer * 5 < a * 4")

    # Each part of a language first finds its own best phrases, so that no task ranks them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked.where(F.col("rank") <= first).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_collocations(spark, folder: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
