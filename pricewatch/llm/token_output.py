"""Write token ids in a grammar-compressed format and read them back.

Documents are tokenized in id order and packed into shards. Within a shard, Re-Pair replaces
frequent pairs of ids by new symbols, round after round. A shard is one row of a Parquet table:
its document ids and lengths, the rules with the number of ids each expands to, and the
remaining symbols. With these lengths any range of ids decodes without the rest of its shard.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricewatch.llm.running import running_total
from pricewatch.session import fresh_path, read_table

SHARD_IDS = 1 << 20
ROUND_RULES, LEAST_COUNT = 4096, 8
#: Distinct words whose ids a task remembers at most, and their longest.
CACHE, CACHED_LENGTH = 1_000_000, 64

#: Small Latin letters; words of these and of ASCII signs but the apostrophe break where letters end.
_LETTERS = "a-zß-öø-ɏ"
_PLAIN = re.compile(f"[{_LETTERS}]+")
_BREAKING = re.compile(f"[\\x00-&(-\\x7F{_LETTERS}]+")
_PIECES = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}]+")
_TRIAL = "The CAT's 42nd nap:\n  Straße, DÉJÀ-vu... naïve_x ΣΑΣ"
_SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("rules", pa.list_(pa.int32())),
                    ("expansions", pa.list_(pa.int32())), ("symbols", pa.binary())])
SHARD_SCHEMA = ("part int, shard int, doc_ids array<long>, lengths array<long>, rules array<int>, "
                "expansions array<int>, symbols binary")


class WordEncoder(dict):
    """Encode texts word by word, remembering the ids of words.

    This serves tokenizers that ignore case, drop white space and join bytes within runs of
    letters. Others are told by a trial text; they encode whole texts, as do texts that
    contain a special token in any case, or letters that only compose with their marks once
    they are small.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = True
        self.by_word = self.encode(_TRIAL).tobytes() == self._whole(_TRIAL)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def __missing__(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            letters = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        elif _BREAKING.fullmatch(word) and len(pieces := _PIECES.findall(word)) > 1:
            ids = b"".join([self[piece] for piece in pieces])
        else:
            ids = self._whole(word)
        if len(self) < CACHE and len(word) <= CACHED_LENGTH:  # what came first is what comes often
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        small = text.replace("Σ", "σ").lower()  # lower() alone writes a last sigma differently
        if not self.by_word or not unicodedata.is_normalized("NFC", small) or any(t in small for t in self.special):
            return np.frombuffer(self._whole(text), np.uint32)
        return np.frombuffer(b"".join(map(self.__getitem__, small.replace("\n", " ").split(" "))), np.uint32)


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words are remembered between them."""
    return WordEncoder(path)


def compress(ids: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair in rounds: returns symbols, and rules as rows of two symbols.

    Rule k stands for symbol ``first`` + k. Each round replaces its most frequent pairs at
    once, until no pair occurs ``LEAST_COUNT`` times. Where two of them overlap the more
    frequent one is replaced, so that copies of a passage turn into the same symbols.
    """
    slot = lambda pair: ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    rules, symbols = [], ids.astype(np.uint64)
    # Only pairs at these places can be frequent: a rare pair stays rare unless it holds a new symbol.
    places = np.arange(len(symbols) - 1)
    while len(places):
        pairs = symbols[places] << np.uint64(32) | symbols[places + 1]
        slots = slot(pairs)
        # A slot counts all pairs that share it, so no frequent pair is left out here.
        common = np.flatnonzero((np.bincount(slots, minlength=1 << 20) >= LEAST_COUNT)[slots])
        places, pairs, slots = places[common], pairs[common], slots[common]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        count = np.diff(starts, append=len(ordered))
        often = np.flatnonzero(count >= LEAST_COUNT)
        if not len(often):
            break
        chosen = ordered[starts[often[np.argsort(-count[often], kind="stable")[:ROUND_RULES]]]]
        rank = np.full(1 << 20, -1, np.int32)  # of two chosen pairs in one slot, the rarer waits for the next round
        rank[slot(chosen)[::-1]] = np.arange(len(chosen))[::-1]
        at = rank[slots]
        found = np.flatnonzero(at >= 0)
        found = found[chosen[at[found]] == pairs[found]]
        hit, at = places[found], at[found]
        step = np.where(np.diff(hit) == 1, np.diff(at), len(chosen))  # to the rank of an overlapping pair
        apart = step == len(chosen)
        best = np.append(True, apart | (step <= 0)) & np.append(apart | (step >= 0), True)
        place = np.arange(len(hit))
        best &= (place - np.maximum.accumulate(np.where(np.append(True, step != 0), place, 0))) % 2 == 0
        hit, at = hit[best], at[best]
        seen = np.bincount(at, minlength=len(chosen)) > 0
        used, number = np.flatnonzero(seen), np.cumsum(seen) - 1
        symbols[hit] = number[at].astype(np.uint64) + np.uint64(first + sum(map(len, rules)))
        keep, open_ = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        keep[hit + 1] = False
        open_[places] = True
        symbols, open_, pair = symbols[keep], open_[keep], chosen[used]
        fresh = hit - np.arange(len(hit))  # where the new symbols are now
        open_[fresh] = open_[np.maximum(fresh - 1, 0)] = True
        places = np.flatnonzero(open_[:-1])
        rules.append(np.column_stack([pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)]))
    return symbols.astype(np.uint32), np.concatenate([np.zeros((0, 2), np.uint64), *rules]).astype(np.int32)


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Ids that each rule stands for; a rule only uses earlier ones."""
    sizes: list[int] = []
    for a, b in rules.tolist():
        sizes.append((sizes[a - first] if a >= first else 1) + (sizes[b - first] if b >= first else 1))
    return np.array(sizes, np.int32)


def expand(symbols: np.ndarray, rules: np.ndarray, first: int, expansions: np.ndarray | None = None) -> np.ndarray:
    """Undo the rules: each symbol's place is known from the lengths, so only open rules are visited again.

    ``expansions`` are the rules' lengths, where they are already known.
    """
    sizes = np.append(expansion_lengths(rules, first) if expansions is None else expansions, 1)
    length = lambda x: sizes[np.where(x >= first, x - first, -1)]
    symbols = symbols.astype(np.int64)
    ends = np.cumsum(length(symbols))
    at, out = ends - length(symbols), np.empty(ends[-1] if len(ends) else 0, np.uint32)
    while len(symbols):
        compound = symbols >= first
        out[at[~compound]] = symbols[~compound]
        pairs, at = rules[symbols[compound] - first].astype(np.int64), at[compound]
        symbols, at = pairs.ravel(), np.column_stack([at, at + length(pairs[:, 0])]).ravel()
    return out


def read_range(shard: dict, start: int, end: int, first: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of one shard row, decoding only the symbols that cover them."""
    symbols = np.frombuffer(shard["symbols"], np.uint32)
    sizes = np.append(np.array(shard["expansions"], np.int64), 1)
    ends = np.cumsum(sizes[np.where(symbols >= first, symbols.astype(np.int64) - first, -1)])
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end) + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], np.array(shard["rules"]).reshape(-1, 2), first)[start - before:end - before]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Tokenize every text, append ``end_id`` and write all shards to ``path`` in id order.

    ``tokenizer`` is the path of a tokenizers file, which every executor can read. Null and
    empty texts give the end id alone; a null id comes first; rows with the same id follow
    each other by text; an empty table gives a table without shards.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        first = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        names, held = [], []

        def shard() -> pa.RecordBatch:
            symbols, rules = compress(np.concatenate(held), first)
            row = {"part": part, "shard": number, "doc_ids": names, "lengths": [len(h) for h in held],
                   "rules": rules.ravel(), "expansions": expansion_lengths(rules, first), "symbols": symbols.tobytes()}
            return pa.RecordBatch.from_pylist([row], _SHARD)

        size = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
                names.append(name)
                size += len(held[-1])
                if size >= SHARD_IDS:
                    yield shard()
                    names, held, size, number = [], [], 0, number + 1
        if held:
            yield shard()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def token_digests(shards: DataFrame, tokenizer: str) -> DataFrame:
    """Decode shards: doc_id, ``start`` (ids of all documents before it), n_tokens, ids_crc32."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = shared_encoder(tokenizer).tokenizer.get_vocab_size(with_added_tokens=True)
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, names, lengths, rules, expansions, symbols = (c[row] for c in batch.columns)
                ids = expand(np.frombuffer(symbols.as_buffer(), np.uint32), rules.values.to_numpy().reshape(-1, 2), first,
                             expansions.values.to_numpy())
                size = lengths.values.to_numpy()
                ends = np.cumsum(size)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends - size, ends)]
                count = len(size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(count, part.as_py(), np.int32)), pa.array(np.full(count, number.as_py(), np.int32)),
                     names.values, pa.array(ends - size), pa.array(size), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "own", "n_tokens", "ids_crc32"])

    found = shards.mapInArrow(decode, "part int, shard int, doc_id long, own long, n_tokens long, ids_crc32 long")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, size: n + size)
    starts = running_total(shards.select("part", "shard", total.alias("ids")), ["part", "shard"], "ids", "start")
    return found.join(starts, ["part", "shard"]) \
        .select("doc_id", (F.col("start") + F.col("own")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents' ids to a new table in the shared folder and digest what it holds."""
    path = fresh_path(docs.sparkSession, "token-ids")
    write_tokens(docs, path, tokenizer)
    return token_digests(docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(path), tokenizer)


def document_tokens(spark, folder: str) -> DataFrame:
    """Per document: place and number of its token ids, and their checksum, read from the files."""
    return tokenized(read_table(spark, folder, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
