"""Collocations against plain counting of every phrase."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pricewatch.llm import collocations as module
from pricewatch.llm.collocations import (SHARD_WORDS, Permutation, collocations, pack_filter, pack_text, summed,
                                         unpack_filter, unpack_text)


def plain_collocations(rows, least, first):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for n in range(1, 5):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, known in counts.items():
        often = {p: a for p, a in known.items() if a >= least and len(p) > 1}
        covered = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in often.items():
            if 100 * covered[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k, known[p[:k]], known[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words, merged", [(1 << 21, 1 << 21), (3000, 2000)])
def test_documents(spark, monkeypatch, shard_words, merged):
    monkeypatch.setattr(module, "MERGED_COUNTS", merged)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], 5, 150)
    got = sorted(tuple(r) for r in collocations(docs, 5, 150, shard_words=shard_words).collect())
    assert len(got) > 200 and got == want


def test_odd_rows(spark):
    rng = random.Random(3)  # made-up texts
    words = ["a", "B", "é", "x'y", "the", "of"]
    mark = lambda: rng.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\n", "\x0b", "!?"])
    rows = [(rng.choice(["en", "en", "und", None, ""]), "".join(rng.choice(words) + mark() for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("fr", " . "), ("de", "never twice")] + [("en", "same same same same same")] * 7
    rows += [("xx", "word after word " * 200_000)]
    df = spark.createDataFrame([(*r, "c") for r in rows], "lang string, text string, n string").repartition(6)
    assert sorted(tuple(r) for r in collocations(df, 4, 25).collect()) == plain_collocations(rows, 4, 25)
    assert collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [12, 16, 17, 25, 32])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    ids = [rng.integers(0, 1 << bits, 5000, dtype=np.uint64) for _ in range(4)]
    ids = [np.concatenate([x, x[:700]]) for x in ids]
    permutation, width = Permutation(bits), min(64, 4 * bits)
    high, low, n = summed(*permutation.spread(ids), np.arange(5700))
    assert int(high.max()) >> (width - 1) == 1  # spread over the whole range
    again = unpack_filter(pack_filter(high, low, n, width), width)
    assert all((a == b).all() for a, b in zip(again, (high, low, n)))
    plain = Counter()
    for k, phrase in enumerate(zip(*(x.tolist() for x in ids))):
        plain[phrase] += k
    assert dict(zip(zip(*(x.tolist() for x in permutation.restore(high, low))), n.tolist())) == plain


def test_counting_a_full_shard_takes_little_memory():
    rng = np.random.default_rng(4)  # made-up text, nearly all of whose phrases are different
    text = pack_text(rng.integers(0, 50_000, SHARD_WORDS), rng.random(SHARD_WORDS) < 0.1)
    numbers = pa.table({"local": np.arange(50_000, dtype=np.int32), "id": np.arange(1, 50_001)})
    tracemalloc.start()
    module._count_shard(16, 6)(pa.table({"text": [text]}), numbers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 * SHARD_WORDS


def test_packing_a_full_shard_takes_little_memory(monkeypatch):
    monkeypatch.setattr(module, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = np.random.default_rng(5)  # made-up text of 150,000 different words in two languages
    said = [[f"w{k}" for k in row] for row in rng.integers(0, 150_000, (SHARD_WORDS >> 9, 512)).tolist()]
    langs = ["en", "fr"] * (len(said) // 2)
    batch = pa.record_batch({"lang": langs, "text": [" ".join(row) for row in said]})
    tracemalloc.start()
    rows, listed, text = [], [], None
    for out in module._shards(iter([batch]), SHARD_WORDS):
        rows.append(len(out))
        if out.column("word").null_count:
            text = out.column("text")[0].as_py()
        else:
            listed.append(out.select(["lang", "word", "local", "n"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * SHARD_WORDS and max(rows) <= 1 << 16

    listed, (local, new) = pa.Table.from_batches(listed), unpack_text(text)
    assert listed["local"].to_pylist() == list(range(len(listed))) and new.sum() == len(said)
    assert (np.bincount(local) == listed["n"].to_numpy()).all()
    assert listed["word"].take(pa.array(local)).to_pylist() == [word for row in said for word in row]
    assert listed["lang"].take(pa.array(local[::512])).to_pylist() == langs
