"""Repeated text is removed exactly as a plain dictionary of all windows would do it."""

import hashlib
import os
import random

import numpy as np
import pytest

from pricewatch.llm import repeats
from pricewatch.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages, repeated_passages_removed
from pricewatch.llm.suffix_dedup import SuffixOrder, remove_repeated_bytes, repeated_bytes_removed


def plain(docs, length, across_documents):
    """docs: (id, token list) in id order; the removed token positions of each."""
    first, hits = {}, []
    for doc, tokens in docs:
        gone = set()
        for i in range(len(tokens) - length + 1):
            key = tuple(tokens[i:i + length]) if isinstance(tokens, list) else tokens[i:i + length]
            seen = first.setdefault(key, doc)
            if seen != doc or (not across_documents and first[key] == doc and (key, "at") in first
                               and first[(key, "at")] != (doc, i)):
                gone.update(range(i, i + length))
            first.setdefault((key, "at"), (doc, i))
        hits.append(gone)
    return hits


def made_up_texts():
    """Made-up texts with shared, overlapping, edited and inner repeats."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, lines = text(120), [text(12) for _ in range(6)]
    texts = [None, "", " \t\n", "x" * 450, "ab" * 200]
    for k in range(60):
        parts = [text(rng.randint(0, 30)), shared[rng.randint(0, 300):][:rng.randint(50, 500)],
                 rng.choice(lines), text(5), rng.choice(lines), rng.choice(lines)]
        rng.shuffle(parts)
        texts.append("\n".join(parts))
        if k % 7 == 0:
            texts.append(texts[-1])
        if k % 9 == 0:
            texts.append(texts[-1].replace("a", "b", 3))
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts()))


@pytest.mark.parametrize("crowd", [1000, 2])
def test_bytes_match_a_dictionary_of_all_strings(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in remove_repeated_bytes(df.repartition(5)).collect()}
    raw = [(i, (t or "").encode()) for i, t in rows]
    for (i, text), gone in zip(raw, plain(raw, 100, False)):
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert bytes(got[i].kept) == kept, i
        assert sum(s.end - s.start for s in got[i].spans) == len(gone)
        assert len(got[i].spans) == sum(k - 1 not in gone for k in gone)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_words_match_a_dictionary_of_all_runs(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_passages(df.repartition(5)).collect()}
    raw = [(i, (t or "").encode().split()) for i, t in rows]
    for (i, tokens), gone in zip(raw, plain(raw, 50, True)):
        assert got[i].n_words == len(tokens)
        assert got[i].kept.encode() == b" ".join(w for k, w in enumerate(tokens) if k not in gone), i
    assert any(got[i].spans for i, _ in rows)


def test_whole_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    raw = [(r.doc_id, (r.text or "").encode()) for r in docs]
    got = {r.doc_id: r for r in repeated_bytes_removed(spark, folder).collect()}
    for (i, text), gone in zip(raw, plain(raw, 100, False)):
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    got = {r.doc_id: r for r in repeated_passages_removed(spark, folder).collect()}
    raw = [(i, t.split()) for i, t in raw]
    for (i, tokens), gone in zip(raw, plain(raw, 50, True)):
        kept = b" ".join(w for k, w in enumerate(tokens) if k not in gone)
        assert (got[i].n_removed, got[i].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (1, text + " x"), (2, text)],
                               "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.spans)) for r in remove_repeated_passages(df).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (1, 1), (2, 1)]
    df = df.where("doc_id = 1")  # its two texts have most bytes in common: the later one goes
    assert {len(r.spans) for r in remove_repeated_bytes(df).collect()} == {0, 1}
    assert remove_repeated_bytes(df.limit(0)).count() == 0
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_rows_without_ids_keep_their_own_text(spark):
    rng = random.Random(9)
    line = lambda: "".join(rng.choice("abcdefgh ") for _ in range(260))
    shared = line()
    texts = [line() for _ in range(1500)] + [shared + line() for _ in range(500)]
    df = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(7)
    got = {bytes(r.kept): r.spans for r in remove_repeated_bytes(df).collect()}
    assert all(got[t.encode()] == [] for t in texts[:1500])
    cut = [spans for spans in got.values() if spans]
    assert len(got) == 2000 and len(cut) == 499 and all(s[0].start == 0 and s[0].end >= 260 for s in cut)


def test_long_windows(spark):
    rng = random.Random(4)
    line = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = line(900)
    texts = [line(50) + shared + line(40), shared[:299], line(10) + shared[100:500] + line(700), shared, line(3_000_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_bytes(df, length=300).collect()}
    raw = [(i, t.encode()) for i, t in enumerate(texts[:4])]
    for (i, text), gone in zip(raw, plain(raw, 300, False)):
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(text) if k not in gone)
    assert got[4].n_kept == 3_000_000
    with pytest.raises(ValueError, match="at most"):
        remove_repeated_bytes(df, length=40_000)


def test_suffix_sort_and_automaton_against_plain_python():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab") for _ in range(600))
    tool = SuffixOrder(np.frombuffer(text, np.uint8), 20)
    starts = np.arange(580)
    got = tool.sort(starts, starts // 90).tolist()
    want = [i for s in range(7) for i in sorted(range(s * 90, min(580, s * 90 + 90)), key=lambda i: text[i:i + 20])]
    assert got == want
    shard = SuffixAutomaton()
    for part in ("abcab", "bcaa"):
        shard.add(list(part))
    assert list(shard.matches(list("xabcaab"))) == [0, 1, 2, 3, 4, 4, 2]
