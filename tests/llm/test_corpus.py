"""Corpus operators against brute-force versions on small tables with odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from pricewatch.llm import decontaminate
from pricewatch.llm.components import connected_components
from pricewatch.llm.decontaminate import benchmark_overlap, contaminated_documents
from pricewatch.llm.exact_dedup import exact_duplicate_documents, exact_duplicates
from pricewatch.llm.groups import with_group
from pricewatch.llm.mixing import cycled_weights, documents_mixed, mix_sources
from pricewatch.llm.simhash import near_duplicate_documents, near_duplicates


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_exact_duplicates(spark, folder, docs):
    groups = defaultdict(list)
    for i, r in docs.items():
        groups[r.text or ""].append(i)
    for r in exact_duplicate_documents(spark, folder).collect():
        own = groups[docs[r.doc_id].text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((docs[r.doc_id].text or "").encode()).hexdigest()


def test_exact_duplicates_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "a", "z"), (3, "a", "z"), (None, "a", "q"), (None, "b", "q"), (5, "A", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(df).collect())
    assert got == Counter({(1, 2, 2, False): 1, (2, 2, 2, True): 1, (3, 3, 3, True): 2, (None, 3, 3, False): 1,
                           (None, None, 1, True): 1, (5, 5, 1, True): 1})
    assert exact_duplicates(df.limit(0)).count() == 0


def test_large_groups_are_joined_where_they_are(spark):
    rows = spark.range(6000).selectExpr("id", "if(id < 2000, 'hot', cast(id div 2 as string)) key")
    groups = rows.groupBy("key").count()
    joined = with_group(rows, groups, "key", "count")
    assert joined.count() == 6000 and joined.where("count = 2000").count() == 2000
    assert joined.where("key != 'hot' and count != 2").count() == 0
    assert with_group(rows.limit(0), groups.limit(0), "key", "count").count() == 0


def plain_print(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_groups(got, texts):
    prints = {i: plain_print(t) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = roots(prints, links)
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_near_duplicates(spark, folder, docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_documents(spark, folder).collect()}
    check_groups(got, {i: r.text for i, r in docs.items()})


def test_near_duplicates_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))  # made-up texts, one edited again and again
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "a b", 6: "é É", 7: "a b c d"}
    texts |= {10 + k: long.replace(f"w{k} ", "x ") for k in range(60)}
    df = spark.createDataFrame([(i, t, "c") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(df.repartition(4)).collect()}
    check_groups(got, texts)
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (159, 300), (300, 159)]
    df = spark.createDataFrame(links, "node long, root long")
    got = {r.node: r.root for r in connected_components(df).collect()}
    want = roots({n for p in links for n in p}, links)
    assert got == {n: r for n, r in want.items() if n != r}


def plain_overlap(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else ()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_benchmark_overlap(spark, folder, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = {r.doc_id: r for r in contaminated_documents(spark, folder).collect()}
    assert len(got) == len(docs) and any(r.contaminated for r in got.values())
    for i, r in docs.items():
        n_words, n_hit, found = plain_overlap(r.text, items)
        g = got[i]
        assert (g.n_words, g.n_hit, g.n_items, g.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert g.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


@pytest.mark.parametrize("broadcast_rows", [decontaminate.BROADCAST_ROWS, 0])
def test_benchmark_overlap_odd_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    run = "a b c d e f g h i j"  # made-up passages
    items = [(1, run + " k l"), (2, run), (10, "Q"), (11, "É x"), (12, None), (13, "..."), (14, "a a a a a a a a a a a")]
    texts = [(1, None), (2, ""), (3, run.upper() + ", K!"), (4, "x " + run + " k l " + run), (5, "q-q"), (6, "é X"),
             (7, "É X"), (8, "a " * 30), (None, "q"), (3, "nothing here"),
             (None, None), (None, run), (9, run), (9, run)]
    df = spark.createDataFrame([(*t, "c") for t in texts], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in benchmark_overlap(df, bench).collect())
    assert got == Counter((i, w, h, ",".join(f)) for i, t in texts for w, h, f in [plain_overlap(t, items)])
    assert benchmark_overlap(df.limit(0), bench).count() == 0
    assert {r.n_hit for r in benchmark_overlap(df, bench.limit(0)).collect()} == {0}


def test_benchmark_overlap_moves_no_texts(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    plan = benchmark_overlap(df, bench)._jdf.queryExecution().optimizedPlan().toString()
    above, joined, _ = plan.partition("Join LeftOuter")
    assert joined and "text#" not in above


def test_mix(spark, folder, docs):
    got = {r.doc_id: r for r in documents_mixed(spark, folder).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    totals = Counter()
    for i, r in docs.items():
        totals[r.source] += sizes[i]
    order = sorted(totals, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    targets, open_, left = {}, set(order), 1.5 * sum(totals.values())
    while True:  # hand out by weight; whoever is above its cap keeps the cap, the rest share again
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * totals[s]}
        if not full:
            targets |= {s: weights[s] * level for s in open_}
            break
        targets |= {s: 2 * totals[s] for s in full}
        left, open_ = left - sum(2 * totals[s] for s in full), open_ - full
    taken, longest = Counter(), Counter()
    for i, r in got.items():
        s = docs[i].source
        assert (r.size, r.source_size) == (sizes[i], totals[s]) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(targets[s])
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in order)
    assert {r.doc_id: r.taken for r in documents_mixed(spark, folder).collect()} == {i: r.taken for i, r in got.items()}


def test_mix_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "x y z", None), (3, "x y z", None), (None, "x " * 50, "b"), (4, "x", "c")]
    df = spark.createDataFrame([(*r, "t") for r in rows], "doc_id long, text string, source string, taken string")
    got = mix_sources(df, cycled_weights(df)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert all(r.taken <= 2 * r.size for r in got) and sum(r.taken for r in got) > 0
    assert mix_sources(df.limit(0), cycled_weights(df.limit(0))).count() == 0


def test_capital_sigma_before_a_mark(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.Α Β"), (2, "ΟΔΟΣ Α Β"), (3, "οδος α β")], "doc_id long, text string")
    for text in ("ΟΔΟΣ Α Β", "ΟΔΟΣ.Α Β"):
        items = spark.createDataFrame([(1, text)], "item_id long, text string")
        assert {r.doc_id: r.n_hit for r in benchmark_overlap(docs, items).collect()} == {1: 3, 2: 3, 3: 0}
