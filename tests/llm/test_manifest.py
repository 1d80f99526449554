"""Manifests against trees built node by node."""

import hashlib
import os
from collections import defaultdict

import pytest

from pricewatch.llm.manifest import dataset_manifest, fold

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def plain_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return plain_digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root, and each node's siblings from the bottom up."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            if len(run) == 2:
                for side in (0, 1):
                    for k in owners[i + side]:
                        siblings[k].append(run[1 - side])
            above.append(plain_digest(*run))
            above_owners.append(sum(owners[i:i + 2], []))
        nodes, owners = above, above_owners
    return nodes[0], siblings


def plain_manifest(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row["lang"]].append(((row["doc_id"] is not None, row["doc_id"] or 0, plain_leaf(row)), row))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: plain_tree([key[2] for key, _ in sorted(trees[t], key=lambda p: p[0])]) for t in order}
    root, upper = plain_tree([built[t][0] for t in order])
    out = []
    for t, above in zip(order, upper):
        for (key, row), own in zip(sorted(trees[t], key=lambda p: p[0]), built[t][1]):
            out.append((row["doc_id"], key[2], built[t][0], root, tuple(own + above)))
    return out


def check(found, rows):
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(r.siblings)) for r in found]
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(got, key=key) == sorted(plain_manifest(rows), key=key)
    assert all(r.verified and fold(r.leaf, r.path, r.siblings) == r.root for r in found)


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_of_documents(spark, levels):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    check(dataset_manifest(docs, COLUMNS, levels=levels).collect(), [r.asDict() for r in docs.collect()])


@pytest.mark.parametrize("levels", [1, 12])
def test_odd_rows_and_changed_claims(spark, levels):
    langs = [None, "", "en", "=", "é", "z", "root"]
    rows = [(k if k % 5 else None, "s", langs[k % 7] if k % 3 else "en", k if k % 4 else None, "é" * k, "clash")
            for k in range(40)] + [(7, None, None, None, None, "clash")] * 3 + [(1 << 60, "s", None, 1, "x" * 3_000_000, "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, root string")
    check(dataset_manifest(df.repartition(5), COLUMNS, levels=levels).collect(), [r.asDict() for r in df.collect()])
    claims = df.selectExpr("*", "case when doc_id = 7 then 'other' else null end as claim").where("doc_id = 7")
    assert {r.verified for r in dataset_manifest(claims, COLUMNS, claim_column="claim").collect()} == {False}
    assert dataset_manifest(df.limit(0), COLUMNS).count() == 0
    one = dataset_manifest(df.where("doc_id = 1"), COLUMNS).first()
    assert one.leaf == one.subroot == one.root and one.siblings == []
