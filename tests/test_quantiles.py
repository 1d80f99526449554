"""Distributed exact quantiles checked against a brute-force expansion in numpy.

Rows are built here: a hot group holding most of the values (spread over many
sorted partitions), a NULL group key, one-value groups, ties, and zero counts.
"""

import random

import numpy as np
import pytest

from pricewatch.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0, 0.1]


def brute(values_by_group):
    out = {}
    for g, pairs in values_by_group.items():
        expanded = [v for v, w in pairs for _ in range(w) if v is not None and w and w > 0]
        if expanded:
            out[g] = list(np.percentile(np.array(expanded, dtype=float), [p * 100 for p in PROBS]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    data = []
    for _ in range(3000):   # hot group
        data.append(("hot", round(rnd.gauss(0.2, 0.3), 3), rnd.randint(1, 4)))
    for _ in range(40):
        data.append((None, rnd.choice([1.0, 2.0, 2.0, 3.5]), rnd.randint(1, 3)))
    data += [("single", 7.5, 1), ("one_value", 3.0, 5), ("ties", 1.0, 2), ("ties", 1.0, 3),
             ("ties", 4.0, 1), ("zero", 9.0, 0), ("zero", 2.0, 1), ("nulls", None, 4),
             ("nulls", 6.0, 2)]
    df = spark.createDataFrame(data, "g string, v double, w bigint").repartition(7)
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", "w", PROBS).collect()}
    groups = {}
    for g, v, w in data:
        groups.setdefault(g, []).append((v, w))
    want = brute(groups)
    assert set(got) == set(want)
    for g, qs in want.items():
        assert got[g] == pytest.approx(qs, rel=1e-12, abs=1e-12), g


def test_exact_quantiles_two_keys(spark):
    data = [("a", 1, 10.0, 1), ("a", 1, 20.0, 1), ("a", 2, 5.0, 3), ("b", 1, 1.0, 1),
            ("b", 1, 2.0, 1), ("b", 1, 3.0, 1), ("b", 1, 4.0, 1)]
    df = spark.createDataFrame(data, "r string, s int, v double, w bigint")
    got = {(r["r"], r["s"]): r["q"] for r in exact_quantiles(df, ["r", "s"], "v", "w", [0.25, 0.5]).collect()}
    assert got == {("a", 1): [12.5, 15.0], ("a", 2): [5.0, 5.0], ("b", 1): [1.75, 2.5]}
