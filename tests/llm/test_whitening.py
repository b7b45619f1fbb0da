"""Whitened vectors against dense linear algebra on a few made-up vectors."""

import numpy as np
import pytest

from agrolens.llm.whitening import whiten


def whole_result(df):
    return {r.id: r for r in df.collect()}


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_dense_computation(spark, weigh_copies):
    rng = np.random.default_rng(3)
    x = rng.integers(-60, 60, (300, 6)) @ rng.integers(-2, 3, (6, 6)) + 1_000_000
    x[100:200] = x[7]  # a third of all rows hold one vector
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "id int, vector array<bigint>, N string").repartition(4)
    got = whole_result(whiten(df, components=4, weigh_copies=weigh_copies))
    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, s = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - s / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    made = np.array([got[i].whitened for i in range(300)])
    made *= np.sign((made * want).sum(axis=0))
    assert np.abs(made - want).max() < 1e-6
    assert [got[i].deviation for i in range(300)] == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, s)) for v in x]
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-9 and got[0].n == n


def test_huge_entries_stay_exact(spark):
    x = [[2**61, 5], [-(2**61), 6], [3, 2**41]]
    got = whole_result(whiten(spark.createDataFrame(list(enumerate(x)), "id int, vector array<bigint>").select("id", "vector"), components=1))
    sums = [sum(c) for c in zip(*x)]
    # Beyond 38 digits nothing is exact any more; these stay below.
    assert [int(got[i].deviation) for i in range(3)] == [sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]


def test_odd_rows(spark):
    rows = [(0, None), (1, [1, 2]), (2, [1]), (3, []), (1, [1, 2]), (None, [4, 4])]
    df = spark.createDataFrame(rows, "id int, vector array<bigint>")
    got = whiten(df, fill=7).collect()
    assert sorted((r.id is None, r.id, len(r.whitened)) for r in got) == [(False, 1, 2), (False, 1, 2), (False, 2, 2), (False, 3, 2), (True, None, 2)]
    assert {r.n for r in got} == {4}
    assert whiten(df.limit(0)).count() == 0
    same = whiten(df.where("id = 1")).collect()
    assert [(r.deviation, r.whitened, r.explained) for r in same] == [(0, [], [])] * 2
    assert [r.deviation for r in whiten(df.where("id = 3")).collect()] == [0]
