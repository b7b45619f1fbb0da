"""Periodic runs against brute force, on made-up texts of few different words."""

import random

import numpy as np
import pytest

from agrolens.llm import periods
from agrolens.llm.common import map_texts


def runs_by_brute_force(words):
    """Every stretch of at least six words and four periods that no neighbour extends, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(6, 4 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng, most):
    words, size = [], rng.randint(0, most)
    while len(words) < size:
        unit = [rng.choice("abcde"[: rng.choice([1, 2, 2, 3, 5])]) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 30]))]
        words += (unit * rng.randint(1, 9))[: rng.randint(1, 200)]
    return " ".join(words).encode()


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(150):
        texts = [periodic_text(rng, 150) for _ in range(rng.randint(1, 6))]
        sizes, found, rest = periods.runs_and_rest(texts)
        for text, size, runs, kept in zip(texts, sizes, found, rest):
            words = text.decode().split()
            want = runs_by_brute_force(words)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == want
            gone = {i for s, n, p in want for i in range(s + p, s + n)}
            assert size == len(words) and kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_convolution_equals_direct_differences():
    rng = np.random.default_rng(2)
    blocks, windows = rng.integers(0, 1 << 12, (5, 16)), rng.integers(0, 1 << 12, (5, 23))
    want = [[((b - w[i : i + 16]) ** 2).sum() for i in range(8)] for b, w in zip(blocks, windows)]
    assert periods.differences(blocks, windows).tolist() == want


def test_long_period_among_very_many_different_words():
    # Word numbers of 17 bits are compared in several digits at this scale.
    words = [f"w{i}" for i in range(70000)] + [f"v{i}" for i in range(9000)] * 4
    _, (runs,), (rest,) = periods.runs_and_rest([" ".join(words).encode()])
    assert runs == [{"start": 70000, "length": 36000, "period": 9000}]
    assert rest == " ".join(words[:79000])


def test_odd_rows(spark):
    texts = [None, "", " \t\n", "x x x x x", "x x x x x x", "a b a b", "É é\n" * 6, "x x x x x x"]
    docs = spark.createDataFrame([(i if i else None, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, Runs string, collapsed int")
    got = {r.doc_id or 0: r for r in periods.collapse_runs(docs).collect()}
    assert [got[i].n_words for i in range(8)] == [0, 0, 0, 5, 6, 2, 12, 6]
    assert [got[i].collapsed for i in range(8)] == ["", "", "", "x x x x x", "x", "a b a b", "É é", "x"]
    assert [tuple(r) for r in got[6].runs] == [(0, 12, 2)]
    assert periods.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1, 7, 1 << 20])
def test_texts_reach_the_function_whole_and_in_order(spark, most):
    docs = spark.createDataFrame([(i, "ab" * (i % 5) if i % 7 else None) for i in range(40)], "id int, text string").coalesce(1)
    got = map_texts(docs, lambda texts: [[len(t) for t in texts]], "size int", most_bytes=most)
    assert [(r.id, r.size) for r in got.collect()] == [(i, 2 * (i % 5) if i % 7 else 0) for i in range(40)]
