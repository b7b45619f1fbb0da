"""Stretches of a text that repeat themselves: maximal periodic runs of words, found by block convolution.

Periods are searched at dyadic scales. At scale L, for periods from L to
2L - 1, a text is cut into blocks of 2L words that start every L words. The
sum of squared differences between a block and every place of the window
behind it is one convolution, computed exactly by a number-theoretic
transform; it is zero where the block occurs again. These distances seed runs,
which are then extended word by word to both sides.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from agrolens.llm.common import map_texts

# A prime of the form k * 2^27 + 1 and a generator of its residues: transforms
# of any power of two up to 2^27 exist, and products fit into 64 bits.
PRIME, GENERATOR = 2013265921, 31
# Numbers that one batch of transforms holds.
BATCH = 1 << 19
# A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


@lru_cache(maxsize=None)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half."""
    step = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    step = pow(step, PRIME - 2, PRIME) if inverse else step
    out = np.ones(1, np.uint64)
    while len(out) < half:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    n, p, half = rows.shape[1], np.uint64(PRIME), rows.shape[1] // 2
    while half:
        x = rows.reshape(len(rows), -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1]
        rows = np.stack([(a + b) % p, (a + p - b) * _roots(half, False) % p], axis=2).reshape(-1, n)
        half //= 2
    return rows


def back(rows: np.ndarray) -> np.ndarray:
    """The inverse of `transform`."""
    n, p, half = rows.shape[1], np.uint64(PRIME), 1
    while half < n:
        x = rows.reshape(len(rows), -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1] * _roots(half, True) % p
        rows = np.stack([(a + b) % p, (a + p - b) % p], axis=2).reshape(-1, n)
        half *= 2
    return rows * np.uint64(pow(n, PRIME - 2, PRIME)) % p


def differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences between each block and every place of its window; exact below PRIME."""
    p, size, width = np.uint64(PRIME), blocks.shape[1], windows.shape[1]
    n = 1 << (width - 1).bit_length()
    turned, padded = np.zeros((len(blocks), n), np.uint64), np.zeros((len(blocks), n), np.uint64)
    turned[:, -np.arange(size)] = blocks
    padded[:, :width] = windows
    products = back(transform(turned) * transform(padded) % p)[:, : width - size + 1]
    squares = np.zeros((len(blocks), width + 1), np.uint64)
    np.cumsum(padded[:, :width] ** 2, axis=1, out=squares[:, 1:])
    total = (blocks.astype(np.uint64) ** 2).sum(axis=1)[:, None] + squares[:, size:] - squares[:, : width - size + 1]
    return (total + 2 * (p - products)) % p


def repeats(words: np.ndarray, starts: np.ndarray, scale: int, bits: int) -> np.ndarray:
    """Which distances from `scale` to 2 * scale - 1 lead from each block to an equal one.

    Word numbers of `bits` bits are compared digit by digit, with digits small
    enough that no sum reaches the prime.
    """
    digit = (30 - (2 * scale).bit_length() + 1) // 2
    found = np.ones((len(starts), scale), bool)
    for shift in range(0, bits, digit):
        left = np.flatnonzero(found.any(axis=1))
        values = (words >> shift) & ((1 << digit) - 1)
        for i in range(0, len(left), max(1, BATCH // (4 * scale))):
            rows = left[i : i + max(1, BATCH // (4 * scale))]
            at = starts[rows][:, None]
            found[rows] &= differences(values[at + np.arange(2 * scale)], values[at + np.arange(scale, 4 * scale - 1)]) == 0
    return found


def _equal_ahead(words: np.ndarray, i: int, distance: int, step: int, most: int) -> int:
    """How many words from i on, in direction `step`, equal the word `distance` later; `most` at most."""
    if step > 0:
        same = words[i : i + most] == words[i + distance : i + distance + most]
    else:
        low = max(0, i - most + 1)
        same = (words[low : i + 1] == words[low + distance : i + 1 + distance])[::-1]
    return len(same) if same.all() else int(same.argmin())


def _has_period(words: np.ndarray, start: int, period: int, whole: int) -> bool:
    return bool((words[start : start + whole] == words[start + period : start + period + whole]).all())


def _prime_factors(n: int) -> list[int]:
    out, f = [], 2
    while f * f <= n:
        if n % f == 0:
            out.append(f)
            while n % f == 0:
                n //= f
        f += 1
    return out + [n] * (n > 1)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run, in order of start, then period.

    `words` are non-negative numbers. Several texts can be searched at once if
    a number of its own stands before, between and behind them; `longest` is
    the size of the largest. Two facts keep the search small. A block that
    occurs again within 2L - 1 words has only words that do, so others need no
    convolution. And a block that occurs at two of the distances has a smaller
    period, so only blocks with a single distance can belong to a run here.
    """
    n, big = len(words), np.iinfo(np.int64).max
    order = np.argsort(words, kind="stable")
    ahead = np.full(n, big)
    again = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][again]] = (order[1:] - order[:-1])[again]
    bits = int(words.max(initial=0) + 1).bit_length()
    runs, scale = [], 1
    while LEAST_PERIODS * scale <= longest:
        near = (ahead[: n // scale * scale] < 2 * scale).reshape(-1, scale).all(axis=1)
        starts = np.flatnonzero(near[:-1] & near[1:]) * scale
        if len(starts):
            # Behind the end stands a number that no block holds.
            padded = np.concatenate([words, np.full(4 * scale, words.max() + 1)])
            found = repeats(padded, starts, scale, bits)
            single = found.sum(axis=1) == 1
            runs += _extend(padded, starts[single], scale + found[single].argmax(axis=1), scale)
        scale *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _extend(words: np.ndarray, starts: np.ndarray, distances: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """Runs grown from blocks and the distance at which each occurs again."""
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    new = np.flatnonzero((np.diff(starts, prepend=-1) != scale) | (np.diff(distances, prepend=0) != 0))
    runs = []
    for first, last in zip(new, [*(new[1:] - 1), len(starts) - 1]):
        low, high, period = int(starts[first]), int(starts[last]) + 2 * scale, int(distances[first])
        before = _equal_ahead(words, low - 1, period, -1, scale) if low else 0
        after = _equal_ahead(words, high, period, 1, scale)
        length = high + after - low + before + period
        # The neighbouring blocks of a run don't match, unless its period is a multiple of a smaller one.
        if max(before, after) < scale and length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            if not any(_has_period(words, low - before, period // f, period) for f in _prime_factors(period)):
                runs.append((low - before, length, period))
    return runs


def runs_and_rest(texts: list[bytes]) -> list[list]:
    """Per text: number of words, its runs, and its words without repeated periods."""
    words = [t.split() for t in texts]
    numbers: dict[bytes, int] = {}
    ids = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in t), np.int64, len(t)) for t in words]
    sizes = np.array([len(t) for t in words])
    begins = np.cumsum(sizes + 1) - sizes
    line = np.arange(len(numbers), len(numbers) + len(texts) + 1 + sizes.sum())
    for i, at in zip(ids, begins):
        line[at : at + len(i)] = i
    found: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(line, int(sizes.max(initial=0))):
        k = int(np.searchsorted(begins, start, "right")) - 1
        found[k].append({"start": start - int(begins[k]), "length": length, "period": period})
    rest = []
    for t, runs in zip(words, found):
        keep = np.ones(len(t), bool)
        for r in runs:
            keep[r["start"] + r["period"] : r["start"] + r["length"]] = False
        rest.append(b" ".join(w for w, k in zip(t, keep) if k) if runs else b" ".join(t))
    return [sizes, found, [r.decode("utf-8", "replace") for r in rest]]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `runs` and `collapsed`.

    Words are separated by white space. A run is a stretch of at least six
    words and four periods that no neighbouring word extends; `runs` lists
    them by start, then period, counted from word 0. `collapsed` has the words
    joined by one space, without those that a run holds behind its first
    period. A null or blank text has no words and no runs. Columns of these
    names are replaced.
    """
    return map_texts(docs, runs_and_rest, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", text)
