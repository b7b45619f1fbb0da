"""Learned quality rules: an ordered list of threshold conditions over text statistics.

The statistics and the verdict are Spark expressions only. The rules are
learned by sequential covering from a bounded sample of labelled documents:
each rule grows by the threshold that best separates bad documents from good
ones, is pruned on rows held back for that, and takes the bad documents it
covers out of the sample before the next rule starts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import WHITE, free_names, let, uniform

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What rules may test: each a ratio of text statistics.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "stops_per_word": "n_stops / n_words",
    "dup_lines_per_line": "n_dup_lines / n_lines",
    "repeat_words_per_word": "n_repeat_words / n_words",
    "words": "n_words",
}


def _removed(text: Column, kind: str) -> Column:
    """How many characters of the regular expression class `kind` the text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, kind, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window occurring twice or more in `words`.

    Windows are sorted by hash, so equal ones are neighbours; each repeated
    window then counts the words up to the next repeated one, three at most.
    """
    n = F.size(words)
    windows = F.when(n < 4, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def counted(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(let(pairs, repeats))

    return let(windows, counted)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals and n_stops.

    Words are runs of characters other than white space. `word_chars` is
    their code points, `n_symbols` the characters ``#*$%&|<>``, `n_dup_lines`
    the lines with a word that equal an earlier line, `n_repeat_words` see
    `repeated_words`, `n_lines` the lines with a word, `n_capitals` upper
    case letters, `n_stops` the characters ``.!?``. A null or blank text has
    0 throughout. Columns of these names in `docs` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITE}]+"))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    by_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    by_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    new = (*BASE, "n_lines", "n_capitals", "n_stops")
    a, b = free_names(docs, "by_words", "by_lines")
    return docs.select("*", by_words.alias(a), by_lines.alias(b)).select(
        *[F.col(c) for c in docs.columns if c.lower() not in new],
        F.col(a)["n_words"].alias("n_words"), F.col(a)["word_chars"].alias("word_chars"),
        _removed(whole, r"[#*$%&|<>]+").alias("n_symbols"), F.col(b)["n_dup_lines"].alias("n_dup_lines"),
        F.col(a)["n_repeat_words"].alias("n_repeat_words"), F.col(b)["n_lines"].alias("n_lines"),
        _removed(whole, r"\p{Lu}+").alias("n_capitals"), _removed(whole, r"[.!?]+").alias("n_stops"))


def base_failed() -> Column:
    """Fixed floor: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Reject a document when every (feature, is at least, threshold) holds."""
    tests: tuple[tuple[str, bool, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{f} {'>=' if up else '<'} {t:.6g}" for f, up, t in self.tests)

    def column(self) -> Column:
        met = F.lit(True)
        for f, up, t in self.tests:
            value = F.coalesce(F.expr(FEATURES[f].replace(" / ", " / nullif(") + ", 0)" * ("/" in FEATURES[f])), F.lit(0.0))
            met = met & ((value >= t) if up else (value < t))
        return met

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        met = np.ones(len(next(iter(x.values()))), bool)
        for f, up, t in self.tests:
            met &= (x[f] >= t) if up else (x[f] < t)
        return met


def _best_test(x: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray):
    """The threshold that gains most: bad rows kept times the rise in the log share of bad rows (FOIL gain)."""
    best, y = (0.0, None), bad[inside]
    start = np.log2(max(y.sum(), 1) / len(y))
    for f, values in x.items():
        v = values[inside]
        order = np.argsort(v, kind="stable")
        v, below = v[order], np.cumsum(y[order])
        cuts = np.flatnonzero(v[1:] > v[:-1]) + 1
        if not len(cuts):
            continue
        for up, p, n in ((False, below[cuts - 1], cuts), (True, below[-1] - below[cuts - 1], len(v) - cuts)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - start)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                best = (float(gain[k]), (f, up, float((v[cuts[k]] + v[cuts[k] - 1]) / 2)))
    return best[1]


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 10,
                max_tests: int = 4, max_rules: int = 12) -> list[Rule]:
    """An ordered list of rules that reject bad rows, by sequential covering.

    Every third row is held back for pruning: a rule loses its last tests
    while that does not lower its worth there, (right - wrong) / covered. A
    rule must reach `precision` on the held-back and on all rows and cover
    `least` bad rows; learning stops at the first that does not.
    """
    rules, left = [], np.ones(len(bad), bool)
    prune = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and bad[left].sum() >= least:
        tests: list = []
        inside = left & ~prune
        while len(tests) < max_tests and 0 < bad[inside].sum() < inside.sum():
            test = _best_test(x, bad, inside)
            if test is None:
                break
            tests.append(test)
            inside = left & ~prune & Rule(tuple(tests)).covers(x)

        def worth(k: int) -> float:
            hit = left & prune & Rule(tuple(tests[:k])).covers(x)
            return (2 * bad[hit].sum() - hit.sum()) / max(hit.sum(), 1)
        if not tests:
            break
        k = max(range(1, len(tests) + 1), key=lambda k: (worth(k), -k))
        rule = Rule(tuple(tests[:k]))
        hit = left & rule.covers(x)
        held = hit & prune
        if bad[hit].sum() < least or bad[hit].mean() < precision or not held.any() or bad[held].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, key: str = "doc_id", text: str = "text", good: str = "quality") -> list[Rule]:
    """Learn rules from labelled documents (`good` 1 or 0; null labels are ignored).

    The driver receives at most `max_rows` rows of numbers, one per key and
    chosen by a hash of it: the only bound on what is learned from. Statistics
    are computed for those documents alone, and for their whole texts. Where
    a key has several texts, the one with the smallest hash stands for it.
    """
    chosen = labels.where(F.col(good).isNotNull()).groupBy(F.col(key).alias("_label_key")).agg(F.min(good).alias("_good"))
    chosen = chosen.orderBy(uniform(11, F.col("_label_key").cast("string")), "_label_key").limit(max_rows)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("_key") == F.col("_label_key"))
    rows = rows.groupBy("_key").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.first("_good").alias("_good"))
    # The floor is applied on the driver: as a filter here, Spark would move it, and the statistics with it, before the join.
    stats = text_statistics(rows)
    values = [F.coalesce(F.expr(e.replace(" / ", " / nullif(") + ", 0)" * ("/" in e)), F.lit(0.0)).cast("double").alias(f) for f, e in FEATURES.items()]
    got = [r[1:] for r in stats.select(base_failed(), "_key", "_good", *values).collect() if not r[0]]
    got.sort(key=lambda r: (str(r[0]), *r[1:]))
    if not got:
        return []
    table = np.array([r[2:] for r in got], dtype=float)
    bad = np.array([r[1] == 0 for r in got])
    return learn_rules({f: table[:, i] for i, f in enumerate(FEATURES)}, bad)


def apply_rules(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """`docs` with its statistics, `base_failed`, `rule` (number of the first rule met, from 1; null if none) and `kept`."""
    stats = text_statistics(docs, text)
    keep = [F.col(c) for c in stats.columns if c.lower() not in ("base_failed", "rule", "kept")]
    first = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(rule.column(), F.lit(i)).otherwise(first)
    out = stats.select(*keep, base_failed().alias("base_failed"), first.alias("rule"))
    return out.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
