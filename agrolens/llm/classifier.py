"""Quality classifier: logistic regression over hashed word n-grams.

Weights are learned by follow-the-regularised-leader updates, one document
after the other, from a bounded sample of labelled documents. A document's
score is the dot product of its sparse n-gram vector with the weights.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import map_texts, stored, uniform

# A word is a run of letters and digits (all of UTF-8 beyond ASCII counts as
# letters) or a run of other characters, white space excepted.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\x00-\x20]+")
# Stands for a word equal to the one before it, so that n-grams see repetition whatever is repeated.
DITTO = 1
BITS = 20


def ngrams(text: bytes, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's distinct words and word pairs, and their values: a vector of length one.

    A value grows with the square root of the count. `known` keeps the hashes of words already seen.
    """
    words = WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.float32)
    h = np.empty(len(words), np.uint64)
    for i, w in enumerate(words):
        x = known.get(w)
        if x is None:
            x = known[w] = crc32(w) + 2
        h[i] = x
    h[1:][h[1:] == h[:-1]] = DITTO
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    mixed = np.concatenate([h, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    buckets, counts = np.unique((mixed >> np.uint64(64 - BITS)).astype(np.uint32), return_counts=True)
    return buckets, np.sqrt(counts / counts.sum()).astype(np.float32)


@dataclass
class NgramModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        known: dict[bytes, int] = {}
        z = np.array([self.bias + float(self.weights[b] @ v) for b, v in (ngrams(t, known) for t in texts)])
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 5, rate: float = 2.0, smooth: float = 1.0,
          l1: float = 0.02, l2: float = 0.02) -> NgramModel:
    """Follow the regularised leader: each weight has its own learning rate and is zero until its gradients exceed `l1`.

    The bias is not regularised. Examples are taken in the given order, `epochs` times over.
    """
    z, n, bias, bias_n = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for buckets, values, good in examples:
            w = weights(z[buckets], n[buckets])
            error = 1 / (1 + np.exp(-np.clip(bias + w @ values, -35, 35))) - good
            g = error * values
            grown = n[buckets] + g * g
            z[buckets] += g - (np.sqrt(grown) - np.sqrt(n[buckets])) / rate * w
            n[buckets] = grown
            bias_n += error * error
            bias -= 0.5 * error / (1 + np.sqrt(bias_n))
    return NgramModel(weights(z, n).astype(np.float32), bias)


def fit_ngrams(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_ngrams: int = 20_000_000, key: str = "doc_id",
               text: str = "text", good: str = "quality") -> NgramModel | None:
    """Learn from labelled documents (`good` 1 or 0; null labels are ignored); None without any.

    Two documented bounds hold: at most `max_rows` documents, chosen by a hash
    of their key, and of these the first that together have `max_ngrams`
    distinct n-grams, which is what the driver receives. Whole texts are used.
    Where a key has several labels the lowest counts, and where it has several
    texts the one with the smallest hash.
    """
    chosen = labels.where(F.col(good).isNotNull()).groupBy(F.col(key).alias("_label_key")).agg(F.min(good).cast("int").alias("_good"))
    chosen = chosen.orderBy(uniform(23, F.col("_label_key").cast("string")), "_label_key").limit(max_rows)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("_key") == F.col("_label_key"))
    rows = rows.groupBy("_key").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.first("_good").alias("good"))

    def vectors(texts: list[bytes]) -> list[list]:
        known: dict[bytes, int] = {}
        made = [ngrams(t, known) for t in texts]
        return [[b.tobytes() for b, _ in made], [v.tobytes() for _, v in made]]

    sample = stored(map_texts(rows, vectors, "buckets binary, amounts binary"), "ngram-sample")
    examples, total = [], 0
    for r in sample.select("good", "buckets", "amounts").orderBy(uniform(29, F.col("_key").cast("string")), "_key").toLocalIterator():
        total += len(r.buckets) // 4
        if examples and total > max_ngrams:
            break
        examples.append((np.frombuffer(r.buckets, np.uint32), np.frombuffer(r.amounts, np.float32), r.good))
    return learn(examples) if examples else None


def score_quality(docs: DataFrame, model: NgramModel | None, text: str = "text", least: float = 0.3) -> DataFrame:
    """`docs` with `score`, the probability of the good label, and `predicted`, 1 where it is at least `least`, else 0.

    A null or empty text has no n-grams and gets the score of the bias alone.
    Without a model every score is 0.5. Columns of these names are replaced.
    """
    def work(texts: list[bytes]) -> list[np.ndarray]:
        score = model.score(texts) if model else np.full(len(texts), 0.5)
        return [score, (score >= least).astype(np.int32)]

    return map_texts(docs, work, "score double, predicted int", text)
