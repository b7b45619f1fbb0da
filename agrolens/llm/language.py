"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each keeps its strongest response in the window (max pooling) and a
softmax layer turns those into language probabilities. A text's probabilities
are the mean over all its windows, weighted by length. The network is
trained in numpy on a bounded sample of labelled text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import free_names, uniform

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
LETTER = re.compile(r"[^\W\d_]")


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of WINDOW bytes (zeros behind the last), and how many rows each text has (at least one)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    rows = np.array([max(1, -(-len(b) // WINDOW)) for b in raw], dtype=np.int64)
    return np.frombuffer(b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(raw, rows)), np.uint8).reshape(-1, WINDOW), rows


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256 byte values, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Per width: every filter at every position, as (position, window, filter)."""
        x = np.ascontiguousarray(x.T)
        out = []
        for table in self.filters:
            width, n = len(table), WINDOW - len(table) + 1
            y = table[0][x[:n]]
            for j in range(1, width):
                y += table[j][x[j : n + j]]
            out.append(y)
        return out

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray, batch: int = 128) -> np.ndarray:
        parts = [np.concatenate([y.max(axis=0) for y in self.responses(x[i : i + batch])], axis=1) for i in range(0, len(x), batch)]
        return self._softmax(np.maximum(np.concatenate(parts), 0))

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
        """Adam on the cross entropy. Only the position where a filter responds most gets its gradient."""
        rng = np.random.default_rng(seed)
        f32 = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        net = cls(languages, [f32(w, 256, FILTERS) for w in WIDTHS], f32(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
        values = [*net.filters, net.weights, net.bias]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                rows = order[i : i + batch]
                xb, step = x[rows], step + 1
                answers = net.responses(xb)
                where = [a.argmax(axis=0) for a in answers]  # (window, filter)
                raw = np.concatenate([np.take_along_axis(a, w[None], axis=0)[0] for a, w in zip(answers, where)], axis=1)
                pooled = np.maximum(raw, 0)
                error = net._softmax(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ net.weights.T) * (raw > 0)
                gradients = []
                for k, (table, w) in enumerate(zip(net.filters, where)):
                    g, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(table)):
                        np.add.at(g[j], (xb[np.arange(len(rows))[:, None], w + j], np.arange(FILTERS)[None]), own)
                    gradients.append(g)
                for v, g, (m, s) in zip(values, [*gradients, pooled.T @ error, error.sum(axis=0)], moments):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return net


def train_on(labelled: DataFrame, docs_per_language: int = 400, max_languages: int = 200, key: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """Train on rows with text and language; None if there are none.

    The driver receives about `docs_per_language` documents of each of the
    `max_languages` most frequent languages, chosen by a hash of key and text
    and each only once, and of each at most four stretches of one window: the
    only bounds on what is learned from.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = rows.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(max_languages).collect()
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(v) for r in counts for v in (r[0], min(1.0, docs_per_language / r[1]))]), F.col(lang))
    n = F.length(text)
    starts = F.array_distinct(F.transform(F.array(*[F.lit(i) for i in range(4)]), lambda i: (F.greatest(n - WINDOW, F.lit(0)) * i / 3).cast("int") + 1))
    cuts = F.transform(starts, lambda s: F.substring(F.col(text), s, F.lit(WINDOW)))
    drawn = uniform(3, F.col(key).cast("string"), F.col(text))
    sample = rows.where(drawn < share).select(F.col(lang), cuts.alias("cuts"), drawn.alias("drawn")).distinct().collect()
    sample.sort()
    languages = sorted({r[0] for r in sample})
    if not languages:
        return None
    texts = [(c, languages.index(r[0])) for r in sample for c in r[1]]
    x, rows_of = windows([t for t, _ in texts])
    first = np.cumsum(rows_of) - rows_of
    return ByteNetwork.train(x[first], np.array([y for _, y in texts]), languages)


def identify(docs: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the mean probability of that language over the whole text.

    A text that is null or has no letter, or any text without a trained
    network, is `und` with score 0. Columns of these names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 500):
                batch = whole.slice(lo, 500)
                texts = [t.as_py() or "" for t in batch.column(len(columns))]
                langs, scores = ["und"] * len(texts), np.zeros(len(texts))
                known = [i for i, t in enumerate(texts) if net and LETTER.search(t)]
                if known:
                    x, rows = windows([texts[i] for i in known])
                    weight = (x != 0).sum(axis=1)[:, None]
                    starts = np.cumsum(rows) - rows
                    p = np.add.reduceat(net.predict(x) * weight, starts) / np.add.reduceat(weight, starts)
                    for i, row in zip(known, p):
                        langs[i], scores[i] = net.languages[int(row.argmax())], min(1.0, float(row.max()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(langs), pa.array(scores)], [*columns, "lang_pred", "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*columns).schema)
    return docs.select(*columns, F.col(text).alias(free_names(docs, "whole_text")[0])).mapInArrow(run, fields + "lang_pred string, score double")


def held_out(key: Column) -> Column:
    """Every fourth document or so, by a checksum of its id: never trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
