"""Whitening of embeddings: uncorrelated components of variance one.

Vectors hold whole numbers. Equal vectors are grouped first; sums and the
covariance are then taken over the distinct ones, weighted by their number of
copies or by one, each distinct vector is whitened once, and the result is
joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from agrolens.llm.common import free_names, join_counted, stored

# Below this share of the total variance a component counts as constant.
CONSTANT = 1e-11
# Entries up to this size can be summed over a batch in 64 bits.
SAFE = 1 << 40
EXACT = pa.decimal128(38, 0)


def _exact(x: np.ndarray) -> np.ndarray:
    """x, as Python numbers if 64 bits might not hold sums of its entries."""
    return x.astype(object) if x.size and max(int(x.max()), -int(x.min())) > SAFE else x


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: the sum of fit weights, weighted sums per dimension, scaled components as columns, and their shares of the variance."""
    n: int
    sums: list[int]
    basis: np.ndarray
    explained: np.ndarray

    def less_mean(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """x minus the whole part of the mean, and n times what is left of the mean: both exact, and small where x is near the mean."""
        x = _exact(x)
        return x - np.array([s // self.n for s in self.sums], x.dtype), np.array([s % self.n for s in self.sums], x.dtype)

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = self.less_mean(x)
        return whole.astype(float) - rest.astype(float) / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - S)^2, exact."""
        whole, rest = self.less_mean(x)
        largest = self.n * (int(np.abs(whole).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * max(1, x.shape[1]) < 2**63 else object
        return ((self.n * whole.astype(kind) - rest.astype(kind)) ** 2).sum(axis=1).tolist()


def _matrix(vectors: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if set(vectors.value_lengths().to_pylist()) == {width}:
        return flat.reshape(len(vectors), width)
    out = np.full((len(vectors), width), fill, flat.dtype)
    for row, v in zip(out, vectors.to_pylist()):
        row[: len(v)] = v
    return out


def _total(rows: DataFrame, kind: str, part: Callable[[pa.Array, np.ndarray], np.ndarray]) -> list:
    """Sum over all batches of the array `part(vectors, weights)`; tasks and the shuffle add up, so the driver gets one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            total = total + part(b.column(0), b.column(1).to_numpy())
        if isinstance(total, np.ndarray):
            values = [Decimal(int(v)) for v in total] if kind == "decimal(38,0)" else total
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(EXACT if kind == "decimal(38,0)" else pa.float64()))], ["part"])

    parts = rows.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("i", "value"))
    return [r.value for r in sorted(parts.groupBy("i").agg(F.sum("value").alias("value")).collect())]


def _covariance(rows: DataFrame, n: int, width: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Weighted covariance of a table of vectors and weights that sum to n."""
    def products(vectors: pa.Array, weights: np.ndarray) -> np.ndarray:
        x = centred(vectors)
        return (x.T @ (x * weights[:, None])).ravel()

    return np.array(_total(rows, "double", products)).reshape(width, width) / n


def fit(distinct: DataFrame, components: int, fill: int = 0) -> Whitening:
    """The components of highest variance of a table of vectors and their weights."""
    width = distinct.agg(F.max(F.size(distinct.columns[0]))).first()[0]
    if width is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0))

    def sums(vectors: pa.Array, weights: np.ndarray) -> np.ndarray:
        x = _exact(_matrix(vectors, width, fill))
        x = x if weights.max(initial=0) == 1 else x.astype(object)
        return np.append((x * weights[:, None]).sum(axis=0).astype(object), int(weights.sum()))

    *s, n = map(int, _total(distinct, "decimal(38,0)", sums))
    mean = Whitening(n, s, np.zeros((width, 0)), np.zeros(0))
    values, vectors = np.linalg.eigh(_covariance(distinct, n, width, lambda v: mean.centred(_matrix(v, width, fill))))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > CONSTANT * values.sum()]
    return Whitening(n, s, vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum())


def whiten(rows: DataFrame, vector: str = "vector", components: int = 16, weigh_copies: bool = False, fill: int = 0) -> DataFrame:
    """`rows` with `n`, `deviation`, `whitened`, `explained` and `identity_error`.

    `vector` is an array of bigint. Rows where it is null are left out, and
    vectors shorter than the longest count as if they went on with `fill`. The
    fit takes each distinct vector once, or once per copy with `weigh_copies`.
    `n` is the sum of these weights and `deviation` the sum over dimensions of
    (n * x - S)^2, S being the weighted sums; both are exact. `whitened` and
    `explained` have one entry per component, from the highest variance on:
    the whitened value, and the component's share of the total variance.
    Constant components are left out, so vectors that are all equal have none.
    `identity_error` is the largest entry by which the covariance of the
    whitened vectors differs from the identity. Columns of these names are
    replaced.
    """
    new = ("n", "deviation", "whitened", "explained", "identity_error")
    x, copies, weight = free_names(rows, "_x", "_copies", "_weight")
    rows = rows.where(F.col(vector).isNotNull()).select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in new])
    distinct = rows.groupBy(F.col(vector).alias(x)).agg(F.count("*").alias(copies))
    distinct = stored(distinct.select(x, (F.col(copies) if weigh_copies else F.lit(1).cast("bigint")).alias(weight), copies), "distinct-vectors")
    model = fit(distinct, components, fill)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            m = _matrix(b.column(0), len(model.sums), fill)
            made = [pa.array(map(Decimal, model.deviations(m)), EXACT), pa.array(list(model.centred(m) @ model.basis), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*b.columns, *made], [*b.schema.names, "deviation", "whitened"])

    done = distinct.mapInArrow(run, f"{x} array<bigint>, {weight} bigint, {copies} bigint, deviation decimal(38,0), whitened array<double>")
    done = stored(done, "whitened-vectors")
    size = len(model.explained)
    error = np.abs(_covariance(done.select("whitened", weight), model.n, size, lambda v: _matrix(v, size)) - np.eye(size)).max() if size else 0.0

    plain = [f.name for f in rows.schema if isinstance(f.dataType, AtomicType)]
    return join_counted(rows.withColumn(x, F.col(f"`{vector}`")), done.drop(weight), [x], copies, plain).select(
        *[F.col(f"`{c}`") for c in rows.columns], F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))
