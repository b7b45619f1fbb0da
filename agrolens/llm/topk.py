"""Exact search for the vectors with the highest inner products, by pivot-table elimination.

Vectors get one more component that makes all of them equally long, so that
a higher inner product means a smaller distance. Distances to many pivots are
computed once; the triangle inequality then bounds every distance from below
without touching the vectors. Candidates are evaluated in the order of these
bounds until no bound can beat what has been found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.llm.common import stored, uniform

PIVOTS = 32
# Vectors per block of candidates and of queries; a task compares one block of each.
CANDIDATES, QUERIES, TILE = 2048, 512, 256


def whole_numbers(vector: Column, scale: float = 64.0) -> Column:
    """Each component times `scale`, rounded down; null where the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series, size: int, kind: str) -> np.ndarray:
    out = np.zeros((len(rows), size))
    for i, b in enumerate(rows):
        v = np.frombuffer(b, kind)
        out[i, : len(v)] = v
    return out


def search_block(queries: np.ndarray, query_far: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, far: np.ndarray,
                 ids: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the k best scores among the vectors and their positions; -inf where there are fewer.

    `far` and `query_far` hold distances to the pivots, `longest` the squared
    length that all vectors were brought to. `ids` must ascend: among equal
    scores the smaller id wins.
    """
    bound = np.zeros((len(queries), len(vectors)), np.float32)
    for p in range(far.shape[1]):
        np.maximum(bound, np.abs(query_far[:, p, None] - far[None, :, p]), out=bound)
    # float32 rounding must not raise a bound
    bound = np.maximum(bound - 1e-5 * np.sqrt(longest) - 1e-5 * query_far.max(initial=0), 0)
    most = ((queries**2).sum(axis=1)[:, None] + longest - bound.astype(float) ** 2) / 2 + 1e-3
    order = np.argsort(-most.max(axis=0), kind="stable")
    left = np.maximum.accumulate(most[:, order[::-1]], axis=1)[:, ::-1]  # the highest score still possible from here on
    best, where = np.full((len(queries), k), -np.inf), np.full((len(queries), k), len(ids))
    open_ = np.arange(len(queries))
    for lo in range(0, len(order), TILE):
        open_ = open_[left[open_, lo] >= best[open_, -1]]
        if not len(open_):
            break
        at = order[lo : lo + TILE]
        scores = queries[open_] @ vectors[at].T
        scores[query_ids[open_, None] == ids[at][None]] = -np.inf
        scores, places = np.hstack([best[open_], scores]), np.hstack([where[open_], np.broadcast_to(at, scores.shape)])
        top = np.lexsort((places, -scores), axis=1)[:, :k] if scores.shape[1] <= 2 * k else _top(scores, places, k)
        best[open_], where[open_] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
    return best, where


def _top(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores in each row, best first; equal scores by place."""
    limit = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    above, level = scores > limit, scores == limit
    if (above.sum(axis=1) + level.sum(axis=1) > k).any() or np.isinf(limit).any():
        return np.lexsort((places, -scores), axis=1)[:, :k]
    top = np.nonzero(above | level)[1].reshape(-1, k)
    return np.take_along_axis(top, np.lexsort((np.take_along_axis(places, top, 1), -np.take_along_axis(scores, top, 1)), axis=1), 1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank (from 1), vec_id, score.

    `vector` holds arrays of whole numbers. Rows with a null vector or id
    take no part; shorter vectors count as if they ended in zeros. Ties go to
    the smaller id. Rows with the query's own id are left out, and of several
    query rows with one id a single one is asked; repeated rows of other ids
    each count. Other columns are ignored.
    """
    source = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull())
    source = source.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, queries, longest, size = source.agg(F.count("*"), F.sum(F.col("query").cast("int")), F.max(square), F.max(F.size("v"))).first()
    pivots = [np.array(r[0]) for r in source.orderBy(uniform(1, "id"), "id").limit(PIVOTS).select("v").collect()]
    longest, size = float(longest or 0), int(size or 0)
    p = np.zeros((len(pivots), size + 1))
    for i, v in enumerate(pivots):
        p[i, : len(v)] = v
        p[i, -1] = np.sqrt(max(0.0, longest - v @ v))

    def measure(batches):
        for rows in batches:
            x = np.zeros((len(rows), size + 1))
            for i, v in enumerate(rows["v"]):
                x[i, : len(v)] = v
            square = (x**2).sum(axis=1)
            cross = x @ p.T
            as_query = np.sqrt(np.maximum(square[:, None] + longest - 2 * cross, 0))
            as_vector = np.sqrt(np.maximum(2 * longest - 2 * (cross + np.sqrt(np.maximum(longest - square, 0))[:, None] * p[:, -1]), 0))
            yield pd.DataFrame({"id": rows["id"], "query": rows["query"], "v": [r.tobytes() for r in x[:, :-1]],
                                "far": [r.tobytes() for r in as_vector.astype("<f4")], "query_far": [r.tobytes() for r in as_query.astype("<f4")]})

    table = stored(source.mapInPandas(measure, "id bigint, query boolean, v binary, far binary, query_far binary"), "pivot-table")
    # No block exceeds what a task can hold, whatever ids repeat: rows are dealt by all they contain.
    blocks, query_blocks = max(1, -(-n // CANDIDATES)), max(1, -(-(queries or 0) // QUERIES))
    def deal(count: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = table.select("id", "v", "far", F.lit(False).alias("query"), deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = table.where("query").groupBy("id").agg(F.min(F.struct("v", "query_far")).alias("q")).select("id", "q.v", F.col("q.query_far").alias("far"), F.lit(True).alias("query"), deal(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        q, x = rows[rows["query"]], rows[~rows["query"]]
        ids, query_ids = x["id"].to_numpy(), q["id"].to_numpy()
        if not len(q) or not len(x):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        best, where = search_block(_matrix(q["v"], size, "<f8"), _matrix(q["far"], len(p), "<f4").astype(np.float32), query_ids,
                                   _matrix(x["v"], size, "<f8"), _matrix(x["far"], len(p), "<f4").astype(np.float32), ids, longest, k)
        found = best > -np.inf
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[found.ravel()], "vec_id": ids[where[found]], "score": best[found].astype("int64")})

    near = candidates.unionByName(asked).groupBy("block", "query_block").applyInPandas(compare, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
