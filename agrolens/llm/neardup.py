"""Groups of near copies: an exact Jaccard join of word n-gram sets by PartEnum signatures.

Sets of similar size form a band. Two sets of a band with a Jaccard similarity
of 0.8 differ in few elements, so when the space of elements is cut into
enough parts, some parts hold no difference. Each set signs subsets of parts;
similar sets then share a signature, which an ordinary join finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import free_names, spread_join, stored
from agrolens.llm.graph import components

WORDS = 5
# Linked: 100 * intersection >= 80 * union.
PERCENT = 80
# The largest size of a band over its smallest.
BAND = 1.6
# Groups of parts that a set signs. Small sets need no more for certainty; for
# larger ones, a pair at the threshold agrees in each group with a chance of
# over one half, and misses all of them about once in a billion.
GROUPS = 28
# Smallest hashes of a set that are kept to estimate its similarity to others,
# and the estimate from which two sets are taken to belong to one cluster.
SKETCH, AKIN = 128, 0.45
# Sets in a block: a task compares at most two blocks of a cluster.
BLOCK = 100


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's word 5-grams, A-Z in lower case; of all its words if they are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for j in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[j : len(h) - n + 1 + j]
    return np.unique(mix(out))


def set_key(elements: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - 2**63


@lru_cache(maxsize=None)
def band(i: int) -> tuple[int, int]:
    """Smallest and largest set size of band i."""
    low = 1 if i == 0 else band(i - 1)[1] + 1
    return low, int(low * BAND)


def signatures(elements: np.ndarray) -> np.ndarray:
    """Signatures of a set, for its own band and for the next if it can be similar to a set there.

    Parts come in groups of three, and every two parts of a group are signed
    together. The sets of a pair differ in at most k elements, and there are
    more than k / 2 groups, so one group holds at most one difference and two
    of its parts agree. Empty parts sign nothing; small sets are therefore cut
    up several times in different ways.
    """
    out, i = [], 0
    while band(i)[1] < len(elements):
        i += 1
    while 100 * len(elements) >= PERCENT * band(i)[0]:
        k = 2 * band(i)[1] * (100 - PERCENT) // (100 + PERCENT)
        groups = k // 2 + 1
        for seed in range(-(-9 // groups) if k else 0):
            x = mix(elements + np.uint64(1000 * i + seed + 1))
            group = x % np.uint64(groups)
            near = group < GROUPS
            part = (group[near] * np.uint64(3) + (x[near] >> np.uint64(40)) % np.uint64(3)).astype(np.int64)
            signed = min(groups, GROUPS)
            sums, held = np.zeros(3 * signed, np.uint64), np.bincount(part, minlength=3 * signed)
            np.add.at(sums, part, mix(x[near]))
            sums, held = sums.reshape(-1, 3), held.reshape(-1, 3)
            place = np.arange(signed, dtype=np.uint64) + np.uint64(1000 * (100 * i + seed))
            for a, b in ((0, 1), (0, 2), (1, 2)):
                both = mix(mix(sums[:, a] + np.uint64(a)) + mix(sums[:, b] + np.uint64(b + 7)) * np.uint64(3) + place)
                out.append(both[held[:, a] + held[:, b] > 0])
        i += 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect everything the given sets connect: pairs of ids, none of them redundant."""
    values, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    size = np.array([len(s) for s in sets])
    owner, shared = np.repeat(np.arange(len(sets)), size), count[at] > 1
    at, owner = (np.cumsum(count > 1) - 1)[at[shared]], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    for lo in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        a, b = np.searchsorted(at, [lo, lo + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], at[a:b] - lo] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    linked = 100 * common >= PERCENT * (size[:, None] + size[None] - common)
    root = np.arange(len(sets))
    out = []
    for a, b in zip(*np.nonzero(np.triu(linked, 1))):
        if root[a] != root[b]:
            root[root == root[b]] = root[a]
            out.append((int(ids[a]), int(ids[b])))
    return out


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest id that a document is linked with, directly or through others.

    Documents link when their sets of word 5-grams have a Jaccard similarity
    of 0.8 or more. Documents with the same set are one node throughout, so
    masses of copies cost no more than one. A text that is null or has no
    word links with nothing. Rows with a null id are left out; repeated rows
    come back repeated. Other columns are ignored.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            n, node, signed, least = [], [], [], []
            for t in batch.column(1):
                s = shingles(t.as_py())
                n.append(len(s))
                least.append((s[:SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32))  # the set is sorted
                node.append(set_key(s) if len(s) else None)
                signed.append([] if node[-1] in seen else signatures(s).view(np.int64))  # copies in a task sign once
                if len(seen) < 1_000_000:
                    seen.add(node[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(signed, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int32()))],
                                              ["doc_id", "n_shingles", "node", "signed", "least"])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(rows.mapInArrow(sign, "doc_id bigint, n_shingles bigint, node bigint, signed array<bigint>, least array<int>"), "near-sets")
    signed = sets.where("node is not null").select("node", F.explode("signed").alias("signature"))
    hubs = signed.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").drop("last")
    met = stored(signed.join(hubs, "signature").where("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "near-met")

    # Sets that share nothing but a common passage also meet. They must not string unrelated documents together to one
    # huge cluster, so only sets whose sketches are akin do; a linked pair meets some fifteen times over, mostly alone.
    sketches = sets.where("node is not null").groupBy("node").agg(F.first("least").alias("least"))
    both = met.join(sketches.select(F.col("node").alias("a"), F.col("least").alias("x")), "a").join(sketches.select(F.col("node").alias("b"), F.col("least").alias("y")), "b")
    union = F.slice(F.sort_array(F.transform(F.array_union("x", "y"), lambda v: F.shiftrightunsigned(v.cast("bigint") * 4294967296, 32))), 1, SKETCH)
    shared = F.transform(F.array_intersect("x", "y"), lambda v: F.shiftrightunsigned(v.cast("bigint") * 4294967296, 32))
    clusters = components(both.where(F.size(F.array_intersect(union, shared)) >= AKIN * F.size(union)).select("a", "b"))

    copies = stored(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "near-copies")
    members = stored(clusters.select("node", F.col("root").alias("cluster")).join(copies.select("node", "first"), "node"), "near-members")

    # Every member is compared with those of its own block and of the cluster's first one. That joins most of a
    # cluster, and only what is still apart from the cluster's largest part is then compared with all others.
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    deal = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    dealt = members.join(stored(blocks, "near-blocks"), "cluster").select("node", "first", "cluster", deal("blocks").alias("own"), F.lit(1).alias("front"), "blocks")
    found = stored(links_between_blocks(rows, dealt), "near-links")
    roots = components(found)

    parts = members.join(roots, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
    sizes = parts.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("total")).where(f"total > {BLOCK} and total > top.n")
    largest = stored(largest.select("cluster", F.col("top.part").alias("largest"), F.ceil((F.col("total") - F.col("top.n")) / BLOCK).cast("int").alias("front"),
                                    F.ceil(F.col("top.n") / BLOCK).cast("int").alias("behind")), "near-largest")
    if not largest.isEmpty():
        own = F.when(F.col("part") == F.col("largest"), F.col("front") + deal("behind")).otherwise(deal("front"))
        apart = parts.join(largest, "cluster").select("node", "first", "cluster", own.alias("own"), "front", (F.col("front") + F.col("behind")).alias("blocks"))
        roots = components(found.unionByName(links_between_blocks(rows, apart)))

    least = stored(roots.join(copies, "node").groupBy("root").agg(F.min("first").alias("component_id")), "near-least")
    linked = spread_join(roots, least, "root", "node").select("node", "component_id")
    named = copies.join(linked, "node", "left").where("copies > 1 or component_id is not null")
    named = stored(named.select("node", F.coalesce("component_id", "first").alias("component_id")), "near-named")
    return spread_join(sets.select("doc_id", "n_shingles", "node"), named, "node", "doc_id").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def links_between_blocks(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between sets of a cluster, found block by block.

    `members` has node, first (a document with that set), cluster, own (its
    block), front and blocks. The first `front` of a cluster's `blocks` blocks
    are compared with all, the others with those and within themselves.
    """
    members = stored(members, "near-dealt")
    members = F.broadcast(members) if members.count() <= 1_000_000 else members  # about 60 MB
    # An id can come with several texts: all are sent, and the one that makes the set is used.
    texts = rows.join(members, F.col("doc_id") == F.col("first")).withColumn("hash", F.xxhash64("text")).dropDuplicates(["node", "hash"])
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("own") < F.col("front"), F.col("blocks")).otherwise(F.col("front")) - 1))
    pairs = texts.select("node", "text", "cluster", "own", other.alias("other"))
    pairs = pairs.select("node", "text", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = {n: s for n, s in zip(group["node"], map(shingles, group["text"])) if n == set_key(s)}
        return pd.DataFrame(links(np.array([*sets]), [*sets.values()]) if sets else [], columns=["a", "b"], dtype="int64")

    return pairs.groupBy("cluster", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of near copies: that with the smallest id, null last.

    Every row is judged by its own text, also where ids are repeated or null.
    """
    row = free_names(docs, "row_number")[0]
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "near-rows")  # numbers only last once written
    copies = stored(near_duplicates(rows, row, text).where("component_id != doc_id").select("doc_id", "component_id"), "near-copies-found")
    members = copies.unionByName(copies.select(F.col("component_id").alias("doc_id"), "component_id").distinct())
    members = members.join(rows.select(F.col(row).alias("doc_id"), F.col(key).alias("id")), "doc_id")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias("kept"))
    gone = stored(members.join(kept, F.col("doc_id") == F.col("kept"), "left_anti").select(F.col("doc_id").alias("_gone")), "near-gone")
    gone = F.broadcast(gone) if gone.count() <= 4_000_000 else gone  # about 60 MB
    return rows.join(gone, F.col(row) == F.col("_gone"), "left_anti").drop(row)
