"""Drop lines that many documents share, by probing a sharded minimal perfect hash.

The lines to drop are numbered by a minimal perfect hash, shard by shard, so
a shard is three plain arrays: fingerprint, document count and keeper. Tasks
hold those arrays and look their documents' lines up in them. Where the index
is too large for that, the hashes of lines travel to their shards. No line of
text is ever shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolens.llm.common import free_names, stored

SPACE = " \t\n\x0b\f\r"
# Keys per shard, and bytes of index up to which every task holds all shards.
SHARD_KEYS = 100_000
INDEX_BYTES = 32 * 1024 * 1024
# Lines that one task looks up in a shard of a larger index.
PROBES = 1_000_000


def line_hashes(lines: list[str], min_chars: int) -> list[int]:
    """Hash of each line stripped of white space and with A-Z lower-cased; 0 for lines under `min_chars` characters."""
    digest, out = xxhash.xxh3_64_intdigest, []
    for line in lines:
        line = line.strip(SPACE)
        out.append(digest(line.encode("utf-8", "replace").lower()) or 1 if len(line) >= min_chars else 0)
    return out


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys ^ np.uint64((level * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) % np.uint64(size)


class PerfectHash:
    """Numbers n distinct 64-bit keys 0 to n-1 in about three bits a key.

    Each level is a bit table of twice the keys left; keys alone in their
    slot set its bit and are done, the others go to the next level. A key's
    number is how many bits are set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.bitwise_count(bits).astype(np.int64) for bits in levels]
        before = np.cumsum([0, *(int(x.sum()) for x in ones)])
        self.ranks = [b + np.cumsum(x) - x for b, x in zip(before, ones)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = -(-2 * len(keys) // 64)
            slots = _slots(keys, len(levels), words * 64)
            alone = np.bincount(slots.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[slots]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for keys it was not built on, any number or -1."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = _slots(keys[left], level, len(bits) * 64)
            word, bit = (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (ranks[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return out


def build_index(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index of the lines found in at least `min_docs` documents: one row per shard.

    Columns: shard, shards (how many there are), levels (bit tables of the
    hash), fingerprints, counts and keepers (largest id that holds the line).
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({*line_hashes((t.as_py() or "").split("\n"), min_chars)} - {0}) for t in batch.column(1)]
            flat = np.array([h for x in found for h in x], np.uint64).view(np.int64)
            where = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([pa.array(flat), batch.column(0).take(where)], ["line", "doc"])

    ids = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63))).alias("doc"), F.col(text).alias("text"))
    lines = ids.mapInArrow(hashes, "line bigint, doc bigint")
    common = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper")).where(F.col("n") >= min_docs)
    common = stored(common, "line-counts")
    shards = max(1, -(-common.count() // SHARD_KEYS))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["line"].to_numpy().view(np.uint64)
        table = PerfectHash.build(keys)
        order = np.argsort(table.numbers(keys))
        arrays = [group[c].to_numpy()[order].astype(t).tobytes() for c, t in (("line", "<i8"), ("n", "<i8"), ("keeper", "<i8"))]
        return pd.DataFrame([[int(group["shard"].iloc[0]), shards, [x.tobytes() for x in table.levels], *arrays]],
                            columns=["shard", "shards", "levels", "fingerprints", "counts", "keepers"])

    sharded = common.withColumn("shard", F.pmod(F.shiftright("line", 20), F.lit(shards)).cast("int"))
    return stored(sharded.groupBy("shard").applyInPandas(
        build, "shard int, shards int, levels array<binary>, fingerprints binary, counts binary, keepers binary"), "line-index")


class Shards:
    """Index shards held by a task: which of many line hashes are to go from their documents."""

    def __init__(self, rows: list, total: int):
        self.total = total
        self.held = {r["shard"]: (PerfectHash([np.frombuffer(x, "<u8") for x in r["levels"]]), np.frombuffer(r["fingerprints"], "<u8"), np.frombuffer(r["keepers"], "<i8")) for r in rows}

    def drop(self, lines: np.ndarray, owner: np.ndarray) -> np.ndarray:
        drop, home = np.zeros(len(lines), bool), home_shard(lines, self.total)
        for shard, (table, fingerprints, keepers) in self.held.items():
            mine = np.flatnonzero((home == shard) & (lines != 0))
            at = table.numbers(lines[mine])
            mine, at = mine[at >= 0], at[at >= 0]
            drop[mine] = (fingerprints[at] == lines[mine]) & (keepers[at] != owner[mine])
        return drop


def home_shard(lines: np.ndarray, total: int) -> np.ndarray:
    return (lines.view(np.int64) >> 20) % total


def _without(docs: DataFrame, min_chars: int, text: str, drop: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray], spare: tuple = ()) -> DataFrame:
    """`docs` without the lines that `drop(rows, line hashes, lines per row)` marks, and without the columns `spare`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 1000):
                batch = whole.slice(lo, 1000)
                split = [(t.as_py() or "").split("\n") for t in batch.column(batch.schema.names.index(text))]
                n = np.array([len(x) for x in split], np.int64)
                marked = drop(batch, np.array([h for x in split for h in line_hashes(x, min_chars)], np.uint64), n)
                ends = np.cumsum(n)
                gone = np.add.reduceat(marked, ends - n, dtype=np.int64) if len(n) else n
                texts = ["\n".join(x if not g else [y for y, d in zip(x, marked[e - len(x) : e]) if not d]) for x, g, e in zip(split, gone, ends)]
                columns = {name: c for name, c in zip(batch.schema.names, batch.columns) if name not in spare}
                columns |= {text: pa.array(texts, pa.string()), "n_lines": pa.array(n), "n_dropped": pa.array(gone)}
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    fields = [T.StructField(f.name, T.StringType() if f.name == text else f.dataType) for f in docs.schema if f.name not in spare]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))


def _probe_by_shard(docs: DataFrame, index: DataFrame, total: int, min_chars: int, key: str, text: str) -> DataFrame:
    """Drop lines by an index too large for one task: line hashes travel to their shard, and those to go come back."""
    row, check, gone = free_names(docs, "row_key", "row_check", "gone_lines")
    # Rows alike in id and text share these keys, and have the same lines to drop.
    docs = docs.withColumns({row: F.xxhash64(key, text), check: F.hash(key, text)})

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({*line_hashes((t.as_py() or "").split("\n"), min_chars)} - {0}) for t in batch.column(3)]
            lines = np.array([h for x in found for h in x], np.uint64)
            where = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([*[batch.column(i).take(where) for i in range(3)], pa.array(lines.view(np.int64)), pa.array(home_shard(lines, total).astype(np.int32))],
                                             ["row", "check", "doc", "line", "shard"])

    source = docs.select(F.col(row).alias("row"), F.col(check).alias("check"), F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63))).alias("doc"), F.col(text).alias("text"))
    lines = stored(source.mapInArrow(hashes, "row bigint, check int, doc bigint, line bigint, shard int"), "line-probes")
    # A shard that very many lines ask for, such as one with a very common line, is repeated for several tasks.
    parts = stored(lines.groupBy("shard").agg(F.ceil(F.count("*") / PROBES).cast("int").alias("parts")), "line-shards")
    asked = lines.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("row", "line"), "parts").cast("int")).drop("parts")
    held = index.join(F.broadcast(parts), "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def probe(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        marked = Shards(shard.to_dict("records"), total).drop(asked["line"].to_numpy().view(np.uint64), asked["doc"].to_numpy())
        return asked.loc[marked, ["row", "check", "line"]]

    found = asked.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInPandas(probe, "row bigint, check int, line bigint")
    found = found.groupBy(F.col("row").alias(row), F.col("check").alias(check)).agg(F.collect_set("line").alias(gone))

    def drop(rows: pa.RecordBatch, lines: np.ndarray, n: np.ndarray) -> np.ndarray:
        marked, ends = np.zeros(len(lines), bool), np.cumsum(n)
        for i, listed in enumerate(rows.column(rows.schema.names.index(gone)).to_pylist()):
            if listed:
                part = slice(ends[i] - n[i], ends[i])
                marked[part] = np.isin(lines[part].view(np.int64), np.array(listed, np.int64))
        return marked

    return _without(docs.join(stored(found, "lines-to-drop"), [row, check], "left"), min_chars, text, drop, (row, check, gone))


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without lines that at least `min_docs` documents hold, except in the largest id holding each.

    Lines are compared stripped of white space and with A-Z lower-cased; only
    those of at least `min_chars` characters then can be dropped, with all
    their repeats. Adds `n_lines` (before dropping) and `n_dropped`,
    replacing columns of these names.

    A null or empty text is one empty line and comes back empty. Each row
    counts as a document; rows that share the largest id all keep the line,
    and a null id is the smallest.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_lines", "n_dropped")])
    index = build_index(docs, min_chars, min_docs, key, text)
    size, total = index.agg(F.sum(F.length("fingerprints") + F.length("keepers")), F.max("shards")).first()
    if (size or 0) > INDEX_BYTES:
        return _probe_by_shard(docs, index, total, min_chars, key, text)
    shards = docs.sparkSession.sparkContext.broadcast(index.select("shard", "levels", "fingerprints", "keepers").collect())

    def drop(rows: pa.RecordBatch, lines: np.ndarray, n: np.ndarray) -> np.ndarray:
        ids = pc.fill_null(rows.column(rows.schema.names.index(key)).cast(pa.int64()), -(2**63)).to_numpy(zero_copy_only=False)
        return Shards(shards.value, total or 1).drop(lines, np.repeat(ids, n))

    return _without(docs, min_chars, text, drop)
