"""Remove long passages that occur more than once anywhere in a corpus, exactly, by suffix sorting.

A corpus is too large for one suffix array. Each window of `length` bytes is
therefore filed under its smallest fingerprint of 32 bytes: equal windows
have the same one, at the same place. Neighbouring windows mostly share it
and travel as one segment. Only segments that meet others under their
fingerprint are sorted, a bounded lot at a time. Where a passage has too many
different surroundings for one lot, its segments are first cut finer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import free_names, join_counted, stored

GRAM = 32
# Windows of a text that are cut up at a time, and segments that are sorted together.
STRETCH, LOT = 1 << 22, 400
# Different segments of one fingerprint above which they are cut into runs of at most STEP windows.
CROWD, STEP = 3000, 16
RUN = "row bigint, start bigint, windows bigint, print bigint, same bigint"
RANDOM = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, fingerprint and its place for each segment of `text`."""
    whole, span = np.frombuffer(text, np.uint8), length - GRAM + 1
    for base in range(0, len(whole) - length + 1, STRETCH):
        part = whole[base : base + STRETCH + length - 1]
        h, k = RANDOM[part], 1
        while k < GRAM:
            h = h[:-k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + h[k:]
            k *= 2
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # High bits of the fingerprint, then the place: of equal fingerprints the first counts.
        ranked = (h & np.uint64(2**64 - 2**24)) | np.arange(len(h), dtype=np.uint64)
        n = len(ranked) - span + 1
        blocks = np.full(-(-len(ranked) // span) * span, np.uint64(2**64 - 1))
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(-1, span)
        onward = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        place = (np.minimum(back[:n], onward[span - 1 : span - 1 + n]) & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        yield base + first, np.diff(np.append(first, n)), h[place[first]].view(np.int64), base + place[first]


def finer(piece: bytes, count: int, length: int, step: int) -> Iterator[tuple[int, int, int]]:
    """First window, number of windows and key of the parts of a segment with `count` windows, at most `step` in each.

    Windows are grouped by their distance from the fingerprint's place, and the
    key is a hash of the bytes that all windows of a group share. Equal windows
    get equal keys; segments that only share a passage mostly part.
    """
    place = int(next(segments(piece, length))[3][0])
    for group in range((place - count + 1) // step, place // step + 1):
        last = place - group * step
        first = last - step + 1
        start = max(0, first)
        yield start, min(count - 1, last) - start + 1, xxhash.xxh3_64_intdigest(piece[last : first + length], group + 1)


def repeated_windows(pieces: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its first `counts` windows of `length` bytes occur anywhere else in the pieces.

    Two-stage suffix sorting: only suffixes smaller than their successor are
    sorted directly, one bucket of first bytes after the other. A scan over
    the buckets in order puts every other suffix in place: whenever a suffix
    is met, the one that starts a byte earlier is next in its own bucket.
    Windows that recur are then neighbours with a common prefix of `length`.
    """
    text = b"".join(pieces) + b"\x00\xff"
    t = np.frombuffer(text, np.uint8)
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    # A suffix is small if the next different byte is larger.
    change = np.flatnonzero(t[1:] != t[:-1])
    run = np.searchsorted(change, np.arange(len(t) - 1))
    run = np.minimum(run, len(change) - 1)
    small = np.append(t[change[run] + 1] > t[change[run]], True)
    smalls = np.flatnonzero(small)
    # Windows, and what follows each piece's last one up to a suffix that is sorted directly.
    ends = smalls[np.searchsorted(smalls, starts + counts)] + 1
    edges = np.zeros(len(t) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    needed = np.cumsum(edges[:-1]) > 0
    direct = np.flatnonzero(needed & small)
    lead = t[direct].astype(np.int32) * 256 + t[np.minimum(direct + 1, len(t) - 1)]
    by_lead = np.argsort(lead, kind="stable")
    direct, lead = direct[by_lead], lead[by_lead]
    sorted_small: list[list[int]] = [[] for _ in range(256)]
    for bucket in np.split(direct, np.flatnonzero(np.diff(lead)) + 1):
        if len(bucket):
            sorted_small[t[bucket[0]]] += sorted(bucket.tolist(), key=lambda p: text[p : p + length])
    induce = (needed & ~small).tolist()
    large: list[list[int]] = [[] for _ in range(256)]
    order: list[int] = []
    for byte in range(256):
        for bucket in (large[byte], sorted_small[byte]):
            for p in bucket:  # the bucket of large ones can grow meanwhile
                if p and induce[p - 1]:
                    large[text[p - 1]].append(p - 1)
            order += bucket
    window = np.zeros(len(t) + 1, np.int32)
    np.add.at(window, starts, 1)
    np.add.at(window, starts + counts, -1)
    places = np.array(order, np.int64)
    places = places[np.cumsum(window)[places] > 0]
    found = np.zeros(len(t), bool)
    ranked = places.tolist()
    same = np.fromiter((text[a : a + length] == text[b : b + length] for a, b in zip(ranked, ranked[1:])), bool, max(0, len(ranked) - 1))
    found[places[:-1][same]] = True
    found[places[1:][same]] = True
    return [found[s : s + n] for s, n in zip(starts, counts)]


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Columns row, start, windows: runs of windows that also occur elsewhere. `docs` has row (a 64-bit key) and text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (value.as_py() or "").encode("utf-8", "replace")
                for start, n, print_, _ in segments(text, length):
                    same = [xxhash.xxh3_64_intdigest(text[a : a + k + length - 1]) for a, k in zip(start.tolist(), n.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), row)), pa.array(start), pa.array(n), pa.array(print_), pa.array(np.array(same, np.uint64).view(np.int64))], ["row", "start", "windows", "print", "same"])

    return repeats_among(stored(docs.mapInArrow(cut, RUN), "substring-segments"), docs, length)


def repeats_among(runs: DataFrame, docs: DataFrame, length: int, step: int = STEP) -> DataFrame:
    """Columns row, start, windows: windows of the segments `runs` that also occur elsewhere among them.

    Where too many different segments meet, they are cut into runs of `step`
    windows; those that are still too many are cut into single windows, which
    are alike or do not meet, so no task ever compares a crowd.
    """
    met = runs.groupBy("print").agg(F.count("*").alias("_n"), F.min("same").alias("_a"), F.max("same").alias("_b")).where("_n > 1")
    met = stored(met.select("print", "_n", (F.col("_a") != F.col("_b")).alias("differ")), "substring-prints")
    met = stored(join_counted(runs, met, ["print"], "_n", ["row", "start"]).drop("_n"), "substring-met")
    kinds = met.groupBy("print", "same").agg(F.count("*").alias("copies"), F.first("differ").alias("differ"), F.min(F.struct("row", "start", "windows")).alias("one"))
    kinds = stored(kinds.where("copies > 1 or differ"), "substring-kinds")
    found = join_counted(met, kinds.where("copies > 1").select("print", "same", "copies"), ["print", "same"], "copies", ["row", "start"]).select("row", "start", "windows")

    different = kinds.where("differ")
    crowds = stored(different.groupBy("print").count().where(F.col("count") > CROWD).select("print"), "substring-crowds")
    if not crowds.isEmpty():
        def cut_finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for r in batch.to_pylist():
                    for at, n, key in finer(r["piece"], r["windows"], length, step):
                        out.append((r["row"], r["start"] + at, n, key, xxhash.xxh3_64_intdigest(r["piece"][at : at + n + length - 1])))
                row, start, windows, *hashes = zip(*out) if out else [()] * 5
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (row, start, windows)), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in hashes)],
                                                 ["row", "start", "windows", "print", "same"])

        parts = with_texts(different.join(crowds, "print", "left_semi"), docs, length).mapInArrow(cut_finer, RUN)
        found = found.unionByName(repeats_among(stored(parts, "substring-parts"), docs, length, 1))
        different = different.join(crowds, "print", "left_anti")

    def compare(lot: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, copies, start, hit in zip(lot["row"], lot["copies"], lot["start"], repeated_windows(list(lot["piece"]), lot["windows"].to_numpy(), length)):
            if copies == 1 and hit.any():
                turns = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                out += [(row, start + a, b - a) for a, b in turns.reshape(-1, 2)]
        return pd.DataFrame(out, columns=["row", "start", "windows"], dtype="int64")

    lots = max(1, -(-different.count() // LOT))
    lot = F.pmod(F.xxhash64("print"), F.lit(lots))
    return found.unionByName(with_texts(different, docs, length).groupBy(lot).applyInPandas(compare, "row bigint, start bigint, windows bigint"))


def with_texts(kinds: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """One segment of each of the `kinds`, with its bytes as `piece`."""
    wanted = kinds.groupBy("one.row").agg(F.collect_list(F.struct("print", "copies", "one.start", "one.windows")).alias("wanted"))
    wanted = stored(wanted.withColumnRenamed("row", "_row"), "substring-wanted")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value, asked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, asked = (value.as_py() or "").encode("utf-8", "replace"), asked.as_py()
                yield pa.RecordBatch.from_pylist([{"row": row, **a, "piece": text[a["start"] : a["start"] + a["windows"] + length - 1]} for a in asked],
                                                 schema=pa.schema([("row", pa.int64()), ("print", pa.int64()), ("copies", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("piece", pa.binary())]))

    once = docs.join(wanted, F.col("row") == F.col("_row")).select("row", "text", "wanted")
    return once.mapInArrow(fetch, "row bigint, print bigint, copies bigint, start bigint, windows bigint, piece binary")


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `kept` (UTF-8 bytes left), `n_bytes` (before), `n_removed` and `n_spans`.

    A byte goes if it lies in a string of `length` bytes that starts at any
    other place of the corpus too, in the same document or another; overlaps
    count, and all is judged on the input. What is left is bytes and not
    text, since a cut can fall within a character. A null text is empty.
    Columns with the names of the new ones are replaced.
    """
    row, spans_row, spans = free_names(docs, "row_key", "span_row", "spans")
    keyed = docs.withColumn(row, F.xxhash64(F.col(key), F.col(text)))
    # Rows alike in id and text share a key, and each other's spans: they are copies. They still count twice below.
    found = repeated_spans(keyed.select(F.col(row).alias("row"), F.col(text).alias("text")), length).distinct()
    found = found.groupBy(F.col("row").alias(spans_row)).agg(F.collect_list(F.struct("start", "windows")).alias(spans))
    found = stored(found, "substring-spans")
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    columns = [c for c in docs.columns if c.lower() not in new]
    joined = keyed.join(found, F.col(row) == F.col(spans_row), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 1000):
                batch, out = whole.slice(lo, 1000), []
                for value, marked in zip(batch.column(len(columns)), batch.column(len(columns) + 1)):
                    raw = (value.as_py() or "").encode("utf-8", "replace")
                    kept, at, count = [], 0, 0
                    for start, windows in sorted((s["start"], s["windows"]) for s in marked.as_py() or ()):
                        if start > at or not count:
                            kept.append(raw[at:start])
                            count += 1
                        at = max(at, start + windows + length - 1)
                    kept = b"".join([*kept, raw[at:]])
                    out.append((kept, len(raw), len(raw) - len(kept), count))
                new_columns = [pa.array(x, k) for x, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new_columns], [*columns, *new])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*columns).schema)
    return joined.select(*columns, F.col(text).alias("_whole"), F.col(spans).alias("_marked")).mapInArrow(
        remove, fields + "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
