"""Pack documents into fixed-length token sequences by concatenating and cutting.

Two passes over partition totals give every document its place in one long
stream of tokens: the first pass tokenizes and counts within each partition,
the second adds what all earlier partitions hold. Cutting the stream every
`length` tokens then needs no shuffle of texts or tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolens.llm.common import stored

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def tokenizer(ranks_file: str):
    """The byte-level BPE of a rank file (lines of base64 token and id); marks such as end-of-text are ordinary text."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def tokenize(docs: DataFrame, ranks_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns: key, ids (little-endian 32-bit, `end_id` last), n_tokens, part, and before (tokens earlier in this part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = tokenizer(ranks_file).encode_to_numpy, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            texts = batch.column(1)
            for lo in range(0, len(batch), 500):  # so that few documents are held as tokens at once
                ids = [np.concatenate([encode(t.as_py() or "", disallowed_special=()).astype("<u4", copy=False), end]) for t in texts[lo : lo + 500]]
                n = np.array([len(x) for x in ids], dtype="int64")
                places = before + np.cumsum(n) - n
                before += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo : lo + 500], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(n),
                     pa.array(np.full(len(n), part, "int32")), pa.array(places)], ["doc_id", "ids", "n_tokens", "part", "before"])

    source = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids binary, n_tokens bigint, part int, before bigint")


def pack(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents as pieces of sequences of `length` tokens.

    One row per piece: doc_id, start (its document's tokens before it),
    length, ids (its tokens, little-endian 32-bit), doc_tokens, sequence_id
    and offset (its place in the sequence). Every token of every document is
    in exactly one piece, and only the last sequence can be short.

    A null or empty text is the end token alone. Rows with the same key are
    separate documents. An empty table gives no pieces. Columns of `docs`
    other than key and text are ignored.
    """
    tokens = stored(tokenize(docs, ranks_file, end_id, key, text), "pack-tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("part").alias("_part"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    placed = tokens.join(stored(bases, "pack-bases"), F.col("part") == F.col("_part"))
    at, n = F.col("_base") + F.col("before"), F.col("n_tokens")

    def piece(sequence):
        start = F.greatest(sequence * length - at, F.lit(0))
        size = F.least((sequence + 1) * length - at, n) - start
        return F.struct(start.alias("start"), size.alias("length"), sequence.alias("sequence_id"), (at + start - sequence * length).alias("offset"),
                        F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    sequences = F.sequence(F.floor(at / length), F.floor((at + n - 1) / length))
    pieces = placed.select("doc_id", n.alias("doc_tokens"), F.explode(F.transform(sequences, piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")
