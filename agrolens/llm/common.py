"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from agrolens.session import run_dir

# The white space that separates words and is stripped from lines: space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITE = r"\x20\x09-\x0D"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `{root}/{name}.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` under the session's shared folder and return the written table.

    Later steps start from complete files, so a lost executor costs a reread
    and not the work that made them, and Spark knows the table's true size
    when it picks a join.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, small: DataFrame, on: str, by: str, parts: int = 16) -> DataFrame:
    """`rows` left-joined with `small`, which has one row per key `on`.

    Rows that share a key are dealt to `parts` tasks by the column `by`, so a
    key that very many rows have does not land in one task.
    """
    part = F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")
    spread = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(spread, [on, "_part"], "left").drop("_part")


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str, by: list[str], shares: int = 1000) -> DataFrame:
    """Inner join of `rows` with `keys`, which has one row per key and in `count` how many rows have it.

    A key that more than one in `shares` rows have is split. Rows are dealt to
    its parts by a hash of their columns `by` and, for rows alike in these, by
    the task that reads them; the key is repeated for each part. There are
    fewer than `shares` such keys, so their list is broadcast.
    """
    part, parts = free_names(rows.select(*rows.columns, *[F.lit(0).alias(c) for c in keys.columns if c not in on]), "_part", "_parts")
    total = max(shares, keys.agg(F.sum(count)).first()[0] or 0)
    number = F.ceil(F.col(count) * shares / total).cast("int")
    frequent = F.broadcast(keys.where(number > 1).select(*on, number.alias(parts)))
    dealt = rows.join(frequent, on, "left").withColumn(part, F.pmod(F.xxhash64(*by, F.spark_partition_id()), F.coalesce(parts, F.lit(1))).cast("int")).drop(parts)
    return dealt.join(keys.withColumn(part, F.explode(F.sequence(F.lit(0), number - 1))), [*on, part]).drop(part)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """`names`, each with underscores in front until no column of `df` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
        taken.add(name.lower())
    return out


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Words of `text`: maximal runs of characters other than white space (0 for null)."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE}]+")).cast("long")


def uniform(seed: int, *keys) -> Column:
    """A number strictly between 0 and 1 that depends only on the keys and the seed."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def map_texts(docs: DataFrame, work: Callable[[list[bytes]], list], fields: str, text: str = "text", most_bytes: int = 4 << 20) -> DataFrame:
    """`docs` with the columns `fields` that `work` returns for lists of whole UTF-8 texts.

    `work` gets at most about `most_bytes` of text at once, or a single longer
    text, and returns one list or array per field. A null text comes as an
    empty one. Columns of these names in `docs` are replaced.
    """
    new = [f.split()[0] for f in fields.split(", ")]
    columns = [c for c in docs.columns if c.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(columns)).to_pylist()]
            taken = np.cumsum([len(t) for t in texts]) // most_bytes
            ends = [*(np.flatnonzero(np.diff(taken)) + 1), len(texts)] if texts else []
            for lo, hi in zip([0, *ends], ends):
                made = zip(pa.schema(to_arrow_schema(results)), work(texts[lo:hi]))
                old = batch.slice(lo, hi - lo).columns[:-1]
                yield pa.RecordBatch.from_arrays([*old, *(pa.array(v, f.type) for f, v in made)], [*columns, *new])

    results = StructType.fromDDL(fields)
    whole = F.col(text).cast("binary").alias(free_names(docs, "whole_text")[0])
    schema = StructType([*docs.select(*[F.col(f"`{c}`") for c in columns]).schema, *results])
    return docs.select(*[F.col(f"`{c}`") for c in columns], whole).mapInArrow(run, schema)
