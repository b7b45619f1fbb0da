"""Reusable DataFrame building blocks that stay safe under skewed keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows of one join key that a single task handles; keys
# holding more are split into parts.
ROWS_PER_TASK = 2_000_000


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, keys, order, n: int = 1) -> DataFrame:
    """Keep the `n` last rows of each key group by `order` (all descending).

    A rank filter on `row_number` lets Spark cut each group to `n` rows on the
    map side before the shuffle, so a hot key never ships all its rows.
    NULL keys form one group, as a null-safe comparison would.
    """
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _cols(order)])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_rows(df: DataFrame, keys, order) -> DataFrame:
    """Like `latest_by` with n = 1, for tables with large columns such as documents or images.

    The winners are picked on the key and order columns alone; then their rows
    are fetched by a hash join, so nothing large is ever sorted. `order` must
    end with a column that is unique within a key.
    """
    names = [*keys, *order]
    best = latest_by(df.select(*names), keys, order).select(*[F.col(c).alias(f"_best_{c}") for c in names])
    same = [F.col(c).eqNullSafe(F.col(f"_best_{c}")) for c in names]
    return df.join(best.hint("shuffle_hash"), same, "left_semi")


def cap_per_group(df: DataFrame, keys, order, n: int | None) -> DataFrame:
    """Keep at most `n` rows per key group, the first by ascending `order`.

    `n=None` keeps everything. The order must be total (end with a unique
    column) so the kept set does not depend on partitioning.
    """
    if n is None:
        return df
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def hot_key_parts(big: DataFrame, keys, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of `big` holding more than `rows_per_task` rows, with how many parts to split each into.

    One aggregate over the key columns, combined map-side. Its size is
    bounded by construction: the counts add up to the row total, so at most
    total / rows_per_task keys qualify, which keeps broadcasting it safe.
    """
    counts = big.groupBy(*keys).agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") > rows_per_task).select(
        *keys, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_parts")
    )


def partitions_for(df: DataFrame, rows_per_task: int) -> int:
    """How many partitions give each task at most about `rows_per_task` rows of `df`, but every core one.

    Counts `df`; that is cheap for a stored table, whose files know their row numbers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def salted_join(big: DataFrame, small: DataFrame, on, how: str = "inner", rows_per_task: int = ROWS_PER_TASK,
                salt_source=None, keep_big_unbroadcast: bool = False, hot: DataFrame | None = None,
                reduce: Callable[[DataFrame], DataFrame] | None = None, partitions: int | None = None) -> DataFrame:
    """Join a large table whose keys may be hot to a table with few rows per key.

    Every key of `big` holding more than `rows_per_task` rows is split into
    enough parts (`_salt`, from a hash of `salt_source`, by default all of
    `big`'s columns) that none exceeds it, and `small`'s rows of that key are
    repeated once per part; other keys keep one part. Even a key holding a
    third of all rows is spread over many tasks. The result keeps `_salt`,
    so grouping by the join keys plus `_salt` right after needs no shuffle.
    `hot` may pass a precomputed `hot_key_parts(big, on, rows_per_task)`
    when `big` is joined repeatedly. `reduce` is applied to `big` once its
    parts are in place and before its rows are repeated per row of `small`;
    it may group by the join keys, `_salt` and more without another shuffle.
    `partitions` (see `partitions_for`) fixes into how many partitions both
    sides are dealt, so that a task's memory does not depend on the session's
    number of shuffle partitions.
    """
    on = [on] if isinstance(on, str) else list(on)
    source = [F.col(c) for c in (salt_source or big.columns)]
    hot = F.broadcast(hot if hot is not None else hot_key_parts(big, on, rows_per_task))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    b = big.join(hot, on, "left").withColumn("_salt", F.pmod(F.xxhash64(*source), parts).cast("int")).drop("_parts")
    s = small.join(hot, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    if partitions:
        b, s = b.repartition(partitions, *on, "_salt"), s.repartition(partitions, *on, "_salt")
    elif reduce is not None:
        b = b.repartition(*on, "_salt")
    if reduce is not None:
        b = reduce(b)
    if keep_big_unbroadcast:
        b = b.hint("merge")
    return b.join(s, on + ["_salt"], how)


def next_in_order(df: DataFrame, keys, order_col: str, bucket: Column, out: str = "next_value") -> DataFrame:
    """Add the next `order_col` value within each key, in ascending order.

    A plain window over the key would put a whole hot key (for example one
    farm's entire history) into one task. Rows are instead ordered within
    (key, bucket) slices, and the last row of a slice takes the first value of
    the key's next non-empty slice from a small per-slice table.
    """
    keys = list(keys)
    data = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(order_col)
    data = data.withColumn(out, F.lead(order_col).over(w))
    firsts = data.groupBy(*part).agg(F.min(order_col).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    nexts = firsts.withColumn("_next_first", F.lead("_first").over(wb)).select(*part, "_next_first")
    joined = data.join(nexts, part, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_next_first"))).drop("_next_first", "_bucket")
