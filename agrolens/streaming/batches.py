"""Micro-batch sinks that stay exact across stops, restarts and replays.

Structured Streaming replays a micro-batch after a failure with the same
batch id. Each sink here writes a batch's rows to its own folder
`{table}/batch_id={id}`, replacing it whole, so a replay rewrites the same
folder instead of adding rows twice. Keyed tables are merged on read: the
current table keeps, per key, the row with the greatest version, which is
the same however often a batch was applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrolens.operators.common import latest_by
from agrolens.operators.sinks import path_exists

BatchWriter = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows in `{table}/batch_id={batch_id}`, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All stored micro-batch rows of `table` (with `batch_id`), or None before the first batch."""
    if not path_exists(spark, table):
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema + ", batch_id bigint")
    return r.parquet(table)


def _latest_compaction(spark: SparkSession, table: str) -> int | None:
    """The newest batch id folded into `{table}/_compacted`, or None."""
    root = f"{table}/_compacted"
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [int(st.getPath().getName()[len("upto="):]) for st in fs.listStatus(path)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{st.getPath().getName()}/_SUCCESS"))]
    return max(done) if done else None


def merged_view(spark: SparkSession, table: str, keys, order, schema: str | None = None) -> DataFrame | None:
    """The keyed table: per key, the stored row with the greatest `order` (merge on read).

    Reads the newest compaction (see `compact`) plus only the micro-batches
    stored after it; the `batch_id` filter prunes older batch folders.
    """
    rows = read_batches(spark, table, schema)
    if rows is None:
        return None
    upto = _latest_compaction(spark, table)
    if upto is not None:
        rows = rows.where(rows["batch_id"] > upto).drop("batch_id")
        rows = spark.read.parquet(f"{table}/_compacted/upto={upto}").unionByName(rows)
    return latest_by(rows, keys, order).drop("batch_id")


def compact(spark: SparkSession, table: str, keys, order, schema: str | None = None) -> int | None:
    """Fold the stored micro-batches of a keyed table into one merged copy.

    Merges the newest compaction with the batches stored after it, up to the
    newest stored batch, writes the result to `{table}/_compacted/upto={id}`
    and returns that id; later views read it plus newer batches only.
    Nothing is deleted, and because the merge keeps the greatest version per
    key, a view gives the same rows with or without compaction. With no new
    batch since the last compaction nothing is written.
    """
    rows = read_batches(spark, table, schema)
    if rows is None:
        return None
    newest = rows.agg(F.max("batch_id")).first()[0]
    upto = _latest_compaction(spark, table)
    if newest is None or (upto is not None and newest <= upto):
        return upto
    part = rows.where(rows["batch_id"] <= newest)
    if upto is not None:
        part = part.where(part["batch_id"] > upto).drop("batch_id")
        part = spark.read.parquet(f"{table}/_compacted/upto={upto}").unionByName(part)
    merged = latest_by(part, keys, order).drop("batch_id")
    merged.write.mode("overwrite").parquet(f"{table}/_compacted/upto={newest}")
    return newest


def run_available(stream: DataFrame, handler: BatchWriter, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress (source offsets and any aggregation state) lives in
    `checkpoint`; a later call with the same checkpoint continues after the
    last committed batch.
    """
    q: StreamingQuery = (
        stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
