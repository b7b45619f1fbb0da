"""Writing layers: Parquet tables, partition-replacing JSON, documents and snapshots.

Every writer replaces exactly what it owns: a whole table, or only the
partitions present in the data it writes (dynamic partition overwrite), so
a rerun is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from agrolens.operators.imagery import latest_copies
from agrolens.session import shared_dir

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Adaptive execution merges shuffle partitions until each holds at least this much.
LEAST_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def write_parquet_layer(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the table at `path` with `df`."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at `path`, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution keep every core busy within this block, however few bytes there are."""
    before = spark.conf.get(LEAST_PARTITION, None)
    spark.conf.set(LEAST_PARTITION, "1b")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LEAST_PARTITION)
        else:
            spark.conf.set(LEAST_PARTITION, before)


def write_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> None:
    """Replace only the partitions of `path` that `df` holds; others stay untouched.

    Dynamic partition overwrite is only needed when `path` already holds
    partitions; a first write into a new folder is a plain write, which
    avoids committing every partition folder one by one. Rows are first
    gathered by partition, so the number of files follows the data and not
    the number of tasks; adaptive execution splits partitions that are large.
    Many small partitions are shared out among all cores, since creating
    their files takes far longer than writing the few rows of each.
    """
    df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode("overwrite").partitionBy(*partition_by)
    if path_exists(df.sparkSession, path):
        w = w.option("partitionOverwriteMode", "dynamic")
    if fmt == "json":
        w = w.options(**JSON_OPTIONS)
    with small_tasks(df.sparkSession):
        w.format(fmt).save(path)


def write_json_records(df: DataFrame, path: str, partition_by=()) -> None:
    """Flat JSON records; with `partition_by`, a rerun replaces only the partitions it writes.

    NULL fields are written as null rather than dropped, and timestamps keep their microseconds.
    """
    if partition_by:
        write_partitions(df, path, partition_by, fmt="json")
    else:
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def land_archive_responses(responses: DataFrame, root: str) -> None:
    """Store each whole response body under its city and period, replacing the same city and period.

    `responses` holds city, start_date, end_date and body (one-line JSON).
    """
    docs = responses.select("city", "start_date", "end_date", F.col("body").alias("value"))
    write_partitions(docs, root, ["city", "start_date", "end_date"], fmt="text")


def feature_collection_documents(df: DataFrame, keys, properties, sort_by) -> DataFrame:
    """One feature-collection document per key group, as one-line JSON text in `document`.

    Features have null geometry and the given properties; NULL values are
    written as null. Groups are bounded by the series' cap.
    """
    props = F.struct(*[F.col(c) for c in properties])
    feat = F.struct(*[F.col(c) for c in sort_by], F.lit("Feature").alias("type"),
                    F.lit(None).cast("string").alias("geometry"), props.alias("properties"))
    g = df.groupBy(*keys).agg(F.sort_array(F.collect_list(feat)).alias("_features"))
    g = g.withColumn("_features", F.transform("_features", lambda f: F.struct(
        f["type"].alias("type"), f["geometry"].alias("geometry"), f["properties"].alias("properties"))))
    doc = F.struct(F.lit("FeatureCollection").alias("type"), F.col("_features").alias("features"))
    return g.select(*keys, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def write_collection_documents(grouped: DataFrame, features: str, path: str, keys, properties) -> None:
    """Render already grouped, sorted feature arrays as one document per key group and write them.

    `grouped` holds the keys and an array column `features` of structs that
    carry the `properties` fields; only the groups written are replaced.
    """
    feats = F.transform(features, lambda f: F.struct(
        F.lit("Feature").alias("type"), F.lit(None).cast("string").alias("geometry"),
        F.struct(*[f[p].alias(p) for p in properties]).alias("properties")))
    doc = F.struct(F.lit("FeatureCollection").alias("type"), feats.alias("features"))
    docs = grouped.select(*keys, F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))
    write_partitions(docs, path, list(keys), fmt="text")


def write_feature_collections(df: DataFrame, path: str, keys, properties, sort_by) -> None:
    """Write one document per key group, replacing only the groups written."""
    docs = feature_collection_documents(df, keys, properties, sort_by)
    write_partitions(docs.select(*keys, F.col("document").alias("value")), path, list(keys), fmt="text")


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or None when nothing is stored at `path` yet."""
    if not path_exists(spark, path):
        return None
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except AnalysisException:
        return None


def land_images(images: DataFrame, path: str, existing: DataFrame | None = None) -> DataFrame:
    """Write a new image snapshot: the latest copy per city and filename of `existing` and `images` together.

    Both hold city, filename, fetched_at, file_id, length and content. A copy
    older than the stored one changes nothing. `path` must not be where
    `existing` is read from. Returns the rows read back from `path`.
    """
    if existing is not None:
        images = latest_copies(existing.unionByName(images))
    images.write.mode("overwrite").parquet(path)
    return images.sparkSession.read.parquet(path)


def write_missing_units(spark: SparkSession, df, table: str, unit_cols, schema: str,
                        candidates: DataFrame | None = None) -> DataFrame:
    """Write into `table` the units of work (for example city-years) it does not hold yet.

    `table` is partitioned by `unit_cols`. Before writing, the units about to
    be written are recorded in `{table}/_intent`; once the write commits they
    are recorded in `{table}/_done`. A unit present in the table counts as
    complete when it was never in intent (it predates this job) or is in
    done. A run stopped at any moment therefore leaves its units incomplete,
    and the next run replaces their partitions whole; complete units are
    never rewritten, and a run after completion writes nothing.

    `df` holds the rows of all units. Where computing them is costly, pass
    the units that have rows as `candidates` and, as `df`, a function from
    a table of missing units to their rows; finished units then cost nothing.

    Returns the stored table read back with `schema`.
    """
    unit_cols = list(unit_cols)
    fields = spark.createDataFrame([], schema).select(*unit_cols).schema.fields
    units_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    shared_dir(spark)
    existing = read_if_exists(spark, table, schema)
    intent = read_if_exists(spark, f"{table}/_intent", units_schema)
    done = read_if_exists(spark, f"{table}/_done", units_schema)
    complete = None
    if existing is not None:
        complete = existing.select(*unit_cols).distinct()
        if intent is not None:
            complete = complete.join(intent, unit_cols, "left_anti")
    if done is not None:
        complete = done if complete is None else complete.unionByName(done)
    if complete is not None:
        # Only the list of complete units depends on the table being
        # replaced; cutting its lineage (one row per unit, in the session's
        # shared checkpoint folder) lets the write replace partitions of a
        # table the plan no longer reads.
        complete = complete.distinct().checkpoint(eager=True)
    pending = df if candidates is None else candidates
    if complete is not None:
        pending = pending.join(complete, unit_cols, "left_anti")
    units = pending.select(*unit_cols).distinct().checkpoint(eager=True)
    if units.limit(1).count() > 0:
        if candidates is not None:
            pending = df(units)
        units.write.mode("append").parquet(f"{table}/_intent")
        write_partitions(pending, table, unit_cols)
        units.write.mode("append").parquet(f"{table}/_done")
    return spark.read.schema(schema).parquet(table)


def append_missing_units(spark: SparkSession, rows: Callable[[DataFrame], DataFrame], table: str, unit_cols, schema: str,
                         candidates: DataFrame) -> DataFrame:
    """Append to `table` the units of work it does not hold yet, all in one new folder `run=N`.

    For many small units, whose own folders would take longer to create than
    their rows to compute. `rows` turns a table of missing units into their
    rows; every unit in `candidates` must have some. A run counts once its
    folder is marked as finished; after a stop, the next run replaces that
    folder. Finished runs are never rewritten. Returns the rows of all finished runs.
    """
    runs = 0
    while path_exists(spark, f"{table}/run={runs}/_SUCCESS"):
        runs += 1
    if runs:
        stored = spark.read.schema(schema).parquet(*[f"{table}/run={i}" for i in range(runs)])
        candidates = candidates.join(stored.select(*unit_cols).distinct(), list(unit_cols), "left_anti")
    shared_dir(spark)
    units = candidates.select(*unit_cols).distinct().checkpoint(eager=True)
    if runs == 0 or not units.isEmpty():
        rows(units).write.mode("overwrite").parquet(f"{table}/run={runs}")
        runs += 1
    return spark.read.schema(schema).parquet(*[f"{table}/run={i}" for i in range(runs)])
