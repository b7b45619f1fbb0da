"""A remote service read like a table, at once or continuously.

The requests to make are a stored table, the plan, which may grow at any time.
Tasks call the service for the planned requests and answers are appended to
a table of their own. Before any call, requests whose answer is already stored
are left out. So a collection that stopped, at any point, goes on without
repeating them, even if its checkpoint is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolens.operators.sinks import read_if_exists
from agrolens.sources.fetch import ARCHIVE_TIMEOUT_S, Transport, fetch_payloads
from agrolens.streaming.batches import run_available

# Requests in one file of the plan, the smallest step of a continuous read.
REQUESTS_PER_FILE = 500


def without(requests: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """The requests whose `key` is not among the known ones."""
    return requests if known is None else requests.join(known.select(key), key, "left_anti").select(*requests.columns)


def plan_requests(requests: DataFrame, plan: str, key: str = "path", per_file: int = REQUESTS_PER_FILE) -> None:
    """Add to the table `plan` those `requests` that it lacks.

    `requests` has a column `url` and one row per `key`, which is never null.
    """
    new = without(requests, read_if_exists(requests.sparkSession, plan), key)
    new.write.mode("append").option("maxRecordsPerFile", per_file).parquet(plan)


def call_service(requests: DataFrame, transport: Transport, partitions: int) -> DataFrame:
    """The requests without `url`, with status, body and error of their answers; `partitions` calls run at a time."""
    return fetch_payloads(requests, transport, partitions, timeout_s=ARCHIVE_TIMEOUT_S).drop("url")


def read_feed(spark: SparkSession, plan: str, transport: Transport, answers: str | None = None, key: str = "path",
              partitions: int = 16) -> DataFrame:
    """One row per planned request, whatever its answer: stored answers where there are any, calls for the rest.

    Calls are made whenever the result is computed, so store it before using it twice.
    """
    stored = read_if_exists(spark, answers) if answers else None
    called = call_service(without(spark.read.parquet(plan), stored, key), transport, partitions)
    return called if stored is None else stored.unionByName(called)


def collect_feed(spark: SparkSession, plan: str, transport: Transport, answers: str, checkpoint: str, key: str = "path",
                 partitions: int = 16, max_files: int = 100) -> None:
    """Call the service for all requests planned since the last run and append the answers to the table `answers`.

    At most `max_files` files of the plan are taken at a time; their answers
    are stored before the next are read. Errors are answers too and are not
    tried again. One collection may write to `answers` at a time.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        owed = without(batch, read_if_exists(batch.sparkSession, answers), key)
        call_service(owed, transport, partitions).write.mode("append").parquet(answers)

    arriving = spark.readStream.schema(spark.read.parquet(plan).schema).option("maxFilesPerTrigger", max_files).parquet(plan)
    run_available(arriving, handle, checkpoint)
