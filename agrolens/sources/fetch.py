"""Calling remote services for a table of planned requests.

The calls run inside Spark tasks, so the partition count bounds how many run
at once. The caller supplies the transport (a function from URL to
(status, body bytes, error)), which keeps credentials out of every table and
lets tests run without a network.
"""

from __future__ import annotations

import queue
import threading
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str], "tuple[int | None, bytes | None, str | None]"]

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.BinaryType(), True),
    T.StructField("error", T.StringType(), True),
]


# Longest wait for one answer, in seconds.
ARCHIVE_TIMEOUT_S = 30
IMAGE_TIMEOUT_S = 20


def call_within(transport: Transport, url: str, timeout_s: float | None):
    """`transport(url)`, or TimeoutError when it takes longer than `timeout_s`.

    The call runs in a thread of its own that a hanging service cannot keep
    the task waiting for.
    """
    if timeout_s is None:
        return transport(url)
    answers = queue.SimpleQueue()

    def run():
        try:
            answers.put((transport(url), None))
        except Exception as exc:
            answers.put((None, exc))

    threading.Thread(target=run, daemon=True).start()
    try:
        answer, exc = answers.get(timeout=timeout_s)
    except queue.Empty:
        raise TimeoutError(url) from None
    if exc is not None:
        raise exc
    return answer


def fetch_payloads(requests: DataFrame, transport: Transport, partitions: int | None = None,
                   url_col: str = "url", timeout_s: float | None = None) -> DataFrame:
    """Add status, body and error to every request row by calling `transport(url)`.

    A transport exception becomes a row with NULL status and the exception's
    class name as error; it never fails the task. So does a call without an
    answer after `timeout_s` seconds (by default calls may take any time). Task retries repeat calls,
    so callers store the result once and branch from the stored table.
    """
    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
    if partitions:
        requests = requests.repartition(partitions)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, errors = [], [], []
            for url in pdf[url_col]:
                try:
                    status, body, error = call_within(transport, url, timeout_s)
                except Exception as exc:  # a transport failure is data, not a crash
                    status, body, error = None, None, type(exc).__name__
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            out = pdf.copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            yield out

    return requests.mapInPandas(call, schema)
