"""Fetching rate snapshots over HTTP on the executors.

A table of requests (``request_id``, ``url`` and any other columns) is spread
over the cluster; each task fetches its requests with a timeout and retries
transient failures (429 and 5xx statuses, network errors) a fixed number of
times with a pause. The result keeps the status and body of each reply, so
the responses can be stored once and decoded later: fetching is a side effect,
and storing the replies keeps task retries from changing what was fetched.

The transport is a plain function ``transport(request, timeout) -> (status,
body)`` taking the request row as a dict; the default one uses ``urllib``. An
API key is passed separately and appended to the URL only at call time, so it
never appears in output rows or error texts.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code to executors with the fetch function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "request_id string, status int, body string, attempts int, error string"
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


def urllib_transport(request: dict, timeout: float, api_key: str | None = None, key_param: str = "app_id"):
    """GET ``request['url']``; returns (status, body text)."""
    url = request["url"]
    if api_key:
        sep = "&" if "?" in url else "?"
        url = f"{url}{sep}{urllib.parse.urlencode({key_param: api_key})}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None


def fetch_one(request: dict, transport, retries: int, delay_seconds: float, timeout: float):
    """Fetch one request with retries; returns (status, body, attempts, error)."""
    status, body, error = None, None, None
    attempts = 0
    while attempts <= retries:
        attempts += 1
        try:
            status, body = transport(request, timeout)
            error = None
        except Exception as exc:
            status, body, error = None, None, type(exc).__name__
        if status is not None and status not in TRANSIENT_STATUSES:
            break
        if attempts <= retries and delay_seconds > 0:
            time.sleep(delay_seconds)
    return status, body, attempts, error


def fetch_rates(requests: DataFrame, transport=None, retries: int = 3, delay_seconds: float = 5.0,
                timeout: float = 30.0, api_key: str | None = None) -> DataFrame:
    """Fetch every request on the executors; one output row per request.

    The number of concurrent requests is bounded by the number of partitions
    of ``requests``; repartition it to choose the parallelism.
    """
    if transport is None:
        def transport(request, t, _key=api_key):
            return urllib_transport(request, t, _key)

    def fetch_partition(batches):
        for pdf in batches:
            rows = []
            for request in pdf.to_dict("records"):
                status, body, attempts, error = fetch_one(request, transport, retries, delay_seconds, timeout)
                rows.append((str(request["request_id"]), status, body, attempts, error))
            yield pd.DataFrame(rows, columns=["request_id", "status", "body", "attempts", "error"])

    return requests.mapInPandas(fetch_partition, FETCH_SCHEMA)


def as_payloads(fetched: DataFrame, received_at_col=None) -> DataFrame:
    """Fetched replies shaped as rate payload rows (payload_id, received_at, http_status, body)."""
    from pyspark.sql import functions as F
    received = received_at_col if received_at_col is not None else F.current_timestamp()
    return fetched.select(F.col("request_id").cast("bigint").alias("payload_id"), received.alias("received_at"),
                          F.col("status").alias("http_status"), "body")
