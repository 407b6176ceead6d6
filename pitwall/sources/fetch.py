"""Fetching planned requests from the timing service on the cluster's workers.

The plan is a DataFrame of requests (endpoint, request_params, request_year,
request_session_key, plus any columns a transport reads).  Each partition fetches its
requests with ``mapInPandas``; the partition count caps the number of concurrent
connections.  Every attempt becomes one row of the responses table, so decoding never
talks to the network again: retried tasks and repeated actions would repeat requests,
which is why responses are landed once (:func:`land_responses`) and decoded from there.

429 and 5xx statuses are retried with exponential backoff up to ``max_attempts``; 404 and
a 200 with a complete JSON array settle the request; a lasting error is landed as such
and left to the quarantine (:func:`pitwall.sources.responses.response_validation`).
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import RESPONSES_SCHEMA

# The fetch runs in Python workers.  Shipping this module's code with the task (by
# value) means workers need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[dict], tuple[int, "str | None"]]

class HttpTransport:
    """GET ``base_url/endpoint?request_params`` with a timeout; returns (status, body).

    ``base_url`` is the timing service's API root, for example ``https://host/v1``.
    """

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple[int, str | None]:
        url = f"{self.base_url}/{request['endpoint']}?{request['request_params']}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body
        except (OSError, http.client.HTTPException):  # unreachable, reset or cut off
            return 599, None


def settles(status: int, body: str | None) -> bool:
    if status == 404:
        return True
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


def retryable(status: int) -> bool:
    return status == 429 or status >= 500


def fetch_responses(plan: DataFrame, transport: Transport, max_attempts: int = 3,
                    backoff_seconds: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Fetch every request of ``plan`` on the workers; one row per attempt.

    ``plan`` may carry ``first_attempt`` (default 1), the number of the next attempt of
    a request already tried, so that attempt numbers keep growing across runs.
    ``response_id`` is a hash of (endpoint, request_params, attempt, fetched_at).
    """
    if partitions:
        plan = plan.repartition(partitions)
    columns = [f.name for f in RESPONSES_SCHEMA.fields]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for request in pdf.to_dict("records"):
                out = []  # handed on after each request, so few bodies are held
                attempt = int(request.get("first_attempt") or 1)
                for i in range(max_attempts):
                    status, body = transport(request)
                    out.append({
                        "response_id": 0,
                        "endpoint": request["endpoint"],
                        "request_params": request["request_params"],
                        "request_year": request.get("request_year"),
                        "request_session_key": request.get("request_session_key"),
                        "attempt": attempt,
                        "status": int(status),
                        "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                        "body": body,
                    })
                    if settles(status, body) or not retryable(status) or i == max_attempts - 1:
                        break
                    time.sleep(backoff_seconds * (2 ** i))
                    attempt += 1
                frame = pd.DataFrame(out, columns=columns)
                frame["request_year"] = frame["request_year"].astype("Int64")
                frame["request_session_key"] = frame["request_session_key"].astype("Int64")
                yield frame

    for name in ("request_year", "request_session_key"):
        if name not in plan.columns:
            plan = plan.withColumn(name, F.lit(None).cast("bigint"))
    fetched = plan.mapInPandas(fetch, RESPONSES_SCHEMA)
    return fetched.withColumn(
        "response_id",
        F.xxhash64("endpoint", "request_params", "attempt", "fetched_at"),
    ).select(*columns)


def land_responses(fetched: DataFrame, path: str) -> None:
    """Append fetched attempts to the landed responses at ``path`` (existing rows untouched)."""
    fetched.write.mode("append").parquet(path)
