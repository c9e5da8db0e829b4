"""HTTP fetch and post as distributed jobs.

Fetching runs in ``mapInPandas`` with one session per task and a bounded retry budget;
posting runs in ``foreachPartition`` (inside ``foreachBatch`` for streams), at least once.
The transport is injectable so jobs can be tested without a network: it is a callable
``(method, url, body, timeout) -> (status, text)`` that raises on connection errors.
"""

from __future__ import annotations

import json
import logging
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame

Transport = Callable[[str, str, bytes | None, float], tuple[int, str]]


def http_transport(headers: Mapping[str, str] | None = None) -> Transport:
    """Requests through the standard library, with the caller's ``headers`` (such as a user agent) on each."""
    own = {"Content-Type": "application/json", **(headers or {})}

    def send(method: str, url: str, body: bytes | None, timeout: float) -> tuple[int, str]:
        req = urllib.request.Request(url, data=body, method=method, headers=own)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return send


def fetch_with_retries(url: str, transport: Transport, attempts: int = 5, timeout: float = 1.0,
                       backoff: tuple[float, float] = (5.0, 10.0), sleep=time.sleep) -> tuple[int | None, str | None, int, str | None]:
    """GET ``url`` accepting only status 200; the timeout doubles after each failure and a random
    pause in ``backoff`` follows it. Returns ``(status, body, attempts used, last error)``."""
    status, error = None, None
    for attempt in range(1, attempts + 1):
        try:
            status, text = transport("GET", url, None, timeout)
            if status == 200:
                return status, text, attempt, None
            error = f"status {status}"
        except Exception as exc:  # a timeout or connection error is one failed attempt
            error = f"{type(exc).__name__}: {exc}"
        if attempt < attempts:
            sleep(random.uniform(*backoff))
            timeout *= 2
    return status, None, attempts, error


def fetch_urls(df: DataFrame, url_col: str = "url", transport: Transport | None = None, attempts: int = 5,
               timeout: float = 1.0, backoff: tuple[float, float] = (5.0, 10.0), partitions: int | None = None,
               headers: Mapping[str, str] | None = None) -> DataFrame:
    """Adds ``status, body, attempts, error`` to every row by fetching its URL with the given request ``headers``.

    Persist or write the result: every later action would fetch again otherwise."""
    send = transport or http_transport(headers)
    src = df.repartition(partitions) if partitions else df

    def fetch(batches):
        for pdf in batches:
            out = [fetch_with_retries(u, send, attempts, timeout, backoff) for u in pdf[url_col]]
            pdf = pdf.copy()
            pdf["status"] = pd.array([o[0] for o in out], dtype="Int32")
            pdf["body"] = [o[1] for o in out]
            pdf["attempts"] = pd.array([o[2] for o in out], dtype="Int32")
            pdf["error"] = [o[3] for o in out]
            yield pdf

    from pyspark.sql import types as T

    schema = T.StructType(src.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("attempts", T.IntegerType()), T.StructField("error", T.StringType()),
    ])
    return src.mapInPandas(fetch, schema)


def post_json(df: DataFrame, url: str, transport: Transport | None = None, timeout: float = 5.0, attempts: int = 5,
              backoff: tuple[float, float] = (1.0, 2.0), sleep=time.sleep) -> None:
    """POST every row as a JSON object, at least once.

    Each failure is logged and tried again; after ``attempts`` of them the task fails, so that
    Spark repeats it, or the stream its batch, and no record is lost."""
    send = transport or http_transport()

    def post_row(record: dict) -> None:
        body, error = json.dumps(record, default=str).encode(), ""
        for attempt in range(1, attempts + 1):
            try:
                status, _ = send("POST", url, body, timeout)
                if status == 200:
                    return
                error = f"status {status}"
            except Exception as exc:  # a timeout or connection error is one failed attempt
                error = f"{type(exc).__name__}: {exc}"
            logging.getLogger("quarry.http").warning("POST %s, attempt %d of %d: %s", url, attempt, attempts, error)
            if attempt < attempts:
                sleep(random.uniform(*backoff))
        raise RuntimeError(f"POST {url} failed {attempts} times: {error}")

    def post(rows):
        for row in rows:
            post_row(row.asDict(recursive=True))

    df.foreachPartition(post)


def fetch_json(df: DataFrame, schema: str, url_col: str = "url", transport: Transport | None = None,
               strict: bool = False, **fetch_options) -> DataFrame:
    """Fetch each URL and decode its body with ``schema`` into a ``data`` column.

    A failed fetch gives NULL data; with ``strict`` any failed fetch fails the job instead."""
    from pyspark.sql import functions as F

    fetched = fetch_urls(df, url_col, transport, **fetch_options)
    if strict:
        # Checked as the rows are computed, so that no URL is fetched twice.
        failure = F.raise_error(F.concat(F.lit("no status 200 from "), F.col(url_col), F.lit(": "), F.coalesce("error", F.lit("unknown error"))))
        fetched = fetched.withColumn("body", F.when(F.col("status") == 200, F.col("body")).otherwise(failure))
    return fetched.withColumn("data", F.from_json(F.col("body"), schema))
