"""Fetching provider responses for planned requests, spread over executors.

The HTTP client is a parameter (``transport``): a picklable callable
``transport(feed, params, timeout_s) -> (status, body)`` run inside ``mapInPandas`` on
executors.  Request parallelism and a pause after each request bound the request rate
(``parallelism`` concurrent requests, each followed by ``pause_s`` seconds).  A transport
error becomes a response with status 0 and the error text, so it is quarantined like any
failed response.  Fetching is a side effect: write the result to the raw archive once and
run everything else from the archive, since task retries may repeat requests.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sources.responses import request_key

Transport = Callable[[str, dict, float], tuple[int, str]]

#: Responses a task holds before it hands them on; a body can hold a month of hours.
GROUP_RESPONSES = 16

FETCHED_SCHEMA = "feed string, location_id bigint, params map<string,string>, status int, body string, fetched_at timestamp"


#: Sends planned requests as one load: (requests, load stamp) to responses in the landed columns.
Sender = Callable[[DataFrame, int], DataFrame]


def response_id(ingest_seq: int) -> Column:
    """The id of the response to a request of a load: the same again if the plan is repeated."""
    return F.xxhash64(F.lit(ingest_seq), "feed", "location_id", request_key(F.col("params")))


def fetch_responses(
    requests: DataFrame,
    transport: Transport,
    ingest_seq: int,
    parallelism: int = 8,
    pause_s: float = 1.0,
    timeout_s: float = 30.0,
) -> DataFrame:
    """One landed response per planned request (columns of the landed table).

    ``response_id`` is a hash of the run stamp and the request, so a repeated run of the
    same plan produces the same ids.
    """
    columns = ["feed", "location_id", "params", "status", "body", "fetched_at"]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for feed, loc, params in zip(batch["feed"], batch["location_id"], batch["params"]):
                p = dict(params) if params is not None else {}
                try:
                    status, body = transport(feed, p, timeout_s)
                except Exception as err:
                    # Any client failure is recorded as a failed response, not raised.
                    status, body = 0, f"{type(err).__name__}: {err}"
                out.append((feed, int(loc), p, int(status), body, pd.Timestamp.now(tz="UTC").tz_localize(None)))
                if pause_s:
                    time.sleep(pause_s)
                if len(out) == GROUP_RESPONSES:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    fetched = (
        requests.select("feed", "location_id", "params")
        .repartition(parallelism)
        .mapInPandas(call, FETCHED_SCHEMA)
    )
    return fetched.select(
        response_id(ingest_seq).alias("response_id"),
        "feed",
        "location_id",
        F.when(F.col("feed") != "geocode", F.lit(ingest_seq)).cast("bigint").alias("ingest_seq"),
        "params",
        "status",
        "body",
        "fetched_at",
    )
