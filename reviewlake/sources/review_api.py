"""The paginated review service as a Spark data source.

One request is one fetch run: a market, a comma-separated product list and
an optional ``start`` date. A run asks for pages 1, 2, ... and ends at the
first empty page; a failed page (HTTP error, exception, malformed body) is
retried, then either raises (``on_error="raise"``, the default) or ends the
run there (``on_error="truncate"``). Pages within a run are fetched in order,
so parallelism comes from running many requests at once: they are dealt out to
a few tasks per core, a few requests to one task each. Pages reach Spark one by
one as they arrive, so no task holds a whole run. Every response is returned as a
landed-page row, including the one that ended the run, so landing and
ingestion stay separate steps.

The transport is injected: :class:`HttpTransport` talks to the service with
a bearer token kept inside the transport object, out of query plans and
logs; tests pass a fake.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..schemas import PAGES_SCHEMA
from ..workers import ship_package

RETRY_STATUSES = (429, 500, 502, 503, 504)
TASKS_PER_CORE = 4


class Transport(Protocol):
    def get(self, request: dict, page: int) -> tuple[int, str | None]:
        """(HTTP status, body text) of one page of one request."""


class HttpTransport:
    """GET ``{base_url}/reviews?products=...&page=N[&start=...]`` with a bearer token."""

    def __init__(self, base_url: str, token: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self._token = token
        self.timeout = timeout

    def __repr__(self) -> str:
        return f"HttpTransport({self.base_url!r})"

    def get(self, request: dict, page: int) -> tuple[int, str | None]:
        params = {"products": request["products"], "page": page}
        if request.get("start"):
            params["start"] = request["start"]
        url = f"{self.base_url}/reviews?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {self._token}"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace") if exc.fp else None


def page_outcome(status: int | None, body: str | None) -> str:
    """``more`` (records), ``end`` (an empty page) or ``failed``."""
    if status != 200 or body is None:
        return "failed"
    try:
        doc = json.loads(body)
    except ValueError:
        return "failed"
    if not isinstance(doc, dict) or not isinstance(doc.get("reviews"), list):
        return "failed"
    return "more" if doc["reviews"] else "end"


class FetchError(RuntimeError):
    """A page kept failing after its retries."""


def fetch_run(transport: Transport, request: dict, max_retries: int, backoff: float, on_error: str):
    """Yield (page, status, body, fetched_at) for one request until its run ends."""
    page = 1
    while True:
        attempt = 0
        while True:
            try:
                status, body = transport.get(request, page)
            except Exception as exc:
                status, body = None, json.dumps({"error": f"{type(exc).__name__}: {exc}"})
            outcome = page_outcome(status, body)
            if outcome != "failed" or attempt >= max_retries or (status is not None and status not in RETRY_STATUSES):
                break
            attempt += 1
            if backoff:
                time.sleep(backoff * (2 ** (attempt - 1)))
        yield page, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if outcome == "more":
            page += 1
            continue
        if outcome == "failed" and on_error == "raise":
            raise FetchError(f"request {request.get('fetch_id')} failed at page {page} with status {status}")
        return


def read_review_api(
    requests: DataFrame,
    transport: Transport,
    max_retries: int = 2,
    backoff: float = 1.0,
    on_error: str = "raise",
    deal_out: bool = True,
) -> DataFrame:
    """Fetch every request's pages; one landed-page row per response.

    ``requests`` has columns fetch_id, market, products and start (null for no bound), one row for
    each run of the service, such as one per market and day. They are dealt out evenly to a few tasks per
    core; without ``deal_out`` they stay in the tasks and the order that they come in.
    """
    if on_error not in ("raise", "truncate"):
        raise ValueError("on_error must be 'raise' or 'truncate'")
    spark = requests.sparkSession
    ship_package(spark)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (r for batch in batches for r in batch.to_pylist()):
            for page, status, body, at in fetch_run(transport, request, max_retries, backoff, on_error):
                yield pa.RecordBatch.from_pylist([{**request, "page": page, "status": status, "body": body, "fetched_at": at}], pages_schema)

    pages_schema = to_arrow_schema(PAGES_SCHEMA)
    requests = requests.select("fetch_id", "market", "products", "start")
    if deal_out:
        requests = requests.repartitionByRange(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, *requests.columns)
    return requests.mapInArrow(fetch, PAGES_SCHEMA)


def requests_for_markets(starts: DataFrame, products: list[int], run_label: str) -> DataFrame:
    """One request for ``products`` per row of ``starts``, the output of ``incremental_start``."""
    return starts.select(
        F.concat_ws("-", F.lit(run_label), "market").alias("fetch_id"), "market", F.lit(",".join(map(str, products))).alias("products"), "start"
    )
