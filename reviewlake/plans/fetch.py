"""The incremental fetch: from each market's newest stored review to the merged table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..operators.incremental import incremental_start, max_review_date
from ..sources.review_api import Transport, read_review_api, requests_for_markets
from ..sources.tables import TableStore
from .ingest import IngestResult, ingest_reviews
from .staging import stage


def fetch_new_reviews(
    store: TableStore, run_dir: str, transport: Transport, market_labels: DataFrame, today: dt.date | str, **fetching
) -> IngestResult:
    """Ask the review service for what is new in every market and merge the answers into ``reviews``.

    Each row of ``market_labels`` (``market``) gives one request for all products that the stored
    reviews hold, from the day before the market's newest stored review on. A market without a stored
    date is fetched whole. The landed pages are staged before anything is merged, so the service is
    asked once and start dates come from the table as it was. ``fetching`` goes to
    :func:`reviewlake.sources.review_api.read_review_api`: retries, and what a failed page does.
    """
    reviews = store.read("reviews")
    starts = incremental_start(max_review_date(reviews, market_labels), today)
    products = sorted(r.product for r in reviews.select("product").where("product is not null").distinct().collect())
    requests = requests_for_markets(starts, products, f"fetch-{today}")
    pages = stage(read_review_api(requests, transport, **fetching), f"{run_dir}/pages")
    return ingest_reviews(store, pages, run_dir)
