"""Ingestion: landed review pages -> upsert into the stored reviews table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.incremental import filter_products
from ..operators.merge import upsert
from ..operators.pages import decoded_pages, dedupe_reviews, fetched_records, has_id, page_runs, quarantine_bad_reviews, run_metrics
from ..schemas import KEY
from ..sources.tables import TableStore
from .staging import stage


@dataclass
class IngestResult:
    reviews: DataFrame
    quarantine: DataFrame
    metrics: DataFrame


def ingest_reviews(
    store: TableStore,
    pages: DataFrame,
    run_dir: str,
    products: list[int] | None = None,
) -> IngestResult:
    """Apply every landed fetch run, in fetch order, to ``reviews`` as one upsert.

    Applying runs one after another with a source-wins merge equals merging
    each key's last fetched record once, so the job deduplicates all counted
    records (latest run, page, position) and merges a single batch:

    1. decode all landed pages once and stage them;
    2. keep each run's valid page prefix, type its records and stage these too;
    3. set aside records that fail checks, with their reason (records
       without an id are never merged; the others still load);
    4. record pages and records processed per run;
    5. upsert the winners on (market, id) and write a new table version.

    With ``products``, only records of those products are applied (a
    backfill that ignores the table-wide date watermark).
    """
    decoded = stage(decoded_pages(pages), f"{run_dir}/decoded_pages")
    runs = page_runs(decoded)
    staged = stage(fetched_records(decoded, runs), f"{run_dir}/records")
    metrics = stage(run_metrics(runs, staged), f"{run_dir}/metrics")
    if products is not None:
        staged = filter_products(staged, products)
    quarantine = stage(quarantine_bad_reviews(staged), f"{run_dir}/quarantine")
    winners = dedupe_reviews(staged.where(has_id(F.col("id"))))
    merged = upsert(store.read("reviews"), winners, KEY)
    reviews = store.write(merged, "reviews", partition_by=["market"])
    return IngestResult(reviews=reviews, quarantine=quarantine, metrics=metrics)
