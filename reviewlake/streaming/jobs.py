"""Entry points of the streaming jobs, taking a landing folder and a workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..plans.enrich import enrich_new_keys
from ..sources.tables import TableStore
from .pages import PageStreamJob, daily_counts_updater
from .sentiment import SentimentStreamJob


def stream_refresh(
    store: TableStore,
    landing_dir: str,
    work_dir: str,
    label_sets: dict[str, list[str]] | None = None,
    scored_at: dt.datetime | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Merge landed page files into ``reviews`` as they land and enrich inserted keys.

    Returns the reviews table after every landed file has been processed.
    Re-running with the same ``work_dir`` resumes from its checkpoint.
    """

    def enrich(st: TableStore, keys: DataFrame, batch_id: int) -> None:
        import uuid

        enrich_new_keys(
            st, f"{work_dir}/enrich/{batch_id}-{uuid.uuid4().hex[:8]}", keys, label_sets, scored_at=scored_at
        )

    job = PageStreamJob(store, f"{work_dir}/state", on_inserted=enrich)
    return job.run(landing_dir, f"{work_dir}/checkpoint", files_per_batch)


def stream_daily_review_counts(
    store: TableStore, landing_dir: str, work_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Distinct reviews per (market, review day) from the page stream, corrected as records arrive."""
    job = PageStreamJob(
        store, f"{work_dir}/state", maintain_reviews=False, on_changed=daily_counts_updater("daily_review_counts")
    )
    job.run(landing_dir, f"{work_dir}/checkpoint", files_per_batch)
    if store.has("daily_review_counts"):
        return store.read("daily_review_counts")
    return store.spark.createDataFrame([], "market string, day date, reviews bigint")


def stream_sentiment_scoring(
    store: TableStore, landing_dir: str, work_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Score appended reviews continuously; returns the sentiment table when all are consumed."""
    job = SentimentStreamJob(store, f"{work_dir}/state")
    return job.run(landing_dir, f"{work_dir}/checkpoint", files_per_batch)


