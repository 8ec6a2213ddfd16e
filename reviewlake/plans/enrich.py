"""Enrichment jobs: sentiment and topic scores merged into their tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import label_columns
from ..operators.incremental import filter_day, filter_isoweek, pending_reviews
from ..operators.merge import upsert
from ..operators.sentiment import SentimentScorer, score_sentiment, split_failed_rows
from ..operators.topics import TopicScorer, classify_topics, pivot_topic_scores, upsert_topics
from ..schemas import KEY, SENTIMENT_COLUMNS
from ..sources.tables import TableStore
from .staging import stage

NULL_ID_ERROR = "null id: the review cannot be keyed"


@dataclass
class EnrichResult:
    table: DataFrame
    rejects: DataFrame


def enrich_sentiment(
    store: TableStore, run_dir: str, scorer: SentimentScorer | None = None
) -> EnrichResult:
    """Score reviews whose (market, id) has no sentiment row yet and merge the scores.

    Pending is decided by key alone: a row with null scores counts as scored,
    and an edited review is not rescored. Null ids are rejected, never scored.
    The scorer output is staged once before failures are split off, so each
    pending key is scored exactly once; failures are written as rejects
    (id, market, error) and stay pending for the next run.
    """
    reviews = store.read("reviews")
    sentiment = store.read("sentiment")
    pending = pending_reviews(reviews, sentiment, KEY)
    null_ids = (
        pending.where(F.col("id").isNull())
        .select("id", "market", F.lit(NULL_ID_ERROR).alias("error"))
        .distinct()
    )
    attempts = stage(
        score_sentiment(pending.where(F.col("id").isNotNull()), scorer), f"{run_dir}/sentiment_attempts"
    )
    ok, failed = split_failed_rows(attempts)
    rejects = stage(
        failed.select("id", "market", "error").unionByName(null_ids), f"{run_dir}/sentiment_rejects"
    )
    merged = upsert(sentiment, ok.select(*SENTIMENT_COLUMNS), KEY, stage_source=False)
    table = store.write(merged, "sentiment", partition_by=["market"])
    return EnrichResult(table=table, rejects=rejects)


def enrich_topics(
    store: TableStore,
    run_dir: str,
    topic_table: str,
    labels: list[str],
    scorer: TopicScorer | None = None,
    isoweek: int | None = None,
    day: str | dt.date | None = None,
    isoyear: int | None = None,
    scored_at: dt.datetime | None = None,
) -> EnrichResult:
    """Classify selected reviews against ``labels`` and merge into ``topic_table``.

    Selection: reviews with non-null id, then the optional ISO week (of any
    year unless ``isoyear`` is given) and day filters, both applied before
    scoring. Long scores are staged before pivoting; failures are written
    with id, market and error; the merged table is written as a new version.
    """
    label_columns(labels)
    if topic_table in ("id", "market") or not topic_table:
        raise ValueError(f"bad topic table name {topic_table!r}")
    selected = store.read("reviews").where(F.col("id").isNotNull())
    if isoweek is not None:
        selected = filter_isoweek(selected, isoweek, isoyear)
    if day is not None:
        selected = filter_day(selected, day)
    stamp = scored_at or dt.datetime.now().replace(microsecond=0)
    long_scores = classify_topics(selected, labels, scorer).select(
        "id",
        "market",
        F.lit(topic_table).alias("topic_table"),
        "label",
        "score",
        "error",
        F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("scored_at"),
    )
    staged = stage(long_scores, f"{run_dir}/{topic_table}_scores")
    rejects = stage(
        staged.where(F.col("error").isNotNull()).select("id", "market", "error").distinct(),
        f"{run_dir}/{topic_table}_rejects",
    )
    pivoted = pivot_topic_scores(staged, labels)
    merged = upsert_topics(store.read(topic_table), pivoted)
    table = store.write(merged, topic_table, partition_by=["market"])
    return EnrichResult(table=table, rejects=rejects)


def changed_sentiment_keys(old: DataFrame, source: DataFrame) -> DataFrame:
    """Keys of ``source`` whose merge changes the sentiment table (new or different values)."""
    o = old.select(
        *KEY,
        F.col("sentiment_score").alias("o_score"),
        F.col("sentiment_magnitude").alias("o_mag"),
        F.lit(True).alias("o_row"),
    )
    differs = (
        F.col("o_row").isNull()
        | ~F.col("o_score").eqNullSafe(F.col("sentiment_score"))
        | ~F.col("o_mag").eqNullSafe(F.col("sentiment_magnitude"))
    )
    return source.join(o, KEY, "left").where(differs).select(*KEY).distinct()


def apply_sentiment_updates(store: TableStore, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert one-per-key sentiment ``source``; return (new table, changed keys)."""
    old = store.read("sentiment")
    changed = changed_sentiment_keys(old, source)
    table = store.write(upsert(old, source, KEY), "sentiment", partition_by=["market"])
    return table, changed


def enrich_new_keys(
    store: TableStore,
    run_dir: str,
    keys: DataFrame,
    label_sets: dict[str, list[str]] | None = None,
    sentiment_scorer: SentimentScorer | None = None,
    topic_scorer: TopicScorer | None = None,
    scored_at: dt.datetime | None = None,
) -> None:
    """Score sentiment and classify topics for the reviews of ``keys`` (market, id).

    Sentiment is added only for keys without a sentiment row (pending by key
    alone); topic scores are merged into each label set's table. Each step
    stages its scores under ``run_dir`` before merging, so it is safe to
    repeat: a repeated run adds no rows.
    """
    reviews = stage(store.read("reviews").join(keys, KEY, "left_semi").select(*KEY, "review"), f"{run_dir}/reviews")
    sentiment = store.read("sentiment")
    pending = pending_reviews(reviews.where(F.col("id").isNotNull()), sentiment, KEY)
    attempts = stage(score_sentiment(pending, sentiment_scorer), f"{run_dir}/sentiment_attempts")
    ok, failed = split_failed_rows(attempts)
    stage(failed.select("id", "market", "error"), f"{run_dir}/sentiment_rejects")
    store.write(
        upsert(sentiment, ok.select(*SENTIMENT_COLUMNS), KEY, stage_source=False), "sentiment", partition_by=["market"]
    )
    stamp = scored_at or dt.datetime.now().replace(microsecond=0)
    for table, labels in (label_sets or {}).items():
        long_scores = classify_topics(reviews.where(F.col("id").isNotNull()), labels, topic_scorer).select(
            "id", "market", F.lit(table).alias("topic_table"), "label", "score", "error",
            F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("scored_at"),
        )
        staged = stage(long_scores, f"{run_dir}/{table}_scores")
        pivoted = pivot_topic_scores(staged, labels)
        store.write(upsert_topics(store.read(table), pivoted), table, partition_by=["market"])
