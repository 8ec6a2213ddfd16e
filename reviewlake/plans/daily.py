"""The whole daily flow: ingest, sentiment, topics, then the one big table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..markets import Market, validate_markets
from ..operators.sentiment import SentimentScorer
from ..operators.topics import TopicScorer
from ..sources.tables import TableStore
from .enrich import enrich_sentiment, enrich_topics
from .ingest import ingest_reviews
from .obt import build_obt


def refresh_all_markets(
    store: TableStore,
    run_dir: str,
    markets: list[Market],
    label_sets: dict[str, list[str]],
    today: dt.date | str,
    pages: DataFrame,
    sentiment_scorer: SentimentScorer | None = None,
    topic_scorer: TopicScorer | None = None,
) -> DataFrame:
    """Run ingest -> sentiment -> topics (each label set in order) -> OBT.

    Each stage writes its table before the next one reads it; a failing stage
    raises and stops the flow, leaving every table written so far readable.
    The OBT is replaced last. ``today`` stamps the topic scores of this run.
    """
    markets = validate_markets(markets)
    for table, labels in label_sets.items():
        if not labels:
            raise ValueError(f"label set {table!r} is empty")
    stamp = dt.datetime.combine(dt.date.fromisoformat(str(today)), dt.time())
    ingest_reviews(store, pages, f"{run_dir}/ingest")
    enrich_sentiment(store, f"{run_dir}/sentiment", sentiment_scorer)
    for table, labels in label_sets.items():
        enrich_topics(store, f"{run_dir}/topics", table, labels, topic_scorer, scored_at=stamp)
    return build_obt(store, markets)
