"""Reading job configuration (markets, label sets) from configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_set(topic_labels: DataFrame, topic_table: str) -> list[str]:
    """Labels of one topic table, in request (``position``) order."""
    rows = (
        topic_labels.where(F.col("topic_table") == topic_table)
        .orderBy("position", "label")
        .select("label")
        .collect()
    )
    return [r.label for r in rows]


def label_sets(topic_labels: DataFrame, tables: list[str]) -> dict[str, list[str]]:
    return {t: label_set(topic_labels, t) for t in tables}
