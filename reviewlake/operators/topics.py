"""Zero-shot topic classification, pivoting and the wide topic tables.

A topic scorer gives each (market, id, review) one score in [0, 1] per label,
each label independently, with ``error`` set (and every score null) for a
failed review. Long scores ``(id, market, label, score, error)`` are staged,
then pivoted to one row per review with one column per label and merged
into the label set's wide table (``needs`` or ``complaints``).
"""

from __future__ import annotations

import re
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, label_columns, tokens
from ..schemas import KEY
from .merge import upsert
from .sentiment import BLANK_TEXT_ERROR, review_texts


class TopicScorer(Protocol):
    def score(self, texts: DataFrame, labels: list[str]) -> DataFrame:
        """(market, id, review) -> (market, id, label, score, error), one row per label."""


def _label_words(label: str) -> list[str]:
    return [w for w in re.findall(r"[^\W\d_]+", label.lower()) if w]


class KeywordTopicScorer:
    """Keyword baseline for zero-shot topics: the share of a label's words found in the text.

    A label word counts as found when some token of the review starts with
    it ("load" finds "loading"). ``synonyms`` optionally adds, per label, more
    words that count for it (for instance its translations); a label's score
    is then the share of its own words found, or 1.0 when a synonym is found.
    Runs as native array expressions: no explode and no shuffle.
    """

    def __init__(self, synonyms: dict[str, list[str]] | None = None):
        self.synonyms = {k: [s.lower() for s in v] for k, v in (synonyms or {}).items()}

    @staticmethod
    def _found(toks, word: str):
        return F.exists(toks, lambda t: t.startswith(F.lit(word)))

    def _label_score(self, toks, label: str):
        words = _label_words(label)
        if words:
            found = sum(F.when(self._found(toks, w), 1).otherwise(0) for w in words)
            share = found.cast("double") / F.lit(float(len(words)))
        else:
            share = F.lit(0.0)
        syn = self.synonyms.get(label)
        if syn:
            any_syn = F.exists(toks, lambda t: F.array_contains(F.array(*[F.lit(s) for s in syn]), t))
            share = F.when(any_syn, F.lit(1.0)).otherwise(share)
        return share

    def score(self, texts: DataFrame, labels: list[str]) -> DataFrame:
        texts = texts.withColumn("__tokens", tokens(F.col("review"))).withColumn(
            "__blank", is_blank(F.col("review"))
        )
        toks = F.col("__tokens")
        blank = F.col("__blank")
        pairs = F.array(
            *[
                F.struct(
                    F.lit(label).alias("label"),
                    F.when(blank, F.lit(None).cast("double")).otherwise(self._label_score(toks, label)).alias("score"),
                )
                for label in labels
            ]
        )
        return texts.select(
            *KEY,
            F.inline(pairs),
            F.when(blank, F.lit(BLANK_TEXT_ERROR)).alias("error"),
        )


def classify_topics(reviews: DataFrame, labels: list[str], scorer: TopicScorer | None = None) -> DataFrame:
    """Score each distinct (market, id) with non-null id against every label.

    Output: id, market, label, score, error (one row per key and label).
    """
    label_columns(labels)
    scorer = scorer or KeywordTopicScorer()
    out = scorer.score(review_texts(reviews), labels)
    return out.select("id", "market", "label", "score", "error")


def distinct_labels(long_scores: DataFrame) -> DataFrame:
    """Distinct (topic_table, label) pairs, labels compared exactly."""
    return long_scores.select("topic_table", "label").distinct()


def pivot_topic_scores(long_scores: DataFrame, labels: list[str]) -> DataFrame:
    """One row per (market, id) with a score, one column per label (latest score wins).

    For each (market, id, label) the score with the latest ``scored_at`` is
    kept, the larger one on ties; rows with an error or a null score are
    ignored. The label list is explicit, so no discovery job runs, and the
    pivot is a single keyed aggregation with map-side partial aggregation.
    """
    cols = label_columns(labels)
    valid = long_scores.where(
        F.col("id").isNotNull() & F.col("score").isNotNull() & F.col("label").isin(labels)
    )
    if "scored_at" not in valid.columns:
        valid = valid.withColumn("scored_at", F.lit(None).cast("timestamp_ntz"))
    aggs = [
        F.max(F.when(F.col("label") == F.lit(label), F.struct("scored_at", "score")))["score"].alias(c)
        for label, c in zip(labels, cols)
    ]
    return valid.groupBy(*KEY).agg(*aggs).select("id", "market", *cols)


def upsert_topics(target: DataFrame, pivoted: DataFrame) -> DataFrame:
    """Merge pivoted scores into a wide topic table on (market, id).

    Matched rows take every source label column (nulls included); new keys
    are inserted; labels the target lacks become columns, null elsewhere.
    """
    return upsert(target, pivoted, KEY)


def topic_score_drift(long_scores: DataFrame) -> DataFrame:
    """How topic scores move between consecutive scoring runs of the same reviews.

    For each (market, id, topic_table, label) scored by two or more runs,
    consecutive runs (by ``scored_at``) form a pair; a run's score for a key
    is the largest it recorded. Per (topic_table, label, prev_run, run):
    pairs, mean_prev_score, mean_score and mean_abs_change, to spot model or
    label changes. Rows with an error or a null score are ignored. The
    window runs per key and label over its few runs only.
    """
    from pyspark.sql import Window

    per_run = (
        long_scores.where(F.col("id").isNotNull() & F.col("score").isNotNull())
        .groupBy(*KEY, "topic_table", "label", "scored_at")
        .agg(F.max("score").alias("score"))
    )
    w = Window.partitionBy(*KEY, "topic_table", "label").orderBy("scored_at")
    pairs = per_run.select(
        "topic_table",
        "label",
        F.lag("scored_at").over(w).alias("prev_run"),
        F.col("scored_at").alias("run"),
        F.lag("score").over(w).alias("prev_score"),
        "score",
    ).where(F.col("prev_run").isNotNull())
    return pairs.groupBy("topic_table", "label", "prev_run", "run").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("prev_score").alias("mean_prev_score"),
        F.avg("score").alias("mean_score"),
        F.avg(F.abs(F.col("score") - F.col("prev_score"))).alias("mean_abs_change"),
    )
