"""A cheap topic scorer learned from the scores of a slow one.

All topics share one linear model over hashed words. Spark adds up the products of words with words and
with scores in one pass over the classified reviews; the small equation system that remains is solved
once, and its coefficients score any review in one more pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, tokens
from ..schemas import COMPLAINTS_COLUMNS, KEY, NEEDS_COLUMNS
from ..workers import ship_package
from .sentiment import review_texts

BUCKETS = 512
ROWS_AT_ONCE = 2048


def word_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """The distinct hashed words of a text."""
    return F.array_distinct(F.transform(tokens(text), lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int")))


def _inputs(words: pa.ListArray, buckets: int) -> np.ndarray:
    """One row per text: an even share for each of its words, and a constant."""
    sizes = np.diff(words.offsets.to_numpy())
    x = np.zeros((len(words), buckets + 1))
    rows = np.repeat(np.arange(len(words)), sizes)
    x[rows, words.flatten().to_numpy()] = 1 / np.sqrt(np.maximum(sizes, 1))[rows]
    x[:, -1] = 1
    return x


@dataclass
class TopicModel:
    """Coefficients with a row per word bucket and one for the constant, and a column per topic."""

    topics: list[str]
    weights: np.ndarray

    def score(self, texts: DataFrame) -> DataFrame:
        """``texts`` (``market, id, review``) with a score in [0, 1] per topic instead of the text."""
        ship_package(texts.sparkSession)
        weights, buckets = self.weights, len(self.weights) - 1

        def predict(words: pa.Array) -> pa.Array:
            parts = [_inputs(words.slice(i, ROWS_AT_ONCE), buckets) @ weights for i in range(0, len(words), ROWS_AT_ONCE)]
            scores = np.clip(np.concatenate([np.zeros((0, weights.shape[1])), *parts]), 0, 1)
            return pa.array(list(scores), pa.list_(pa.float64()))

        scores = F.arrow_udf(predict, "array<double>")(word_buckets(F.col("review"), buckets))
        scored = texts.select(*KEY, scores.alias("scores"))
        return scored.select(*KEY, *[F.col("scores")[i].alias(t) for i, t in enumerate(self.topics)])


def _solve(sums: np.ndarray, buckets: int, penalty: float) -> np.ndarray:
    held_back = np.full(buckets + 1, penalty)
    held_back[-1] = 1e-9  # the constant is free
    return np.linalg.solve(sums[: buckets + 1, : buckets + 1] + np.diag(held_back), sums[: buckets + 1, buckets + 1 :])


def _errors(sums: np.ndarray, buckets: int, weights: np.ndarray) -> np.ndarray:
    """Summed squared errors of each topic over the rows that ``sums`` adds up."""
    x, y = slice(0, buckets + 1), slice(buckets + 1, None)
    return np.diag(sums)[y] - 2 * (weights * sums[x, y]).sum(axis=0) + (weights * (sums[x, x] @ weights)).sum(axis=0)


def fit_topic_scorer(examples: DataFrame, topics: Sequence[str], penalties: Sequence[float] = (1, 10, 100, 1000, 1e9), buckets: int = BUCKETS) -> TopicModel:
    """Learn ``topics`` from ``examples`` (``review`` and a score per topic). Rows with a missing score are left out.

    One text in five is held out to choose each topic's penalty on large coefficients. The greatest
    penalty leaves the mean score only, so a topic that words don't tell is never scored worse than
    that. The chosen model then learns from all texts. A few thousand sums per word bucket are all that
    passes through the driver.
    """
    ship_package(examples.sparkSession)
    topics = list(topics)
    size = buckets + 1 + len(topics)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                xy = np.hstack([_inputs(part.column(1), buckets), np.column_stack([c.to_numpy(zero_copy_only=False) for c in part.columns[2:]])])
                held_out = part.column(0).to_numpy(zero_copy_only=False)
                for fold in (0, 1):
                    sums[fold] += xy[held_out == fold].T @ xy[held_out == fold]
        fold, row = np.divmod(np.arange(2 * size), size)
        columns = [pa.array(fold), pa.array(row), pa.array(list(sums.reshape(-1, size)), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["fold", "row", "sums"])

    usable = examples.where(~is_blank(F.col("review"))).dropna(subset=topics)
    held_out = (F.pmod(F.xxhash64("review", F.lit("fold")), F.lit(5)) == 0).cast("int")
    partial = usable.select(held_out, word_buckets(F.col("review"), buckets), *topics).mapInArrow(add_up, "fold long, row long, sums array<double>")
    # Arrays of equal place are added number by number.
    added = partial.select("fold", "row", F.posexplode("sums")).groupBy("fold", "row", "pos").agg(F.sum("col").alias("x"))
    sums = np.zeros((2, size, size))
    for fold, row, xs in added.groupBy("fold", "row").agg(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"]).toLocalIterator():
        sums[fold, row] = xs
    trials = np.array([_errors(sums[1], buckets, _solve(sums[0], buckets, p)) for p in penalties])
    models = [_solve(sums.sum(axis=0), buckets, p) for p in penalties]
    best = trials.argmin(axis=0)
    return TopicModel(topics, np.column_stack([models[n][:, i] for i, n in enumerate(best)]))


def distil_topic_scorer(reviews: DataFrame, needs: DataFrame, complaints: DataFrame) -> DataFrame:
    """Topic scores for the reviews that neither topic table classifies yet: ``market, id`` and a column per topic.

    The model learns from the reviews that both tables classify. A key with several texts or scores
    uses one text and its mean scores. Reviews without text are not scored.
    """
    texts = review_texts(reviews)
    scores = [t.where("id is not null").groupBy(*KEY).agg(*[F.avg(c).alias(c) for c in columns]) for t, columns in ((needs, NEEDS_COLUMNS), (complaints, COMPLAINTS_COLUMNS))]
    model = fit_topic_scorer(texts.join(scores[0], KEY).join(scores[1], KEY), [*NEEDS_COLUMNS, *COMPLAINTS_COLUMNS])
    done = needs.select(*KEY).unionByName(complaints.select(*KEY)).distinct()
    return model.score(texts.where(~is_blank(F.col("review"))).join(done, KEY, "left_anti"))
