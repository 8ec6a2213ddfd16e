"""Model inference over review texts with Arrow-batched Python workers.

:func:`batch_inference` applies a caller-supplied model to a text column
with ``mapInPandas``. The model is built once per Python worker process
(workers are reused across tasks) and kept in a process-level cache, so
weights load once per worker, not once per batch or row. A batch that fails
as a whole is retried row by row, so one bad row gets an ``error`` and its
neighbours still get results.

A model is any object with ``predict(texts: list[str]) -> list[dict]``,
one dict of output fields per text, built by a zero-argument factory.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank
from ..schemas import KEY
from .sentiment import BLANK_TEXT_ERROR, DEFAULT_LEXICON, review_texts

_MODELS: dict[str, Any] = {}


def _model(name: str, factory: Callable[[], Any]):
    model = _MODELS.get(name)
    if model is None:
        model = factory()
        _MODELS[name] = model
    return model


def batch_inference(
    df: DataFrame,
    model_factory: Callable[[], Any],
    output_schema: T.StructType,
    text_col: str = "review",
    keep: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Apply ``model_factory()`` to ``text_col``; output ``keep`` columns, model fields, ``error``.

    ``partitions`` spreads the rows over that many tasks first (round robin),
    which also caps concurrent calls when the model is a remote service.
    """
    keep = list(keep if keep is not None else KEY)
    name = uuid.uuid4().hex  # a model lives as long as its worker and serves this call only
    in_fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType(
        [in_fields[c] for c in keep] + list(output_schema.fields) + [T.StructField("error", T.StringType(), True)]
    )
    out_names = [f.name for f in output_schema.fields]
    from ..workers import ship_package

    ship_package(df.sparkSession)
    src = df.select(*keep, F.col(text_col).alias("__text"))
    if partitions:
        src = src.repartition(int(partitions))

    def run(batches):
        import pandas as pd

        model = _model(name, model_factory)
        for pdf in batches:
            texts = pdf["__text"].tolist()
            results: list[dict | None]
            errors: list[str | None]
            try:
                results = list(model.predict(texts))
                if len(results) != len(texts):
                    raise ValueError("model returned a different number of results")
                errors = [None] * len(texts)
            except Exception:
                results, errors = [], []
                for t in texts:
                    try:
                        results.append(model.predict([t])[0])
                        errors.append(None)
                    except Exception as exc:
                        results.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[keep].copy()
            for n in out_names:
                out[n] = [None if r is None else r.get(n) for r in results]
            out["error"] = errors
            yield pd.DataFrame(out)

    return src.mapInPandas(run, out_schema)


_WORD = re.compile(r"[^\W\d_]+")


class LexiconModel:
    """A pure-Python lexicon sentiment model with the same rule as the native scorer.

    Useful as a stand-in model for :func:`batch_inference` and as a template
    for wrapping real models: ``predict`` gets a list of texts and returns one
    dict per text. Raises on blank text, which the caller records per row.
    """

    def __init__(self, lexicon: dict[str, int] | None = None):
        self.lexicon = {k.lower(): int(v) for k, v in (lexicon or DEFAULT_LEXICON).items()}

    def predict(self, texts: list[str]) -> list[dict]:
        out = []
        for t in texts:
            if t is None or not t.strip():
                raise ValueError(BLANK_TEXT_ERROR)
            weights = [self.lexicon[w] for w in _WORD.findall(t.lower()) if w in self.lexicon]
            if weights:
                out.append(
                    {
                        "sentiment_score": sum(weights) / (4.0 * len(weights)),
                        "sentiment_magnitude": sum(abs(w) for w in weights) / 4.0,
                    }
                )
            else:
                out.append({"sentiment_score": 0.0, "sentiment_magnitude": 0.0})
        return out


SENTIMENT_OUTPUT = T.StructType(
    [
        T.StructField("sentiment_score", T.DoubleType(), True),
        T.StructField("sentiment_magnitude", T.DoubleType(), True),
    ]
)


class ModelSentimentScorer:
    """Sentiment scorer backed by a Python model through :func:`batch_inference`."""

    def __init__(self, model_factory: Callable[[], Any], partitions: int | None = None):
        self.model_factory = model_factory
        self.partitions = partitions

    def score(self, texts: DataFrame) -> DataFrame:
        blank = is_blank(F.col("review"))
        scored = batch_inference(
            texts.where(~blank), self.model_factory, SENTIMENT_OUTPUT, "review", KEY, self.partitions
        )
        failed = texts.where(blank).select(
            *KEY,
            F.lit(None).cast("double").alias("sentiment_score"),
            F.lit(None).cast("double").alias("sentiment_magnitude"),
            F.lit(BLANK_TEXT_ERROR).alias("error"),
        )
        return scored.unionByName(failed)


def score_reviews_with_model(reviews: DataFrame, model_factory: Callable[[], Any], partitions: int | None = None) -> DataFrame:
    """One row per distinct (market, id): the model's sentiment fields and ``error``."""
    return ModelSentimentScorer(model_factory, partitions).score(review_texts(reviews)).select(
        "id", "market", "sentiment_score", "sentiment_magnitude", "error"
    )


TOPIC_OUTPUT = T.StructType(
    [
        T.StructField(
            "scores",
            T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])),
            True,
        )
    ]
)


class ZeroShotTopicScorer:
    """Topic scorer backed by a zero-shot model through :func:`batch_inference`.

    The model factory takes the label list and returns an object whose
    ``predict(texts)`` gives, per text, ``{"scores": [{"label": l, "score": s}, ...]}``
    with one independent score in [0, 1] per label.
    """

    def __init__(self, model_factory: Callable[[list[str]], Any], partitions: int | None = None):
        self.model_factory = model_factory
        self.partitions = partitions

    def score(self, texts: DataFrame, labels: list[str]) -> DataFrame:
        factory = self.model_factory
        labels = list(labels)

        def build():
            return factory(labels)

        blank = is_blank(F.col("review"))
        scored = batch_inference(texts.where(~blank), build, TOPIC_OUTPUT, "review", KEY, self.partitions)
        bad_rows = F.array(*[F.struct(F.lit(x).alias("label"), F.lit(None).cast("double").alias("score")) for x in labels])
        # One pass over the model's rows: reading them twice would run the model twice.
        by_label = F.when(F.col("error").isNull(), F.col("scores")).otherwise(bad_rows)
        answered = scored.select(*KEY, F.inline(by_label), "error")
        failed_blank = texts.where(blank).select(*KEY, F.inline(bad_rows), F.lit(BLANK_TEXT_ERROR).alias("error"))
        return answered.unionByName(failed_blank)
