"""Scoring the sentiment of edited reviews again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators.merge import upsert
from ..operators.sentiment import SentimentScorer, score_sentiment, split_failed_rows
from ..schemas import KEY
from ..sources.tables import TableStore
from .enrich import EnrichResult
from .staging import stage

PRINT = "text_print"


def text_print(text: Column) -> Column:
    """A fingerprint of a review text; a null text has one of its own."""
    return F.coalesce(F.sha2(text, 256), F.lit("null"))


def with_text_prints(scores: DataFrame, scored_texts: DataFrame) -> DataFrame:
    """``scores`` with the fingerprint of the text that each was made from.

    ``scored_texts`` (``market, id, review``) may hold several texts of a key. Where they differ, no
    single text stands behind the score: its fingerprint is ``several`` and equals no text's.
    """
    prints = scored_texts.groupBy(*KEY).agg(F.min(text_print(F.col("review"))).alias("low"), F.max(text_print(F.col("review"))).alias("high"))
    one = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("several")
    return scores.join(prints.select(*KEY, F.when(F.col("low").isNotNull(), one).alias(PRINT)), KEY, "left").select(*scores.columns, PRINT)


def rescore_edited_reviews(store: TableStore, run_dir: str, current: DataFrame, scorer: SentimentScorer | None = None) -> EnrichResult:
    """Score again the stored scores whose review text has changed since, and write the sentiment table.

    ``current`` has one row per key with its text now (``market, id, review``). The table's column
    ``text_print`` tells which text a score was made from; scores without one are left alone, and so
    are those whose text is now blank. New scores carry the new fingerprint, so a second run finds
    nothing to do. In the result ``rescored`` marks the changed rows. Failures are written with id,
    market and error, and are tried again by the next run.
    """
    scores = store.read("sentiment")
    texts = current.where(~is_blank(F.col("review"))).select(*KEY, "review", text_print(F.col("review")).alias("now"))
    held = scores.where(F.col(PRINT).isNotNull()).select(*KEY, PRINT).distinct()
    stale = texts.join(held, KEY).where(F.col(PRINT) != F.col("now")).select(*KEY, "review", "now").distinct()
    stale = stage(stale, f"{run_dir}/edited")
    ok, failed = split_failed_rows(stage(score_sentiment(stale.drop("now"), scorer), f"{run_dir}/rescored"))
    rejects = stage(failed.select("id", "market", "error"), f"{run_dir}/rescore_rejects")
    fresh = ok.drop("error").join(stale.select(*KEY, F.col("now").alias(PRINT)), KEY)
    table = store.write(upsert(scores, fresh, KEY), "sentiment", partition_by=["market"])
    done = fresh.select(*KEY, F.lit(True).alias("rescored"))
    return EnrichResult(table.join(done, KEY, "left").withColumn("rescored", F.coalesce("rescored", F.lit(False))), rejects)
