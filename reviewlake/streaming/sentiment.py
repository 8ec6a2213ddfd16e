"""Streaming sentiment scoring of appended reviews.

Reviews appended to the stored table (as files in a folder) are read as a
stream; each micro-batch scores the keys that have no sentiment row yet and
appends their scores. Keys that fail are kept in a retry table, with their
text, and are attempted again in every later batch until they succeed;
failures are also written out with id, market and error only. A batch
replayed after a failure, or a key arriving again, adds nothing, because
pending is decided against the sentiment table by key alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.merge import upsert
from ..operators.sentiment import SentimentScorer, review_texts, split_failed_rows
from ..plans.staging import stage
from ..schemas import KEY, REVIEWS_SCHEMA, SENTIMENT_COLUMNS
from ..sources.tables import TableStore


def read_review_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEWS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_dir).select(*REVIEWS_SCHEMA.fieldNames())


class SentimentStreamJob:
    def __init__(self, store: TableStore, state_dir: str, scorer: SentimentScorer | None = None):
        from ..operators.sentiment import LexiconSentimentScorer

        self.store = store
        self.state_dir = state_dir.rstrip("/")
        self.scorer = scorer or LexiconSentimentScorer()

    def _retry(self) -> DataFrame:
        if self.store.has("sentiment_retry"):
            return self.store.read("sentiment_retry")
        return self.store.spark.createDataFrame([], "market string, id string, review string")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        run = f"{self.state_dir}/batches/{int(batch_id)}-{uuid.uuid4().hex[:8]}"
        sentiment = self.store.read("sentiment")
        retry = self._retry()
        texts = review_texts(batch.unionByName(retry.select(*KEY, "review"), allowMissingColumns=True))
        pending = texts.join(sentiment.select(*KEY).distinct(), KEY, "left_anti")
        attempts = stage(self.scorer.score(pending), f"{run}/attempts")
        ok, failed = split_failed_rows(attempts)
        stage(failed.select("id", "market", "error"), f"{run}/rejects")
        new_retry = pending.join(failed.select(*KEY), KEY, "left_semi").select("market", "id", "review")
        merged = upsert(sentiment, ok.select(*SENTIMENT_COLUMNS), KEY, stage_source=False)
        self.store.write(merged.select(*SENTIMENT_COLUMNS), "sentiment", partition_by=["market"])
        self.store.write(new_retry, "sentiment_retry")

    def run(self, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
        stream = read_review_stream(self.store.spark, landing_dir, files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.store.read("sentiment")
