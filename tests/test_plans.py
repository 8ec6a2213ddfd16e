"""Plan shapes: native default scorers, anti joins, map-side top-k, one model call per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.functions.text import is_blank
from reviewlake.operators import inference as infer
from reviewlake.operators import learning
from reviewlake.operators.merge import upsert
from reviewlake.operators.pages import decoded_pages, latest_records
from reviewlake.operators.sentiment import review_texts, write_rejects
from reviewlake.plans import enrich, erase
from reviewlake.plans.ingest import ingest_reviews
from reviewlake.plans.staging import stage
from reviewlake.schemas import REVIEW_COLUMNS
from reviewlake.streaming import pages as page_stream

from .conftest import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_scorers_stay_in_the_jvm(spark):
    folder = tables("sf0.001")
    for df in (jobs.score_sentiment(spark, folder), jobs.classify_topics(spark, folder)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_pending_is_an_anti_join(spark):
    assert "LeftAnti" in plan_text(jobs.pending_reviews(spark, tables("sf0.001")))


def test_top_k_limits_before_the_shuffle(spark):
    text = plan_text(jobs.most_negative_reviews(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.obt_rows(spark, tables("sf0.001")))
    assert "PushedFilters: [In(market" in text
    assert "original_title" not in text.split("reviews.parquet")[0].split("FileScan")[-1]


def test_a_small_batch_does_not_shuffle_the_merge_target(spark):
    reviews = jobs.table(spark, tables("sf0.01"), "reviews")
    text = plan_text(upsert(reviews, reviews.where("id is not null").limit(20).dropDuplicates(["market", "id"])))
    joins = [line for line in text.splitlines() if "Join" in line]
    assert len(joins) == 3 and all("BroadcastHashJoin" in line for line in joins), text
    # Only the target keys that the batch names are exchanged, to drop repeats.
    assert sum("Exchange hashpartitioning" in line for line in text.splitlines()) == 1, text


def test_ingestion_decodes_each_body_once(spark, scratch):
    """The bodies are not even staged with the decoded pages, so no later step can read them again."""
    store, _ = jobs.run_store(spark, tables("sf0.001"), "decode_once")
    ingest_reviews(store, jobs.table(spark, tables("sf0.001"), "review_pages"), scratch + "/run")
    assert "body" not in spark.read.parquet(scratch + "/run/decoded_pages").columns


def test_rejects_are_written_without_review_text(spark, scratch):
    attempts = jobs.table(spark, tables("sf0.01"), "sentiment_staged")
    counts = write_rejects(attempts, scratch + "/rejects")
    written = spark.read.parquet(scratch + "/rejects")
    assert written.columns == ["id", "market", "error"]
    assert written.count() == counts.agg(F.sum("attempts")).first()[0] > 0


class CountingModel:
    """Made-up model for the test: counts the texts it scores in an accumulator."""

    def __init__(self, counter):
        self.counter = counter

    def predict(self, texts):
        self.counter.add(len(texts))
        return [{"sentiment_score": 0.1, "sentiment_magnitude": 0.2} for _ in texts]


def test_custom_scorer_runs_once_per_row(spark):
    folder = tables("sf0.001")
    counter = spark.sparkContext.accumulator(0)

    def factory():
        return CountingModel(counter)

    store, run_dir = jobs.run_store(spark, folder, "count_model_calls")
    result = enrich.enrich_sentiment(store, run_dir, infer.ModelSentimentScorer(factory, partitions=2))
    result.table.count()
    result.rejects.count()
    reviews = store.read("reviews")
    sentiment = jobs.table(spark, folder, "sentiment")
    pending = (
        reviews.where(F.col("id").isNotNull() & ~is_blank(F.col("review")))
        .select("market", "id")
        .distinct()
        .join(sentiment.select("market", "id"), ["market", "id"], "left_anti")
        .count()
    )
    assert counter.value == pending


def above_explode(df) -> str:
    """What the optimised plan computes for every exploded row."""
    above, explode, _ = df._jdf.queryExecution().optimizedPlan().toString().partition("Generate explode")
    assert explode
    return above.lower()


@pytest.mark.parametrize("job", [jobs.score_sentiment, jobs.scorer_agreement])
def test_reviews_are_not_searched_again_for_every_token(spark, job):
    text = above_explode(job(spark, tables("sf0.001")))
    assert "regexp" not in text and "rlike" not in text, text


def test_page_bodies_are_not_decoded_again_for_every_record(spark):
    text = above_explode(erase.page_records(jobs.table(spark, tables("sf0.001"), "review_pages")))
    assert "body#" not in text, text


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_pages_of_one_row_group_are_decoded_by_many_tasks(spark):
    pages = jobs.table(spark, tables("sf0.01"), "review_pages").coalesce(1)
    assert tasks_with_rows(pages) == 1
    assert tasks_with_rows(decoded_pages(pages)) > 4


def test_erasing_rewrites_the_pages_of_one_row_group_in_many_tasks(spark):
    store, _ = jobs.run_store(spark, tables("sf0.01"), "erase_in_many_tasks")
    erase.erase_reviews(store, store.read("reviews").where("deleted"))
    assert len(store.read("review_pages").inputFiles()) > 4


def test_a_batch_of_streamed_pages_is_decoded_once(spark, scratch, monkeypatch):
    """What is decoded once is staged without its bodies."""
    staged = []
    monkeypatch.setattr(page_stream, "stage", lambda df, path: staged.append(df.columns) or stage(df, path), raising=False)
    store, _ = jobs.run_store(spark, tables("sf0.001"), "stream_decode_once")
    page_stream.PageStreamJob(store, scratch).process_batch(jobs.table(spark, tables("sf0.001"), "review_pages"), 0)
    assert len(staged) == 1 and "raw_records" in staged[0] and "body" not in staged[0]
    assert store.read("key_winners").columns == ["market", "id", "date", "fetch_order"]


def test_orphans_are_found_without_sorts_and_joins(spark):
    text = plan_text(jobs.orphan_enrichments(spark, tables("sf0.001")))
    assert "Join" not in text and "Sort" not in text, text


def test_reviews_of_one_row_group_are_scored_by_many_tasks(spark):
    reviews = jobs.table(spark, tables("sf0.01"), "reviews").coalesce(1)
    assert tasks_with_rows(review_texts(reviews)) > 4


def test_themes_split_the_reviews_of_one_row_group_in_many_tasks(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(learning, "stage", lambda df, path: tasks.append(tasks_with_rows(df)) or stage(df, path), raising=False)
    learning.discover_topic_labels(jobs.table(spark, tables("sf0.01"), "reviews").coalesce(1), k=2)
    assert len(tasks) == 1 and tasks[0] > 4


def test_a_streamed_batch_writes_only_the_reviews_it_changes(spark, scratch):
    """The stored table is rewritten once all landed pages are processed, and reads the same before."""
    store, _ = jobs.run_store(spark, tables("sf0.001"), "stream_small_writes")
    pages = jobs.table(spark, tables("sf0.001"), "review_pages")
    job = page_stream.PageStreamJob(store, scratch)
    job.process_batch(pages.where("fetched_at < '2024-12-15'"), 0)
    job.process_batch(pages.where("fetched_at >= '2024-12-15' or fetched_at is null"), 1)
    assert store.current_version("reviews") is None
    expected = sorted(map(str, jobs.ingest_reviews(spark, tables("sf0.001")).collect()))
    assert sorted(map(str, store.read("reviews").select(*REVIEW_COLUMNS).collect())) == expected
    folded = store.fold("reviews", partition_by=["market"])
    assert store.current_version("reviews") == 1
    assert sorted(map(str, folded.select(*REVIEW_COLUMNS).collect())) == expected
    assert len(store.earlier_paths("reviews")) == 1


def test_a_stream_that_counts_reviews_keeps_no_texts(spark, scratch):
    store, _ = jobs.run_store(spark, tables("sf0.001"), "stream_counts_without_texts")
    pages = jobs.table(spark, tables("sf0.001"), "review_pages")
    page_stream.PageStreamJob(store, scratch, maintain_reviews=False).process_batch(pages, 0)
    changes = store.read("batch_changes")
    assert changes.columns == ["market", "id", "date", "fetch_order"]
    winners = latest_records(jobs.fetched_records(spark, tables("sf0.001"))).select("market", "id", "date")
    assert sorted(map(str, changes.drop("fetch_order").collect())) == sorted(map(str, winners.collect()))
