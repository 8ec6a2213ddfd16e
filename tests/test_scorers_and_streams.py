"""Model-backed topic scoring and the streaming sentiment job on rows the tests build."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from reviewlake.operators import inference as infer
from reviewlake.operators import topics
from reviewlake.schemas import PAGES_SCHEMA, REVIEWS_SCHEMA, SENTIMENT_SCHEMA
from reviewlake.sources.tables import TableStore
from reviewlake.streaming.pages import PageStreamJob, daily_counts_updater
from reviewlake.streaming.sentiment import SentimentStreamJob


class StubZeroShot:
    """Made-up zero-shot model for the test: scores a label by word overlap, fails on 'explode'."""

    def __init__(self, labels):
        self.labels = labels

    def predict(self, texts):
        out = []
        for t in texts:
            if "explode" in t:
                raise RuntimeError("model failure")
            words = set(t.lower().split())
            out.append({"scores": [{"label": x, "score": float(x in words)} for x in self.labels]})
        return out


def test_zero_shot_scorer_long_rows_and_failures(spark):
    df = spark.createDataFrame(
        [("m", "a", "wallet is great"), ("m", "b", "login failed"), ("m", "c", "   "), ("m", "d", "explode now")],
        "market string, id string, review string",
    )
    out = topics.classify_topics(df, ["wallet", "login"], infer.ZeroShotTopicScorer(StubZeroShot, partitions=2))
    got = {(r.id, r.label): (r.score, r.error is None) for r in out.collect()}
    assert got[("a", "wallet")] == (1.0, True) and got[("a", "login")] == (0.0, True)
    assert got[("b", "login")] == (1.0, True)
    assert got[("c", "wallet")][0] is None and not got[("c", "wallet")][1]
    assert got[("d", "login")][0] is None and not got[("d", "login")][1]
    assert len(got) == 8


def _row(id_, text):
    values = {f.name: None for f in REVIEWS_SCHEMA.fields}
    values.update({"id": id_, "market": "m", "review": text})
    return tuple(values[f.name] for f in REVIEWS_SCHEMA.fields)


def test_stream_scores_each_key_once_and_retries(spark, scratch):
    landing = f"{scratch}/landing"
    batches = [
        [_row("a", "great app"), _row("b", "   "), _row(None, "no id")],
        [_row("a", "terrible now"), _row("b", "awful login"), _row("c", "fine")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.parquet(f"{landing}/landing-{i:05d}")
    initial = f"{scratch}/sentiment"
    spark.createDataFrame([("z", "m", 0.5, 1.0)], SENTIMENT_SCHEMA).write.parquet(initial)
    store = TableStore(spark, f"{scratch}/tables", initial={"sentiment": initial})
    out = SentimentStreamJob(store, f"{scratch}/work/state").run(landing, f"{scratch}/work/checkpoint")
    got = {r.id: r for r in out.collect()}
    assert set(got) == {"z", "a", "b", "c"}
    assert got["a"].sentiment_score > 0
    assert got["b"].sentiment_score < 0
    again = SentimentStreamJob(store, f"{scratch}/work/state").run(landing, f"{scratch}/work/checkpoint")
    assert again.count() == 4
    assert out.where(F.col("id").isNull()).count() == 0


class _StoppingStore(TableStore):
    """Fails right after the write that ``left`` counts down to."""

    left = 0

    def write(self, df, name, partition_by=None):
        out = super().write(df, name, partition_by)
        self.left -= 1
        if self.left == 0:
            raise InterruptedError(name)
        return out


def _landed(spark, run, day, reviews):
    body = json.dumps({"reviews": [{"id": i, "date": d} for i, d in reviews]})
    return spark.createDataFrame([(run, "m", "1", None, 1, 200, body, day)], PAGES_SCHEMA)


def test_replay_after_a_stop_at_any_write(spark, scratch):
    """A batch stopped after any of its writes and replayed leaves the same reviews, keys to score and counts."""
    first = _landed(spark, "f1", dt.datetime(2024, 2, 1), [("a", "2024-01-01T00:00:00"), ("b", "2024-01-02T00:00:00")])
    second = _landed(spark, "f2", dt.datetime(2024, 2, 2), [("a", "2024-01-02T00:00:00"), ("c", "2024-01-03T00:00:00")])
    stops, stopped = 0, True
    while stopped:
        stops += 1
        root = f"{scratch}/{stops}"
        store, inserted = _StoppingStore(spark, f"{root}/tables"), set()
        store.write(spark.createDataFrame([], REVIEWS_SCHEMA), "reviews")

        def score(_, keys, batch_id, inserted=inserted):
            inserted |= {r.id for r in keys.collect()}

        job = PageStreamJob(store, f"{root}/state", on_inserted=score, on_changed=daily_counts_updater())
        job.process_batch(first, 0)
        inserted.clear()
        store.left = stops
        try:
            job.process_batch(second, 1)
            stopped = False
        except InterruptedError as stop:
            last = str(stop)
            job.process_batch(second, 1)
        assert sorted(r.id for r in store.read("reviews").collect()) == ["a", "b", "c"]
        assert inserted == {"c"}
        counts = {(str(r.day), r.reviews) for r in store.read("daily_review_counts").collect()}
        assert counts == {("2024-01-02", 2), ("2024-01-03", 1)}
    assert last == "key_winners"
