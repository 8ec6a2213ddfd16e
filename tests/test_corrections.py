"""Erasing reviews and scoring edited ones again. Texts and ids are made up for these tests."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.plans.erase import KEYED_TABLES, erase_reviews
from reviewlake.plans.ingest import ingest_reviews
from reviewlake.plans.rescore import rescore_edited_reviews, with_text_prints
from reviewlake.sources.tables import TableStore

from .conftest import tables


def test_erased_reviews_are_in_no_table_and_do_not_return(spark, scratch):
    folder = tables("sf0.01")
    store, _ = jobs.run_store(spark, folder, "erase-test")
    gone = {r.id for r in store.read("reviews").where("deleted and id is not null").select("id").collect()}
    before = {name: store.read(name).select("market", "id").collect() for name in KEYED_TABLES}
    old_pages = Counter((r.fetch_id, r.page, r.status) for r in store.read("review_pages").collect())
    counts = {(r.source_table, r.market): (r.erased, r.kept) for r in erase_reviews(store, store.read("reviews").where("deleted")).collect()}
    for name, rows in before.items():
        want = {m: [0, 0] for m in {r.market for r in rows}}
        for r in rows:
            want[r.market][r.id not in gone] += 1
        assert {m: list(c) for (t, m), c in counts.items() if t == name} == want
        assert store.read(name).where(F.col("id").isin(*gone)).count() == 0
    pages = store.read("review_pages").collect()
    assert Counter((r.fetch_id, r.page, r.status) for r in pages) == old_pages
    assert not any(r["id"] in gone for p in pages if p.body for r in json.loads(p.body).get("reviews", []) if "id" in r)
    assert sum(e for (t, _), (e, _) in counts.items() if t == "review_pages") > 0
    merged = ingest_reviews(store, store.read("review_pages"), f"{scratch}/run").reviews
    assert merged.where(F.col("id").isin(*gone)).count() == 0
    ids = spark.createDataFrame([(i,) for i in gone], "id string")
    assert erase_reviews(store, ids).agg(F.sum("erased")).first()[0] == 0


def test_only_edited_texts_are_scored_again_and_only_once(spark, scratch):
    score = "id string, market string, sentiment_score double, sentiment_magnitude double"
    rows = [(i, "m", 0.5, 9.0) for i in ("same", "edited", "edited", "blank", "unknown", "several", "was null", None)]
    texts = [("same", "good"), ("edited", "good"), ("blank", "good"), ("several", "good"), ("several", "bad"), ("was null", None)]
    now = [("same", "good"), ("edited", "bad"), ("blank", " \n"), ("unknown", "bad"), ("several", "good"), ("was null", "great"), ("unscored", "bad")]
    frame = [spark.createDataFrame([("m", *r) for r in x], "market string, id string, review string") for x in (texts, now)]
    store = TableStore(spark, f"{scratch}/tables")
    store.write(with_text_prints(spark.createDataFrame(rows, score), frame[0]), "sentiment", partition_by=["market"])
    first = rescore_edited_reviews(store, f"{scratch}/1", frame[1])
    got = [(r.id, r.rescored, r.sentiment_magnitude != 9.0) for r in first.table.collect()]
    again = {"edited", "several", "was null"}
    assert sorted(got, key=str) == sorted(((i, i in again, i in again) for i, *_ in rows), key=str)
    assert first.rejects.count() == 0
    second = rescore_edited_reviews(store, f"{scratch}/2", frame[1])
    assert second.table.where("rescored").count() == 0 and second.table.count() == len(rows)


def test_rescored_keys_of_the_stored_tables_are_those_with_an_edited_text(spark):
    folder = tables("sf0.01")
    stored, pages = {}, jobs.flatten_review_pages(spark, folder).count()
    for r in jobs.table(spark, folder, "reviews").collect():
        stored.setdefault((r.market, r.id), set()).add(r.review)
    history = {}
    for r in jobs.build_review_history(spark, folder).orderBy("revision").collect():
        history.setdefault((r.market, r.id), []).append(r.review)
    stale = {k for k, texts in history.items() if any(t != texts[-1] for t in stored.get(k, {texts[0]})) and (texts[-1] or "").strip()}
    got = jobs.rescore_edited_reviews(spark, folder).collect()
    scored = {(r.market, r.id) for r in got}
    assert pages and {(r.market, r.id) for r in got if r.rescored} == stale & scored
    assert len(got) == jobs.upsert_sentiment(spark, folder).count()


def test_a_market_named_like_a_number_stays_text(spark, scratch):
    TableStore(spark, scratch).write(spark.createDataFrame([("a", "01", 0.5, 1.0, "x")], "id string, market string, sentiment_score double, sentiment_magnitude double, more string"), "sentiment", ["market"])
    row = TableStore(spark, scratch).read("sentiment").first()
    assert (row.market, row.more) == ("01", "x")
