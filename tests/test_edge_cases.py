"""Edge cases of merges, watermarks, paging, date filters and enrichment."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from reviewlake.operators import incremental as inc
from reviewlake.operators import pages as pg
from reviewlake.operators import sentiment as sent
from reviewlake.operators.merge import DuplicateSourceKeyError, upsert
from reviewlake.schemas import PAGES_SCHEMA

KV = "market string, id string, title string"


def _key(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_key)


def test_upsert_source_wins_and_inserts(spark):
    t = spark.createDataFrame([("m", "a", "old"), ("m", "b", "keep")], KV)
    s = spark.createDataFrame([("m", "a", "new"), ("m", "c", "add")], KV)
    assert rows(upsert(t, s)) == [("m", "a", "new"), ("m", "b", "keep"), ("m", "c", "add")]


def test_upsert_null_overwrites(spark):
    t = spark.createDataFrame([("m", "a", "old")], KV)
    s = spark.createDataFrame([("m", "a", None)], KV)
    assert rows(upsert(t, s)) == [("m", "a", None)]


def test_upsert_empty_source_and_null_keys(spark):
    t = spark.createDataFrame([("m", "a", "old"), ("m", None, "n1"), ("m", None, "n1")], KV)
    s = spark.createDataFrame([("m", None, "x")], KV)
    out = rows(upsert(t, s))
    assert out == sorted([("m", "a", "old"), ("m", None, "n1"), ("m", None, "n1")], key=_key)


def test_upsert_repeated_target_rows_all_updated(spark):
    t = spark.createDataFrame([("m", "a", "x"), ("m", "a", "y")], KV)
    s = spark.createDataFrame([("m", "a", "z")], KV)
    assert rows(upsert(t, s)) == [("m", "a", "z"), ("m", "a", "z")]


def test_upsert_duplicate_source_raises(spark):
    t = spark.createDataFrame([("m", "a", "old")], KV)
    s = spark.createDataFrame([("m", "a", "x"), ("m", "a", "y")], KV)
    with pytest.raises(DuplicateSourceKeyError):
        upsert(t, s, check_unique=True).collect()


def test_upsert_new_and_missing_columns(spark):
    t = spark.createDataFrame([("m", "a", 1.0, 2.0)], "market string, id string, login double, scan double")
    s = spark.createDataFrame([("m", "a", 3.0, 4.0), ("m", "b", 5.0, 6.0)], "market string, id string, scan double, reward double")
    out = upsert(t, s)
    assert out.columns == ["market", "id", "login", "scan", "reward"]
    assert rows(out) == [("m", "a", 1.0, 3.0, 4.0), ("m", "b", None, 5.0, 6.0)]


def test_upsert_twice_equals_once(spark):
    t = spark.createDataFrame([("m", "a", "old"), ("m", "b", "keep")], KV)
    s = spark.createDataFrame([("m", "a", "new"), ("m", "c", "add")], KV)
    once = upsert(t, s)
    assert rows(upsert(once, s)) == rows(once)


@pytest.mark.parametrize(
    "dates, expected",
    [
        ([], None),
        ([None], None),
        (["2024-02-10T09:00:00", "2024-03-01T00:00:05"], "2024-02-29"),
        (["2024-01-01T23:59:59"], "2023-12-31"),
        (["2024-03-01T00:00:05Z"], "2024-06-14"),
        (["2024-03-01T00:00:05", "junk"], "2024-06-14"),
        (["2024-3-1T0:0:5"], "2024-02-29"),
    ],
)
def test_incremental_start(spark, dates, expected):
    reviews = spark.createDataFrame([("m", d) for d in dates], "market string, date string")
    labels = spark.createDataFrame([("m",)], "market string")
    out = inc.incremental_start(inc.max_review_date(reviews, labels), "2024-06-15").collect()
    assert [(r.market, r.start) for r in out] == [("m", expected)]


def _pages(spark, responses, fetch_id="f1"):
    import datetime as dt

    data = [
        (fetch_id, "m", "1", None, i + 1, status, body, dt.datetime(2024, 12, 1, 6, 0, i))
        for i, (status, body) in enumerate(responses)
    ]
    return spark.createDataFrame(data, PAGES_SCHEMA)


def _body(*ids):
    return json.dumps({"reviews": [{"id": i} for i in ids]})


@pytest.mark.parametrize(
    "responses, n_rows, n_pages",
    [
        ([(200, _body("a", "b")), (200, _body("c")), (200, '{"reviews": []}')], 3, 2),
        ([(200, _body("a", "b")), (200, '{"reviews": []}'), (200, _body("c"))], 2, 1),
        ([(200, _body("a", "b")), (500, _body("c")), (200, _body("d"))], 2, 1),
        ([(200, "{}")], 0, 0),
        ([(200, '{"reviews": [{"id": "a"}')], 0, 0),
    ],
)
def test_paging(spark, responses, n_rows, n_pages):
    pages = _pages(spark, responses)
    assert pg.flatten_review_pages(pages).count() == n_rows
    metrics = pg.ingest_metrics(pages).collect()
    assert metrics[0].pages_processed == n_pages


def test_page_gap_stops_the_run(spark):
    import datetime as dt

    data = [
        ("f", "m", "1", None, 1, 200, _body("a"), dt.datetime(2024, 12, 1)),
        ("f", "m", "1", None, 3, 200, _body("c"), dt.datetime(2024, 12, 1)),
    ]
    pages = spark.createDataFrame(data, PAGES_SCHEMA)
    assert rows(pg.valid_page_prefix(pages), "page") == [(1,)]
    cand = pg.refetch_candidates(pages).collect()
    assert [(r.stop_page, r.stop_status, r.dropped_pages) for r in cand] == [(2, None, 1)]


def test_record_typing(spark):
    body = json.dumps({"reviews": [{"id": "a", "stars": "5.00", "extra": 1, "deleted": "true", "product": "12"}, 7]})
    recs = pg.flatten_review_pages(_pages(spark, [(200, body)])).orderBy("pos").collect()
    assert recs[0].stars == 5.0 and recs[0].deleted is None and recs[0].product == 12
    assert all(recs[1][c] is None for c in ["id", "title", "stars", "product", "deleted"])
    assert "extra" not in recs[0].asDict()


def test_isoweek_any_year(spark):
    df = spark.createDataFrame([(d,) for d in ["2024-01-01T10:00:00", "2024-12-30T10:00:00", "2021-01-03T10:00:00", "bad"]], "date string")
    assert rows(inc.filter_isoweek(df, 1)) == [("2024-01-01T10:00:00",), ("2024-12-30T10:00:00",)]
    assert rows(inc.filter_isoweek(df, 1, 2025)) == [("2024-12-30T10:00:00",)]


def test_pending_by_key_alone(spark):
    reviews = spark.createDataFrame([("m", "a", "t"), ("m", "b", "t"), ("m", "c", "t"), ("m", None, "t")], KV)
    done = spark.createDataFrame([("m", "a", None, None)], "market string, id string, sentiment_score double, sentiment_magnitude double")
    assert rows(inc.pending_reviews(reviews, done), "id") == [(None,), ("b",), ("c",)]



def test_blank_text_fails_scoring(spark):
    df = spark.createDataFrame(
        [("m", "a", "Great app, love it"), ("m", "b", "   "), ("m", "c", None), ("m", "d", " "), ("m", "e", "the")],
        "market string, id string, review string",
    )
    out = {r.id: r for r in sent.score_sentiment(df).collect()}
    assert out["a"].error is None and out["a"].sentiment_score > 0
    for k in "bcd":
        assert out[k].error is not None and out[k].sentiment_score is None
    assert out["e"].sentiment_score == 0.0 and out["e"].sentiment_magnitude == 0.0


def test_label_columns_validation():
    from reviewlake.functions.text import label_columns

    assert label_columns(["payment method", "Dark-Mode"]) == ["payment_method", "dark_mode"]
    with pytest.raises(ValueError):
        label_columns([])
    with pytest.raises(ValueError):
        label_columns(["a b", "a-b"])
    with pytest.raises(ValueError):
        label_columns(["ID"])


def test_per_country_layout_equals_stacked(spark, scratch):
    from reviewlake import jobs
    from reviewlake.plans.obt import build_obt_from_market_tables

    from .conftest import tables

    folder = tables("sf0.001")
    mk = jobs.markets(spark, folder)
    for name, suffix in [("reviews", "reviews"), ("sentiment", "nlpapi_sentiment"), ("needs", "hf_needs"), ("complaints", "hf_complaints")]:
        df = jobs.table(spark, folder, name)
        for m in mk:
            df.where(F.col("market") == m.country_merge).drop("market").write.parquet(f"{scratch}/{m.table_name(suffix)}")
    per_country = build_obt_from_market_tables(spark, mk, lambda m, s: f"{scratch}/{m.table_name(s)}")
    stacked = jobs.obt_rows(spark, folder)
    assert per_country.columns == stacked.columns
    assert rows(per_country) == rows(stacked)


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/Santiago"])
def test_review_days_ignore_the_session_zone(spark, zone):
    from reviewlake import jobs

    from .conftest import tables

    folder = tables("sf0.01")
    names = ["filter_day", "daily_review_volume", "sentiment_by_country_week", "late_records"]
    base = {n: rows(getattr(jobs, n)(spark, folder)) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for n in names:
            assert rows(getattr(jobs, n)(spark, folder)) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_bodies_are_read_as_strict_json(spark):
    """Made-up bodies: text after the object, single quotes, exact numbers, and strings that hold objects."""
    body = '{"reviews": [{"id": "a", "version": 1.10, "title": {"n": [2.50, "x"]}, "deleted": "true"}, "{\\"id\\": \\"x\\"}", 5]}'
    bodies = [body, body + " more", body + "{}", '{"reviews": [{"id": "b"}]} \n', "{'reviews': [{'id': 'c'}]}", '{"reviews": [{"id": 01}]}', '{"reviews": [{"id": "d"}],}']
    rows = [(f"run{n}", "m", "1", None, 1, 200, b, None) for n, b in enumerate(bodies)]
    got = pg.flatten_review_pages(spark.createDataFrame(rows, PAGES_SCHEMA)).orderBy("fetch_id", "pos").collect()
    assert [(r.fetch_id, r.pos, r.id) for r in got] == [("run0", 0, "a"), ("run0", 1, None), ("run0", 2, None), ("run3", 0, "b")]
    assert (got[0].version, got[0].title, got[0].deleted) == ("1.10", '{"n":[2.50,"x"]}', None)
