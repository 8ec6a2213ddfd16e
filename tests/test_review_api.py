"""The paginated review source, driven by a fake transport."""

from __future__ import annotations

import io
import json
import os
import urllib.error

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import pages as pg
from reviewlake.plans.fetch import fetch_new_reviews
from reviewlake.schemas import REVIEW_COLUMNS, REVIEWS_SCHEMA
from reviewlake.sources.review_api import HttpTransport, read_review_api
from reviewlake.sources.tables import TableStore


def _body(*ids):
    return json.dumps({"reviews": [{"id": i, "stars": 4} for i in ids]})


class FakeTransport:
    """Made-up service responses for the test, keyed by fetch id."""

    def __init__(self, responses):
        self.responses = responses

    def get(self, request, page):
        seq = self.responses[request["fetch_id"]]
        if page > len(seq):
            return 200, '{"reviews": []}'
        status, body = seq[page - 1]
        if status == "raise":
            raise ConnectionError("network down")
        return status, body


def _requests(spark, ids):
    return spark.createDataFrame([(i, "m", "1,2", None) for i in ids], "fetch_id string, market string, products string, start string")


def test_pages_until_empty(spark):
    t = FakeTransport({"a": [(200, _body("x", "y")), (200, _body("z")), (200, '{"reviews": []}'), (200, _body("late"))]})
    out = read_review_api(_requests(spark, ["a"]), t, backoff=0)
    assert sorted(r.page for r in out.collect()) == [1, 2, 3]
    assert pg.flatten_review_pages(out).count() == 3


def test_failed_page_raises_or_truncates(spark):
    t = FakeTransport({"a": [(200, _body("x", "y")), (500, None), (200, _body("z"))]})
    with pytest.raises(Exception, match="failed at page 2 with status 500"):
        read_review_api(_requests(spark, ["a"]), t, max_retries=1, backoff=0).collect()
    out = read_review_api(_requests(spark, ["a"]), t, max_retries=1, backoff=0, on_error="truncate")
    assert sorted((r.page, r.status) for r in out.collect()) == [(1, 200), (2, 500)]
    assert pg.flatten_review_pages(out).count() == 2


def test_exceptions_and_empty_first_body(spark):
    t = FakeTransport({"a": [("raise", None)], "b": [(200, "{}")]})
    out = read_review_api(_requests(spark, ["a", "b"]), t, max_retries=0, backoff=0, on_error="truncate")
    assert out.count() == 2
    assert pg.flatten_review_pages(out).count() == 0


class FakeMarkets:
    """Made-up reviews of the test's markets; each request and page is noted in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, request, page):
        with open(os.path.join(self.folder, f"{request['market']}-{page}"), "w") as f:
            json.dump(request, f)
        record = {"id": f"new-{request['market']}", "product": 7, "date": "2024-05-06T00:00:00", "stars": 5}
        return 200, json.dumps({"reviews": [record] if page == 1 else []})


def test_fetch_asks_each_market_once_from_its_start_date_and_merges_the_answers(spark, scratch):
    stored = [("a", "m1", 7, "2024-05-05T10:00:00", 1.0), ("new-m1", "m1", 9, "2024-05-01T10:00:00", 2.0), ("b", "m2", None, None, 3.0), (None, "m1", 7, None, None)]
    columns = {"id": "string", "market": "string", "product": "long", "date": "string", "stars": "double"}
    reviews = spark.createDataFrame(stored, ", ".join(f"{c} {t}" for c, t in columns.items()))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEWS_SCHEMA if f.name not in columns]
    store = TableStore(spark, f"{scratch}/tables")
    store.write(reviews.select("*", *missing).select(*REVIEW_COLUMNS), "reviews", partition_by=["market"])
    os.mkdir(f"{scratch}/asked")
    labels = spark.createDataFrame([("m1",), ("m2",), ("m3",)], "market string")
    result = fetch_new_reviews(store, f"{scratch}/run", FakeMarkets(f"{scratch}/asked"), labels, "2025-01-01")

    asked = {}
    for name in os.listdir(f"{scratch}/asked"):
        with open(f"{scratch}/asked/{name}") as f:
            asked[name] = json.load(f)
    assert set(asked) == {f"m{m}-{page}" for m in (1, 2, 3) for page in (1, 2)}
    assert {r["market"]: (r["products"], r["start"]) for r in asked.values()} == {"m1": ("7,9", "2024-05-04"), "m2": ("7,9", None), "m3": ("7,9", None)}
    got = sorted(((r.id or "", r.market, r.stars) for r in result.reviews.collect()), key=str)
    assert got == sorted([("", "m1", None), ("a", "m1", 1.0), ("b", "m2", 3.0), *((f"new-m{m}", f"m{m}", 5.0) for m in (1, 2, 3))], key=str)


def test_http_requests_carry_page_products_and_start(monkeypatch):
    seen = []

    class Response(io.BytesIO):
        status = 200

    def answer(request, timeout):
        seen.append((request.full_url, request.get_header("Authorization")))
        if "page=2" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, io.BytesIO(b"busy"))
        return Response(b'{"reviews": []}')

    monkeypatch.setattr("urllib.request.urlopen", answer)
    transport = HttpTransport("https://reviews.example/v2/", "made-up-token")
    assert transport.get({"products": "1,2", "start": "2024-05-04"}, 1) == (200, '{"reviews": []}')
    assert transport.get({"products": "1", "start": None}, 2) == (503, "busy")
    assert seen[0] == ("https://reviews.example/v2/reviews?products=1%2C2&page=1&start=2024-05-04", "Bearer made-up-token")
    assert "start" not in seen[1][0] and "made-up-token" not in repr(transport)


def test_many_requests_share_few_tasks_and_few_requests_get_one_each(spark):
    names = [f"run-{n}" for n in range(300)]
    t = FakeTransport({n: [(200, _body("x"))] for n in names})
    out = read_review_api(_requests(spark, names), t)
    assert out.rdd.getNumPartitions() < 300
    assert sorted((r.fetch_id, r.page) for r in out.select("fetch_id", "page").collect()) == sorted((n, page) for n in names for page in (1, 2))
    few = read_review_api(_requests(spark, names[:6]), t).select("fetch_id", F.spark_partition_id().alias("task")).distinct()
    assert few.select("task").distinct().count() == 6
