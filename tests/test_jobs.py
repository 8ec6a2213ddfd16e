"""Jobs whose scores are not fixed: their row sets, bounds and idempotence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.functions.dates import review_day
from reviewlake.functions.text import is_blank
from reviewlake.operators import approx

from .conftest import tables

KEY = ["market", "id"]


def _keys(df):
    return {(r.market, r.id) for r in df.select(*KEY).collect()}


def test_enrich_sentiment_rows(spark):
    folder = tables("sf0.01")
    out = jobs.enrich_sentiment(spark, folder)
    before = jobs.table(spark, folder, "sentiment")
    reviews = jobs.table(spark, folder, "reviews")
    scorable = (
        reviews.where(F.col("id").isNotNull() & ~is_blank(F.col("review")))
        .select(*KEY)
        .distinct()
        .join(before.select(*KEY), KEY, "left_anti")
    )
    assert out.count() == before.count() + scorable.count()
    kept = out.join(scorable, KEY, "left_anti")
    cols = ["id", "market", "sentiment_score", "sentiment_magnitude"]
    assert sorted(map(tuple, kept.select(*cols).collect()), key=repr) == sorted(
        map(tuple, before.select(*cols).collect()), key=repr
    )
    new = out.join(scorable, KEY, "left_semi")
    assert new.where((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1) | (F.col("sentiment_magnitude") < 0)).count() == 0


def test_classify_topics_rows(spark):
    folder = tables("sf0.001")
    out = jobs.classify_topics(spark, folder)
    labels = jobs.labels(spark, folder, "needs")
    keys = jobs.table(spark, folder, "reviews").where(F.col("id").isNotNull()).select(*KEY).distinct().count()
    assert out.count() == keys * len(labels)
    assert out.where(F.col("error").isNull() != F.col("score").isNotNull()).count() == 0
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_enrich_topics_rows(spark):
    folder = tables("sf0.01")
    out = jobs.enrich_topics(spark, folder)
    assert out.columns[-1] == "dark_mode"
    needs = jobs.table(spark, folder, "needs")
    reviews = jobs.table(spark, folder, "reviews")
    scored = reviews.where(F.col("id").isNotNull() & ~is_blank(F.col("review"))).select(*KEY).distinct()
    inserted = scored.join(needs.select(*KEY), KEY, "left_anti").count()
    assert out.count() == needs.count() + inserted
    untouched = needs.join(scored, KEY, "left_anti").count()
    assert out.where(F.col("dark_mode").isNull()).count() >= untouched


def test_approx_distinct_within_bounds(spark):
    reviews = jobs.table(spark, tables("sf0.1"), "reviews")
    est = {(r.market, r.month): r.approx_review_ids for r in approx.approx_distinct_reviews(reviews).collect()}
    dated = reviews.withColumn("day", review_day(F.col("date"))).where(F.col("id").isNotNull() & F.col("day").isNotNull())
    exact = {
        (r.market, r.month): r.n
        for r in dated.groupBy("market", F.trunc("day", "month").alias("month")).agg(F.count_distinct("id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    within5 = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(est[k] - exact[k]) <= max(0.1 * exact[k], 2) for k in exact)


def test_approx_quantiles_rank_error(spark):
    folder = tables("sf0.01")
    out = {r.country: r for r in jobs.approx_sentiment_quantiles(spark, folder).collect()}
    obt = jobs.obt_rows(spark, folder).where(F.col("sentiment_score").isNotNull())
    scores: dict[str, list[float]] = {}
    for r in obt.select("country", "sentiment_score").collect():
        scores.setdefault(r.country, []).append(r.sentiment_score)
    assert out.keys() == scores.keys()
    for c, vals in scores.items():
        vals.sort()
        n = len(vals)
        assert out[c].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.1, out[c].p10), (0.5, out[c].p50), (0.9, out[c].p90)):
            assert v in vals
            target = math.ceil(q * n)
            # With tied scores a value covers a range of ranks: that range
            # must come within the tolerance of the target rank.
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= target + tol and at_or_below >= target - tol


def test_daily_flow_second_run_adds_nothing(spark):
    from reviewlake import config
    from reviewlake.plans import daily

    folder = tables("sf0.001")
    store, run_dir = jobs.run_store(spark, folder, "daily_twice")
    args = (
        jobs.markets(spark, folder),
        config.label_sets(jobs.table(spark, folder, "topic_labels"), jobs.TOPIC_TABLES),
        jobs.TODAY,
        jobs.table(spark, folder, "review_pages"),
    )
    first = daily.refresh_all_markets(store, f"{run_dir}/one", *args)
    n1 = first.count()
    review_cols = ["country", "id", "review", "date", "store", "title", "stars", "version"]
    rows1 = sorted(map(tuple, first.select(*review_cols).collect()), key=repr)
    second = daily.refresh_all_markets(store, f"{run_dir}/two", *args)
    assert second.count() == n1
    assert sorted(map(tuple, second.select(*review_cols).collect()), key=repr) == rows1
    assert store.current_version("obt") == 2


def test_scorer_agreement_matches_numpy(spark):
    import numpy as np

    from reviewlake.operators import sentiment as sent

    folder = tables("sf0.01")
    reviews = jobs.table(spark, folder, "reviews")
    stored = jobs.table(spark, folder, "sentiment")
    got = {r.market: r for r in jobs.scorer_agreement(spark, folder).collect()}
    fresh = {(r.market, r.id): r.sentiment_score for r in sent.score_sentiment(reviews).where("error is null").collect()}
    old: dict = {}
    for r in stored.where("id is not null and sentiment_score is not null").collect():
        old.setdefault((r.market, r.id), []).append(r.sentiment_score)
    by_market: dict = {}
    for k, v in fresh.items():
        if k in old:
            by_market.setdefault(k[0], []).append((float(np.mean(old[k])), v))
    assert got.keys() == by_market.keys()
    for m, pairs in by_market.items():
        a = np.array(pairs)
        assert got[m].keys == len(pairs)
        assert math.isclose(got[m].mean_abs_diff, float(np.mean(np.abs(a[:, 0] - a[:, 1]))), rel_tol=1e-9)
        assert math.isclose(got[m].correlation, float(np.corrcoef(a[:, 0], a[:, 1])[0, 1]), rel_tol=1e-6)
