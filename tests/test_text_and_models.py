"""PII patterns, Python-model inference, sampling, similarity and learned sentiment.

These jobs have no reference SQL (look-arounds, sketches, randomness or
models), so each is checked against a brute-force Python version, an exact
computation or a held-out quality bound.
"""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.functions.pii import EMAIL_PATTERN, IPV4_PATTERN, PHONE_PATTERN
from reviewlake.operators import inference as infer
from reviewlake.operators import privacy, sampling
from reviewlake.operators import sentiment as sent

from .conftest import tables

# Invented texts holding made-up personal data, for the pattern tests only.
PII_TEXTS = [
    "mail me at jane.doe+x@example.co.uk or call +44 (20) 7946-0958 now",
    "server 192.168.0.1 and 10.0.0.256 and 1.2.3.4.5 and 01.02.03.004",
    "+1 555 0100 is short, +49 170 1234567 8901234 is too long, +33 1 23 45 67 89 ok",
    "a@b.c is not an address but a@b.io is; +12345678",
    "IP before email: 8.8.8.8@mail.com",
    None,
    "",
]


def py_redact(text):
    if text is None:
        return None
    text = re.sub(EMAIL_PATTERN, "[EMAIL]", text)
    text = re.sub(IPV4_PATTERN, "[IP]", text)
    return re.sub(PHONE_PATTERN, "[PHONE]", text)


def test_redaction_matches_python_regex(spark):
    df = spark.createDataFrame([(i, t, t, t) for i, t in enumerate(PII_TEXTS)], "id int, title string, review string, original_title string")
    out = {r.id: r.review for r in privacy.redact_pii(df).collect()}
    for i, t in enumerate(PII_TEXTS):
        assert out[i] == py_redact(t), (t, out[i])
    twice = privacy.redact_pii(privacy.redact_pii(df)).collect()
    assert {r.id: r.review for r in twice} == out


def test_redaction_examples():
    assert py_redact("call +44 (20) 7946-0958 now") == "call [PHONE] now"
    assert py_redact("x 192.168.0.1 y") == "x [IP] y"
    assert py_redact("1.2.3.4.5") == "1.2.3.4.5"
    assert py_redact("jane.doe+x@example.co.uk") == "[EMAIL]"


def test_pii_audit_counts_match_python(spark):
    folder = tables("sf0.01")
    reviews = jobs.table(spark, folder, "reviews")
    got = {r.market: r for r in privacy.pii_audit(reviews).collect()}
    expect: dict[str, list[int]] = {}
    for r in reviews.select("market", "title", "review", "original_title").collect():
        e = i = p = False
        for t in (r.title, r.review, r.original_title):
            if t is None:
                continue
            e |= re.search(EMAIL_PATTERN, t) is not None
            t1 = re.sub(EMAIL_PATTERN, "[EMAIL]", t)
            i |= re.search(IPV4_PATTERN, t1) is not None
            t2 = re.sub(IPV4_PATTERN, "[IP]", t1)
            p |= re.search(PHONE_PATTERN, t2) is not None
        c = expect.setdefault(r.market, [0, 0, 0, 0])
        c[0] += 1
        c[1] += e
        c[2] += p
        c[3] += i
    assert {m: [g.rows, g.with_email, g.with_phone, g.with_ip] for m, g in got.items()} == expect
    assert sum(v[1] + v[2] + v[3] for v in expect.values()) > 0


def test_python_model_equals_native_lexicon(spark):
    reviews = jobs.table(spark, tables("sf0.01"), "reviews")
    native = {(r.market, r.id): r for r in sent.score_sentiment(reviews).collect()}
    model = {(r.market, r.id): r for r in infer.score_reviews_with_model(reviews, infer.LexiconModel, 4).collect()}
    assert native.keys() == model.keys()
    diff = [
        k for k in native
        if (native[k].error is None) != (model[k].error is None)
        or (native[k].error is None and not math.isclose(native[k].sentiment_score, model[k].sentiment_score, abs_tol=1e-12))
    ]
    assert len(diff) <= len(native) * 0.001, diff[:5]


class _Flaky:
    """Made-up model for the test: fails on texts containing 'boom'."""

    def predict(self, texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("boom")
        return [{"sentiment_score": 0.5, "sentiment_magnitude": 1.0} for _ in texts]


def test_one_bad_row_does_not_fail_its_batch(spark):
    df = spark.createDataFrame([("m", str(i), "boom" if i == 3 else "fine text") for i in range(10)], "market string, id string, review string")
    out = infer.batch_inference(df, _Flaky, infer.SENTIMENT_OUTPUT, partitions=1).collect()
    bad = [r for r in out if r.error is not None]
    assert [r.id for r in bad] == ["3"] and len(out) == 10
    assert all(r.sentiment_score == 0.5 for r in out if r.error is None)


def test_sample_sizes_and_seed(spark):
    reviews = jobs.table(spark, tables("sf0.01"), "reviews")
    a = sampling.sample_reviews_for_labeling(reviews, n=20, seed=3)
    b = sampling.sample_reviews_for_labeling(reviews, n=20, seed=3)
    rows_a = sorted((r.market, r.id) for r in a.collect())
    assert rows_a == sorted((r.market, r.id) for r in b.collect())
    keys = (
        reviews.where(F.col("id").isNotNull() & F.col("stars").isNotNull() & (F.trim("review") != ""))
        .groupBy("market", "id").agg(F.min("stars").alias("s"), F.max("stars").alias("t"))
        .where("s = t").groupBy("market", "s").count().collect()
    )
    got = {(r.market, r.stars): r["count"] for r in a.groupBy("market", "stars").count().collect()}
    for k in keys:
        assert got.get((k.market, k.s), 0) == min(20, k["count"])


def test_small_strata_fall_back_exactly(spark):
    rows = [("m", str(i), 5.0, "text") for i in range(30)] + [("m", "x", 1.0, "text")]
    df = spark.createDataFrame(rows, "market string, id string, stars double, review string")
    out = sampling.sample_reviews_for_labeling(df, n=20, seed=1).groupBy("stars").count().collect()
    assert {r.stars: r["count"] for r in out} == {5.0: 20, 1.0: 1}


def _py_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    if len(words) < 20:
        return None
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_learned_sentiment_auc(spark, scale):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = tables(scale)
    out = jobs.learn_sentiment_from_stars(spark, folder)
    rev = jobs.table(spark, folder, "reviews").where(F.col("id").isNotNull())
    lab = (
        rev.groupBy("market", "id")
        .agg(F.min("stars").alias("a"), F.max("stars").alias("b"), F.count("stars").alias("c"), F.count(F.lit(1)).alias("n"))
        .where((F.col("c") == F.col("n")) & F.col("a").isin(1.0, 2.0, 4.0, 5.0) & F.col("b").isin(1.0, 2.0, 4.0, 5.0))
        .where((F.col("a") >= 4) == (F.col("b") >= 4))
        .select("market", "id", (F.col("a") >= 4).cast("double").alias("label"))
    )
    joined = out.join(lab, ["market", "id"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label").evaluate(joined)
    assert auc >= 0.8
    assert out.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


def test_each_factory_gives_its_own_scores(spark):
    from pyspark.sql import types as T

    from reviewlake.operators.inference import batch_inference

    class Constant:
        def __init__(self, value):
            self.value = value

        def predict(self, texts):
            return [{"p": self.value} for _ in texts]

    rows = spark.createDataFrame([("m", "1", "a text made up for this test")], "market string, id string, review string")
    schema = T.StructType([T.StructField("p", T.DoubleType())])
    for value in (0.1, 0.9):
        assert batch_inference(rows, lambda value=value: Constant(value), schema).first().p == value


def test_themes_use_every_word(spark):
    from reviewlake.operators.learning import discover_topic_labels

    # Two themes of made-up reviews.
    rows = [("m", str(i), "login password reset" if i % 2 else "coffee points reward") for i in range(40)]
    found = discover_topic_labels(spark.createDataFrame(rows, "market string, id string, review string"), k=2, top_terms=3).collect()
    assert {tuple(sorted(r.top_terms)) for r in found} == {("login", "password", "reset"), ("coffee", "points", "reward")}
