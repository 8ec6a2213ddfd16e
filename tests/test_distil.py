"""A topic scorer learned from made-up scores that partly follow from the words of made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reviewlake.operators.distil import distil_topic_scorer, fit_topic_scorer
from reviewlake.schemas import COMPLAINTS_COLUMNS, NEEDS_COLUMNS

WORDS = "pay login scan order coffee queue card app slow nice bar street update staff".split()


def rows(n: int, seed: int) -> list[tuple]:
    r = random.Random(seed)
    out = []
    for i in range(n):
        words = r.sample(WORDS, 5)
        clear = 0.2 + 0.6 * ("login" in words) + r.uniform(-0.1, 0.1)
        out.append((f"{seed}-{i}", "m", " ".join(words), clear, r.random()))
    return out


def squared_error(found: list, topic: str, guess) -> float:
    return sum((r[topic] - guess(r)) ** 2 for r in found) / len(found)


def test_scores_beat_the_mean_where_words_tell_and_match_it_elsewhere(spark):
    schema = "id string, market string, review string, clear double, random double"
    train, new = spark.createDataFrame(rows(1500, 1), schema), spark.createDataFrame(rows(400, 2), schema)
    odd = spark.createDataFrame([("x", "m", None, 0.1, 0.1), ("y", "m", "pay", None, 0.1)], schema)
    model = fit_topic_scorer(train.unionByName(odd), ["clear", "random"], buckets=64)
    scored = model.score(new.select("market", "id", "review")).select("id", F.col("clear").alias("c"), F.col("random").alias("r"))
    found = new.join(scored, "id").collect()
    mean = train.agg(F.avg("clear"), F.avg("random")).first()
    assert len(found) == 400
    assert squared_error(found, "clear", lambda r: r.c) < 0.2 * squared_error(found, "clear", lambda r: mean[0])
    assert squared_error(found, "random", lambda r: r.r) < 1.03 * squared_error(found, "random", lambda r: mean[1])


def test_reviews_without_topic_scores_are_scored_once(spark):
    texts = [(f"i{n}", "m", "pay " + WORDS[n % 14]) for n in range(60)] + [("i1", "m", "other text"), ("blank", "m", " "), (None, "m", "pay"), ("i59", "n", "pay")]
    reviews = spark.createDataFrame(texts, "id string, market string, review string")
    tables = []
    for columns in (NEEDS_COLUMNS, COMPLAINTS_COLUMNS):
        scores = [(f"i{n}", "m", *(0.5 for _ in columns)) for n in range(50)] + [("i1", "m", *(0.7 for _ in columns)), (None, "m", *(0.5 for _ in columns))]
        tables.append(spark.createDataFrame(scores, "id string, market string, " + ", ".join(f"`{c}` double" for c in columns)))
    got = distil_topic_scorer(reviews, *tables).collect()
    assert sorted((r.market, r.id) for r in got) == [*(("m", f"i{n}") for n in range(50, 60)), ("n", "i59")]
    assert all(0 <= x <= 1 for r in got for x in r[2:])
