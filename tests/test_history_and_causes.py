"""Revisions, and topic effects against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlake import jobs
from reviewlake.operators.regression import rating_drivers
from reviewlake.schemas import OBT_COLUMNS, REVIEW_COLUMNS, TOPIC_COLUMNS

from .conftest import tables
from .oracle import normalise


def test_open_revisions_are_the_merged_records(spark):
    history = jobs.build_review_history(spark, tables("sf0.01"))
    current = history.where("valid_to is null").select(*REVIEW_COLUMNS).collect()
    assert normalise(current) == normalise(jobs.dedupe_reviews(spark, tables("sf0.01")).collect())
    assert history.count() > len(current) > 0


@pytest.mark.parametrize("rows", [1, 5, 400])
def test_rating_drivers_match_a_least_squares_solution(spark, rows):
    random = np.random.default_rng(rows)
    x = random.random((rows, len(TOPIC_COLUMNS)))
    stars = np.clip(np.round(3 + x @ random.normal(0, 1, len(TOPIC_COLUMNS))), 1, 5)
    data = [("a", float(s), *map(float, r)) for s, r in zip(stars, x, strict=True)]
    data += [("a", None, *data[0][2:]), ("a", 1.0, float("nan"), *data[0][3:]), ("b", 4.0, None, *data[0][3:])]
    obt = spark.createDataFrame(data, ", ".join(f"`{c}` {'string' if c == 'country' else 'double'}" for c in ("country", "stars", *TOPIC_COLUMNS)))
    assert set(obt.columns) <= set(OBT_COLUMNS)
    # The penalty is a row of its own for each topic: its coefficient should be 0, without an intercept.
    free = np.vstack([np.hstack([np.ones((rows, 1)), x]), np.hstack([np.zeros((x.shape[1], 1)), np.eye(x.shape[1])])])
    want = np.linalg.lstsq(free, np.append(stars, np.zeros(x.shape[1])), rcond=None)[0][1:]
    got = {r.label: r for r in rating_drivers(obt).collect()}
    assert {r.country for r in got.values()} == {"a"} and {r.n for r in got.values()} == {rows}
    assert np.allclose([got[c].coefficient for c in TOPIC_COLUMNS], want, atol=1e-9, rtol=0)
