"""Linear models from sums of products, which Spark adds up in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import TOPIC_COLUMNS


def _finite(name: str):
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf"))


def ridge_by_group(rows: DataFrame, group: str, target: str, inputs: Sequence[str], penalty: float = 1.0) -> dict:
    """Per value of ``group``: the number of rows and the coefficients of ``inputs`` that best give ``target``.

    They minimise the squared errors plus ``penalty`` times the squared coefficients, with a free
    intercept. Every group needs one row of sums, its counts and products, whatever its size; the
    groups' equations are then solved on the driver, so their number must be small, as for countries.
    """
    names = [*inputs, target]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = [F.sum(c) for c in names] + [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]
    out = {}
    for value, n, *row in rows.groupBy(group).agg(F.count(F.lit(1)), *sums).collect():
        total, products = np.array(row[: len(names)]), np.zeros((len(names), len(names)))
        for (i, j), x in zip(pairs, row[len(names) :], strict=True):
            products[i, j] = products[j, i] = x
        spread = products - np.outer(total, total) / n  # around the means, which takes the intercept out
        out[value] = n, np.linalg.solve(spread[:-1, :-1] + penalty * np.eye(len(inputs)), spread[:-1, -1])
    return out


def rating_drivers(obt: DataFrame) -> DataFrame:
    """How much each topic moves the star rating, per country, when all other topics stay as they are.

    One row per country and topic: ``n``, the rows used, and ``coefficient``, the change in stars that
    goes with the topic's score rising from 0 to 1. Rows lacking stars or a topic's score are left out.
    """
    complete = obt.select("country", "stars", *TOPIC_COLUMNS)
    for name in ("stars", *TOPIC_COLUMNS):
        complete = complete.where(_finite(name))
    fitted = ridge_by_group(complete, "country", "stars", TOPIC_COLUMNS)
    rows = [(c, t, n, float(x)) for c, (n, found) in fitted.items() for t, x in zip(TOPIC_COLUMNS, found, strict=True)]
    return obt.sparkSession.createDataFrame(rows, "country string, label string, n bigint, coefficient double")
