"""What happened to each review from one fetch to the next.

A run gives one record of a review: the last one it fetched. Windows below go over one review's runs,
of which there are as many as fetches, however many records a run repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY, REVIEW_VALUE_COLUMNS
from .pages import has_id

RUN_ORDER = ["run_started", "fetch_id"]


def records_by_run(records: DataFrame) -> DataFrame:
    """The last record of every (market, id) in each fetch run, with the run's place in time."""
    values = F.struct(*REVIEW_VALUE_COLUMNS)
    last = records.where(has_id(F.col("id"))).groupBy(*KEY, *RUN_ORDER).agg(F.max_by(values, F.struct("page", "pos")).alias("v"))
    return last.select(*KEY, *RUN_ORDER, "v")


def build_review_history(records: DataFrame) -> DataFrame:
    """Every revision of each fetched review with the span in which it was the current one.

    Runs that return a review unchanged continue its revision; any difference in its 12 other fields
    starts the next one, a return to earlier content too. ``valid_to`` is null for the last revision,
    whose fields are those that a merge of all records stores.
    """
    runs = Window.partitionBy(*KEY).orderBy(*RUN_ORDER)
    changed = F.row_number().over(runs).eqNullSafe(1) | ~F.col("v").eqNullSafe(F.lag("v").over(runs))
    starts = records_by_run(records).withColumn("changed", changed).where("changed")
    return starts.select(
        *KEY,
        F.row_number().over(runs).cast("bigint").alias("revision"),
        F.col("run_started").alias("valid_from"),
        F.lead("run_started").over(runs).alias("valid_to"),
        "v.*",
    )


def response_effect(records: DataFrame) -> DataFrame:
    """How stars move between two fetches of a review that had no response at the first.

    One row per market and whether the second fetch shows a response: the number of such pairs, mean
    stars before and after, and the shares of pairs whose stars rose or fell.
    """
    runs = Window.partitionBy(*KEY).orderBy(*RUN_ORDER)
    pairs = records_by_run(records).select(
        "market",
        F.col("v.stars").alias("before"),
        F.col("v.has_response").alias("had_response"),
        F.lead("v.stars").over(runs).alias("after"),
        F.lead("v.has_response").over(runs).alias("answered"),
    )
    pairs = pairs.where("had_response = false and answered is not null and before is not null and after is not null")
    return pairs.groupBy("market", "answered").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("before").alias("stars_before"),
        F.avg("after").alias("stars_after"),
        F.avg((F.col("after") > F.col("before")).cast("double")).alias("raised_share"),
        F.avg((F.col("after") < F.col("before")).cast("double")).alias("lowered_share"),
    )
