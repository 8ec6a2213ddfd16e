"""Approximate aggregates with stated error bounds (sketches, no exact distinct)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import review_day

# HyperLogLog++ relative standard deviation: about 95% of estimates fall
# within two deviations (2%), far inside a 5% bound.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviews(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ids per (market, month of a parsable date)."""
    dated = reviews.withColumn("day", review_day(F.col("date"))).where(
        F.col("id").isNotNull() & F.col("day").isNotNull()
    )
    return dated.groupBy("market", F.trunc("day", "month").alias("month")).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_review_ids")
    )


def approx_sentiment_quantiles(obt: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate 10th/50th/90th sentiment percentiles per country."""
    rows = obt.where(F.col("sentiment_score").isNotNull())
    q = F.percentile_approx("sentiment_score", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "country", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )
