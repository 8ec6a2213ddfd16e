"""Seeded stratified sampling of reviews for manual labelling."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..schemas import KEY

_SCALE = float(2**53)


def _uniform(seed: int):
    """A deterministic uniform value in [0, 1) per (market, id) and seed."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), "market", "id"), F.lit(2**53)).cast("double") / F.lit(_SCALE)


def sample_reviews_for_labeling(reviews: DataFrame, n: int = 20, seed: int = 7) -> DataFrame:
    """Exactly min(n, size) keys per (market, stars) stratum, each equally likely.

    Keys whose rows disagree on stars are left out. Each key gets a seeded
    uniform value and the n smallest per stratum are taken, which is a
    uniform sample without replacement. Spark keeps only each task's n
    smallest per stratum before the shuffle.
    """
    keys = (
        reviews.where(F.col("id").isNotNull() & F.col("stars").isNotNull() & ~is_blank(F.col("review")))
        .groupBy(*KEY)
        .agg(F.min("stars").alias("stars"), F.max("stars").alias("max_stars"), F.min("review").alias("review"))
        .where(F.col("stars") == F.col("max_stars"))
        .drop("max_stars")
        .withColumn("u", _uniform(seed))
    )
    strata = ["market", "stars"]
    w = Window.partitionBy(*strata).orderBy("u", "id")
    return (
        keys.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("market", "id", "stars", "review")
    )
