"""Incremental processing: high-water marks, pending keys and date filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_week, iso_year, review_day
from ..markets import Market
from ..schemas import KEY


def markets_frame(spark, markets: list[Market]) -> DataFrame:
    """One ``market`` row per configured market, the shape :func:`max_review_date` takes."""
    return spark.createDataFrame(
        [(m.country_merge,) for m in markets], "market string"
    )


def max_review_date(reviews: DataFrame, market_labels: DataFrame) -> DataFrame:
    """Per market, the greatest stored ``date`` compared as text (null if none).

    ``market_labels`` holds one ``market`` column, one row per configured market.
    """
    newest = reviews.where(F.col("date").isNotNull()).groupBy("market").agg(
        F.max("date").alias("max_date")
    )
    return market_labels.join(newest, "market", "left").select("market", "max_date")


def incremental_start(max_dates: DataFrame, today: dt.date | str, lookback_days: int = 1) -> DataFrame:
    """Start bound of the next fetch per market, as ``yyyy-MM-dd`` text.

    No stored date: null (fetch everything). A parsable newest date: its day
    minus ``lookback_days``. Any other text: ``today`` minus ``lookback_days``.
    """
    today_col = F.to_date(F.lit(str(today)))
    day = review_day(F.col("max_date"))
    start = (
        F.when(F.col("max_date").isNull(), F.lit(None).cast("date"))
        .when(day.isNotNull(), F.date_sub(day, lookback_days))
        .otherwise(F.date_sub(today_col, lookback_days))
    )
    return max_dates.select("market", F.date_format(start, "yyyy-MM-dd").alias("start"))


def pending_reviews(reviews: DataFrame, done: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Reviews whose key has no row at all in ``done`` (null keys never match).

    ``done``'s keys are deduplicated first (map-side), so a key repeated many
    times there cannot pile up on one task of the anti join.
    """
    key = key or KEY
    done_keys = done.select(*key).distinct()
    return reviews.join(done_keys, key, "left_anti").select(*reviews.columns)


def filter_isoweek(reviews: DataFrame, week: int, year: int | None = None) -> DataFrame:
    """Rows dated (parsably) in ISO week ``week``, of any year unless ``year`` is given."""
    day = review_day(F.col("date"))
    cond = day.isNotNull() & (iso_week(day) == F.lit(int(week)))
    if year is not None:
        cond = cond & (iso_year(day) == F.lit(int(year)))
    return reviews.where(cond)


def filter_day(reviews: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows dated (parsably) on calendar day ``day``; times are never zone-shifted."""
    d = review_day(F.col("date"))
    return reviews.where(d.isNotNull() & (d == F.to_date(F.lit(str(day)))))


def filter_products(df: DataFrame, products: list[int]) -> DataFrame:
    """Records of the requested products (as numbers); null products never match."""
    return df.where(F.col("product").isin([int(p) for p in products]))


def filter_since(df: DataFrame, start: str | None) -> DataFrame:
    """Records dated on or after ``start`` (``yyyy-MM-dd``); no bound when ``start`` is None."""
    if start is None:
        return df
    return df.where(review_day(F.col("date")) >= F.to_date(F.lit(start)))
