"""Data-quality reports: coverage, orphans, repeated keys and cross-market ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import KEY
from ..sources.tables import dealt_out


def _keys(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull()).select(*KEY).distinct()


def enrichment_coverage(
    market_labels: DataFrame, reviews: DataFrame, sentiment: DataFrame, needs: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Per market: distinct review keys and how many have sentiment, needs, complaints, all three.

    ``market_labels`` holds one ``market`` column, one row per configured market.
    """
    keys = _keys(reviews.join(market_labels, "market", "left_semi"))
    flagged = (
        keys.join(_keys(sentiment).withColumn("has_s", F.lit(True)), KEY, "left")
        .join(_keys(needs).withColumn("has_n", F.lit(True)), KEY, "left")
        .join(_keys(complaints).withColumn("has_c", F.lit(True)), KEY, "left")
    )
    per_market = flagged.groupBy("market").agg(
        F.count(F.lit(1)).alias("review_keys"),
        F.count("has_s").alias("with_sentiment"),
        F.count("has_n").alias("with_needs"),
        F.count("has_c").alias("with_complaints"),
        F.count(F.when(F.col("has_s") & F.col("has_n") & F.col("has_c"), 1)).alias("with_all"),
    )
    counts = ["review_keys", "with_sentiment", "with_needs", "with_complaints", "with_all"]
    return market_labels.join(per_market, "market", "left").select(
        F.col("market").alias("country"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def orphan_enrichments(tables: dict[str, DataFrame], reviews: DataFrame) -> DataFrame:
    """Score rows (non-null id) whose (market, id) has no review, per source table.

    The rows of all tables are counted in one aggregation by key, so a task holds its share of the keys
    once and sorts or joins nothing.
    """
    rows = reviews.where(F.col("id").isNotNull() & F.col("market").isNotNull()).select(*KEY, F.lit(-1).alias("source"))
    for i, df in enumerate(tables.values()):
        rows = rows.unionByName(df.where(F.col("id").isNotNull()).select(*KEY, F.lit(i).alias("source")))
    sources = [F.count_if(F.col("source") == i).alias(f"rows_{i}") for i in range(len(tables))]
    counts = dealt_out(rows, *KEY).groupBy(*KEY).agg(F.count_if(F.col("source") == -1).alias("reviews"), *sources)
    found = F.array(*[F.struct(F.lit(name).alias("source_table"), F.col(f"rows_{i}").alias("rows")) for i, name in enumerate(tables)])
    orphans = counts.where("reviews = 0").select(*KEY, F.explode(found).alias("s")).where("s.rows > 0")
    return orphans.select("s.source_table", "market", "id", "s.rows")


def duplicate_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys stored more than once, with their row count and distinct whole rows."""
    parts = []
    for name, df in tables.items():
        whole = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.where(F.col("id").isNotNull())
            .groupBy(*KEY)
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_distinct(whole).cast("bigint").alias("distinct_rows"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("source_table"), "market", "id", "rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_market_reviews(reviews: DataFrame) -> DataFrame:
    """Ids stored under two or more markets, with the sorted market list."""
    return (
        reviews.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("market")).alias("markets"))
        .withColumn("n_markets", F.size("markets").cast("bigint"))
        .where(F.col("n_markets") >= 2)
    )


def changed_review_text(reviews: DataFrame, winners: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Scored keys whose stored text differs from the latest fetched text.

    ``winners`` holds the latest fetched record per (market, id).
    """
    latest = winners.select(*KEY, F.col("review").alias("latest_review"))
    stored = reviews.join(latest, KEY, "inner").join(_keys(sentiment), KEY, "left_semi")
    return (
        stored.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("stored_rows"),
            F.count(F.when(~F.col("review").eqNullSafe(F.col("latest_review")), 1)).cast("bigint").alias("changed_rows"),
        )
        .where(F.col("changed_rows") >= 1)
        .select("market", "id", "stored_rows", "changed_rows")
    )


def obt_freshness(market_labels: DataFrame, reviews: DataFrame, obt: DataFrame) -> DataFrame:
    """Per market: how far the one big table lags the stored reviews.

    newest_review and newest_in_obt are the greatest non-null ``date`` texts
    in each; review_keys counts distinct non-null review ids of the market and
    keys_missing those with no OBT row (still unscored, or missing an
    enrichment). ``market_labels`` holds one ``market`` column per market.
    """
    r = reviews.join(market_labels, "market", "left_semi")
    newest_r = r.where(F.col("date").isNotNull()).groupBy("market").agg(F.max("date").alias("newest_review"))
    o = obt.select(F.col("country").alias("market"), "id", "date")
    newest_o = o.where(F.col("date").isNotNull()).groupBy("market").agg(F.max("date").alias("newest_in_obt"))
    keys = _keys(r)
    missing = keys.join(o.select("market", "id").distinct(), KEY, "left_anti")
    counts = (
        keys.withColumn("k", F.lit(1))
        .join(missing.withColumn("m", F.lit(1)), KEY, "left")
        .groupBy("market")
        .agg(F.count("k").alias("review_keys"), F.count("m").alias("keys_missing"))
    )
    return (
        market_labels.join(newest_r, "market", "left")
        .join(newest_o, "market", "left")
        .join(counts, "market", "left")
        .select(
            F.col("market").alias("country"),
            "newest_review",
            "newest_in_obt",
            F.coalesce(F.col("review_keys"), F.lit(0)).cast("bigint").alias("review_keys"),
            F.coalesce(F.col("keys_missing"), F.lit(0)).cast("bigint").alias("keys_missing"),
        )
    )
