"""Named jobs: one ``(spark, tables_dir) -> DataFrame`` entry point per query.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(reviews, review_pages, sentiment, sentiment_staged, topic_scores, needs,
complaints, markets, topic_labels). Inputs are read, never modified. Jobs
that write (merges, the OBT, enrichment) do so in a fresh run folder below
the session's ``spark.checkpoint.dir`` and return what they committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config
from .markets import markets_from_table
from .operators import approx as apx
from .operators import distil
from .operators import history as hist
from .operators import incremental as inc
from .operators import inference as infer
from .operators import learning as learn
from .operators import obt as obt_ops
from .operators import pages as pg
from .operators import privacy as pii
from .operators import quality as qual
from .operators import regression as reg
from .operators import reports as rep
from .operators import sampling as samp
from .operators import sentiment as sent
from .operators import similarity as sim
from .operators import topics as top
from .operators.merge import upsert
from .plans import daily, enrich, erase, ingest, rescore
from .plans import obt as obt_plans
from .plans.staging import stage
from .schemas import KEY, REVIEW_COLUMNS, SENTIMENT_COLUMNS
from .sources.tables import TableStore, dealt_out, new_run_dir, read_input_table

BASE_TABLES = [
    "reviews",
    "review_pages",
    "sentiment",
    "sentiment_staged",
    "topic_scores",
    "needs",
    "complaints",
    "markets",
    "topic_labels",
]

# Run parameters of the standard daily jobs.
TODAY = dt.date(2025, 1, 1)
TOPIC_TABLES = ["needs", "complaints"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_input_table(spark, tables_dir, name)


def run_store(spark: SparkSession, tables_dir: str, job: str) -> tuple[TableStore, str]:
    """A table store whose version 0 is the input folder, in a fresh run folder."""
    run_dir = new_run_dir(spark, job)
    initial = {n: f"{tables_dir.rstrip('/')}/{n}.parquet" for n in BASE_TABLES}
    return TableStore(spark, f"{run_dir}/tables", initial=initial), run_dir


def markets(spark: SparkSession, tables_dir: str):
    return markets_from_table(table(spark, tables_dir, "markets"))


def labels(spark: SparkSession, tables_dir: str, topic_table: str) -> list[str]:
    return config.label_set(table(spark, tables_dir, "topic_labels"), topic_table)


def obt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The OBT over the input tables, not written (the input of the OBT reports)."""
    return obt_ops.build_obt_frame(
        markets(spark, tables_dir),
        table(spark, tables_dir, "reviews"),
        table(spark, tables_dir, "sentiment"),
        table(spark, tables_dir, "needs"),
        table(spark, tables_dir, "complaints"),
    )


# ---------------------------------------------------------------- the OBT


def build_obt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and write the OBT, partitioned by country, and return the committed rows."""
    store, _ = run_store(spark, tables_dir, "build_obt")
    return obt_plans.build_obt(store, markets(spark, tables_dir))


def refresh_obt_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the OBT, upsert the staged sentiment run, then refresh only the changed keys."""
    store, _ = run_store(spark, tables_dir, "refresh_obt_incremental")
    mk = markets(spark, tables_dir)
    obt_plans.build_obt(store, mk)
    updates = sent.latest_successful_attempts(table(spark, tables_dir, "sentiment_staged"))
    return obt_plans.refresh_obt_sentiment(store, mk, updates)


# ---------------------------------------------------------------- ingestion


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages, dealt out for jobs that decode them."""
    return dealt_out(table(spark, tables_dir, "review_pages"), "fetch_id", "page")


def decoded_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages, decoded once and staged."""
    return stage(pg.decoded_pages(table(spark, tables_dir, "review_pages")), f"{new_run_dir(spark, 'pages')}/decoded")


def fetched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of all counted pages."""
    return pg.fetched_records(decoded_pages(spark, tables_dir))


def valid_page_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.valid_page_prefix(landed_pages(spark, tables_dir))


def flatten_review_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.flatten_review_pages(decoded_pages(spark, tables_dir))


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.dedupe_reviews(fetched_records(spark, tables_dir))


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.ingest_metrics(decoded_pages(spark, tables_dir))


def quarantine_bad_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fetched records that cannot be merged or dated to an output of their own."""
    bad = pg.quarantine_bad_reviews(fetched_records(spark, tables_dir))
    return stage(bad, f"{new_run_dir(spark, 'quarantine')}/quarantine")


def refetch_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.refetch_candidates(landed_pages(spark, tables_dir))


def review_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.review_edits(fetched_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.late_records(fetched_records(spark, tables_dir))


def max_review_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels_df = table(spark, tables_dir, "markets").select(F.col("country_merge").alias("market"))
    return inc.max_review_date(table(spark, tables_dir, "reviews"), labels_df)


def incremental_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.incremental_start(max_review_date(spark, tables_dir), TODAY)


def first_fetch_run(pages: DataFrame) -> DataFrame:
    """The run whose counted pages hold a record and whose earliest landing is first."""
    counted = pg.page_runs(pages).where("counted")
    return (
        counted.groupBy("fetch_id")
        .agg(F.min("run_started").alias("run_started"))
        .orderBy("run_started", "fetch_id")
        .limit(1)
        .select("fetch_id")
    )


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records of the first fetch run into the stored reviews."""
    pages = landed_pages(spark, tables_dir)
    run = first_fetch_run(pages)
    records = pg.fetched_records(pages.join(F.broadcast(run), "fetch_id", "left_semi"))
    winners = pg.dedupe_reviews(records)
    return upsert(table(spark, tables_dir, "reviews"), winners, KEY).select(*REVIEW_COLUMNS)


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run_dir = run_store(spark, tables_dir, "ingest_reviews")
    result = ingest.ingest_reviews(store, table(spark, tables_dir, "review_pages"), run_dir)
    return result.reviews.select(*REVIEW_COLUMNS)


def backfill_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all landed records of the three smallest products, with no date bound."""
    pages = table(spark, tables_dir, "review_pages")
    products = [
        r.product
        for r in fetched_records(spark, tables_dir)
        .where(F.col("product").isNotNull())
        .select("product")
        .distinct()
        .orderBy("product")
        .limit(3)
        .collect()
    ]
    store, run_dir = run_store(spark, tables_dir, "backfill_products")
    result = ingest.ingest_reviews(store, pages, run_dir, products=products)
    return result.reviews.select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------- sentiment


def pending_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.pending_reviews(table(spark, tables_dir, "reviews"), table(spark, tables_dir, "sentiment"))


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sent.score_sentiment(table(spark, tables_dir, "reviews"))


def split_failed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the attempts of keys that never succeeded (id, market, error) and count them."""
    store, run_dir = run_store(spark, tables_dir, "split_failed_rows")
    return sent.write_rejects(store.read("sentiment_staged"), f"{run_dir}/rejects")


def upsert_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = sent.latest_successful_attempts(table(spark, tables_dir, "sentiment_staged"))
    return upsert(table(spark, tables_dir, "sentiment"), source, KEY).select(*SENTIMENT_COLUMNS)


def enrich_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run_dir = run_store(spark, tables_dir, "enrich_sentiment")
    return enrich.enrich_sentiment(store, run_dir).table.select(*SENTIMENT_COLUMNS)


# ---------------------------------------------------------------- topics


def classify_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top.classify_topics(table(spark, tables_dir, "reviews"), labels(spark, tables_dir, "needs"))


def pivot_topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = table(spark, tables_dir, "topic_scores").where(F.col("topic_table") == "needs")
    return top.pivot_topic_scores(scores, labels(spark, tables_dir, "needs"))


def upsert_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top.upsert_topics(table(spark, tables_dir, "needs"), pivot_topic_scores(spark, tables_dir))


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top.distinct_labels(table(spark, tables_dir, "topic_scores"))


def filter_isoweek(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.filter_isoweek(table(spark, tables_dir, "reviews"), 48)


def filter_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.filter_day(table(spark, tables_dir, "reviews"), "2024-11-29")


def enrich_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run_dir = run_store(spark, tables_dir, "enrich_topics")
    res = enrich.enrich_topics(store, run_dir, "needs", labels(spark, tables_dir, "needs"))
    return res.table


# ---------------------------------------------------------------- the daily flow


def refresh_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run_dir = run_store(spark, tables_dir, "refresh_all_markets")
    topic_labels = table(spark, tables_dir, "topic_labels")
    return daily.refresh_all_markets(
        store,
        run_dir,
        markets(spark, tables_dir),
        config.label_sets(topic_labels, TOPIC_TABLES),
        TODAY,
        table(spark, tables_dir, "review_pages"),
    )


# ---------------------------------------------------------------- reports over the OBT and reviews


def sentiment_by_country_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.sentiment_by_country_week(obt_rows(spark, tables_dir))


def topic_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.topic_share_by_week(obt_rows(spark, tables_dir))


def rating_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.rating_by_version(obt_rows(spark, tables_dir))


def star_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.star_distribution(table(spark, tables_dir, "reviews"))


def top_complaint_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_complaint_per_country(obt_rows(spark, tables_dir))


def most_negative_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.most_negative_reviews(obt_rows(spark, tables_dir), k=10)


def rating_sentiment_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.rating_sentiment_correlation(obt_rows(spark, tables_dir))


def daily_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.daily_review_volume(table(spark, tables_dir, "reviews"))


def response_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.response_rate_by_product(table(spark, tables_dir, "reviews"))


def rolling_sentiment_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.rolling_sentiment_7d(obt_rows(spark, tables_dir))


def version_rating_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.version_rating_change(table(spark, tables_dir, "reviews"))


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.topic_cooccurrence(obt_rows(spark, tables_dir))


def redact_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pii.redact_pii(table(spark, tables_dir, "reviews"))


def pii_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pii.pii_audit(table(spark, tables_dir, "reviews"))


def market_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "markets").select(F.col("country_merge").alias("market"))


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.enrichment_coverage(
        market_labels(spark, tables_dir),
        table(spark, tables_dir, "reviews"),
        table(spark, tables_dir, "sentiment"),
        table(spark, tables_dir, "needs"),
        table(spark, tables_dir, "complaints"),
    )


def orphan_enrichments(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = {n: table(spark, tables_dir, n) for n in ("sentiment", "needs", "complaints")}
    return qual.orphan_enrichments(scores, table(spark, tables_dir, "reviews"))


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tabs = {n: table(spark, tables_dir, n) for n in ("reviews", "sentiment", "needs", "complaints")}
    return qual.duplicate_keys_report(tabs)


def cross_market_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.cross_market_reviews(table(spark, tables_dir, "reviews"))


def changed_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = pg.latest_records(fetched_records(spark, tables_dir))
    return qual.changed_review_text(
        table(spark, tables_dir, "reviews"), winners, table(spark, tables_dir, "sentiment")
    )


def approx_distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.approx_distinct_reviews(table(spark, tables_dir, "reviews"))


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.approx_sentiment_quantiles(obt_rows(spark, tables_dir))


# ---------------------------------------------------------------- similarity, sampling, learning


def copied_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.copied_reviews(table(spark, tables_dir, "reviews"))


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.near_duplicate_reviews(table(spark, tables_dir, "reviews"))


def sample_reviews_for_labeling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samp.sample_reviews_for_labeling(table(spark, tables_dir, "reviews"), n=20, seed=7)


def learn_sentiment_from_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.learn_sentiment_from_stars(table(spark, tables_dir, "reviews"))


def discover_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.discover_topic_labels(table(spark, tables_dir, "reviews"))


# ---------------------------------------------------------------- model inference


def batch_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every distinct stored review from a Python model run in parallel workers."""
    return infer.score_reviews_with_model(
        table(spark, tables_dir, "reviews"), infer.LexiconModel, partitions=spark.sparkContext.defaultParallelism
    )


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the default lexicon scorer with the stored sentiment scores, per market."""
    return sent.scorer_agreement(table(spark, tables_dir, "reviews"), table(spark, tables_dir, "sentiment"))


def obt_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the one big table lags the stored reviews, per market."""
    return qual.obt_freshness(market_labels(spark, tables_dir), table(spark, tables_dir, "reviews"), obt_rows(spark, tables_dir))


def topic_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic score changes between consecutive scoring runs of the same reviews."""
    return top.topic_score_drift(table(spark, tables_dir, "topic_scores"))


def distil_topic_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic scores of the reviews not yet classified, by a model learned from the stored scores."""
    return distil.distil_topic_scorer(*[table(spark, tables_dir, name) for name in ("reviews", "needs", "complaints")])


# ---------------------------------------------------------------- history and causes


def build_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of each fetched review and when it was current."""
    return hist.build_review_history(fetched_records(spark, tables_dir))


def response_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How ratings move with and without a developer response."""
    return hist.response_effect(fetched_records(spark, tables_dir))


def rating_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of each topic on the star rating, per country."""
    return reg.rating_drivers(obt_rows(spark, tables_dir))


def market_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ratings per market and their change."""
    return rep.market_rating_trend(table(spark, tables_dir, "reviews"))


# ---------------------------------------------------------------- corrections of stored tables


def erase_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase every review that is marked as deleted in some market."""
    store, _ = run_store(spark, tables_dir, "erase_reviews")
    return erase.erase_reviews(store, store.read("reviews").where("deleted"))


def rescore_edited_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score again the reviews whose text the landed pages changed after they were scored.

    A score belongs to the stored text of its review, or to the first fetched one if none is stored.
    """
    store, run_dir = run_store(spark, tables_dir, "rescore_edited_reviews")
    records = fetched_records(spark, tables_dir).where(pg.has_id(F.col("id")))
    by_fetch = records.groupBy(*KEY).agg(
        F.min_by(F.struct("review"), F.struct(*pg.RECORD_ORDER)).alias("first"), F.max_by(F.struct("review"), F.struct(*pg.RECORD_ORDER)).alias("last")
    )
    fetched = by_fetch.select(*KEY, F.col("first.review").alias("first"), F.col("last.review").alias("last")).checkpoint()
    stored = table(spark, tables_dir, "reviews").select(*KEY, "review")
    first = fetched.join(stored.select(*KEY).distinct(), KEY, "left_anti").select(*KEY, F.col("first").alias("review"))
    scores = rescore.with_text_prints(upsert_sentiment(spark, tables_dir), stored.unionByName(first))
    store.write(scores, "sentiment", partition_by=["market"])
    result = rescore.rescore_edited_reviews(store, run_dir, fetched.select(*KEY, F.col("last").alias("review")))
    return result.table.select(*SENTIMENT_COLUMNS, "rescored")
