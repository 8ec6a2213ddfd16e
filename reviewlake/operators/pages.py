"""Landed review pages: which pages a fetch run consumed, and their records.

A fetch run (``fetch_id``) asks the review service for pages 1, 2, ... and
stops at the first page that fails, is malformed or is empty. The landed
``review_pages`` table may hold later pages anyway (landed after a failure),
duplicates of a page, and gaps. These operators reconstruct what the run
consumed and turn it into typed review records.

Everything is expressed with joins and aggregations keyed by
``(fetch_id, page)`` or ``fetch_id``; no operator gathers a run's pages into
one task, so a run holding a large share of all pages still spreads out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import review_day
from ..functions.json_fields import decode_body, decode_record, typed_record_columns
from ..schemas import REVIEW_COLUMNS, REVIEW_FIELDS
from ..sources.tables import dealt_out

# Order of a record among all fetched records: later runs win, then later
# pages, then later positions within a page.
RECORD_ORDER = ["run_started", "fetch_id", "page", "pos"]


def decoded_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with their bodies decoded, for a job that stages them and reads the records more than once.

    Decoding costs far more than reading, so the pages are dealt out first.
    """
    pages = dealt_out(pages, "fetch_id", "page")
    return pages.withColumn("body_hash", F.xxhash64("body")).withColumn("raw_records", decode_body(F.col("body"))).drop("body")


def only_fields(pages: DataFrame, fields: list[str]) -> DataFrame:
    """Decoded pages whose records keep only ``fields``, for jobs that need no texts."""
    def cut(raw: Column) -> Column:
        record = decode_record(raw)
        return F.to_json(F.struct(*[record[f"~{name}"].alias(f"~{name}") for name in fields]))

    return pages.withColumn("raw_records", F.transform("raw_records", cut))


def _body_columns(pages: DataFrame) -> tuple[Column, Column]:
    """Hash and raw records of each body, taken from :func:`decoded_pages` where it ran before."""
    if "raw_records" in pages.columns:
        return F.col("body_hash"), F.col("raw_records")
    return F.xxhash64("body"), decode_body(F.col("body"))


def page_facts(pages: DataFrame) -> DataFrame:
    """Narrow facts of every landed row: status, ``good``, record count and a body hash.

    A page is good when its status is 200 and its body is a JSON object whose
    ``reviews`` member is a non-empty array. The body itself is left behind,
    so run bookkeeping shuffles only these few columns.
    """
    body_hash, raw = _body_columns(pages)
    return pages.where(F.col("fetch_id").isNotNull() & F.col("page").isNotNull()).select(
        "fetch_id",
        "page",
        "fetched_at",
        "status",
        "market",
        "products",
        "start",
        body_hash.alias("body_hash"),
        ((F.col("status") == 200) & raw.isNotNull() & (F.size(raw) > 0)).alias("good"),
        F.coalesce(F.size(raw), F.lit(0)).cast("bigint").alias("n_records"),
    )


def latest_page_copies(pages: DataFrame) -> DataFrame:
    """One row of facts per landed (fetch_id, page): the copy with the latest ``fetched_at``.

    Of copies landed at the same instant, a good one wins, then the one with
    more records, then the higher status; beyond that the choice is arbitrary
    but fixed (body hash).
    """
    latest = F.max(
        F.struct(
            "fetched_at", "good", "n_records", "status", "body_hash", "market", "products", "start"
        )
    ).alias("w")
    return page_facts(pages).groupBy("fetch_id", "page").agg(latest).select("fetch_id", "page", "w.*")


def run_starts(pages: DataFrame) -> DataFrame:
    """One row per fetch run: its earliest landing time (over every landed copy) and start bound."""
    return pages.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("run_started"),
        F.max("start").alias("run_start"),
    )


def run_stop_pages(classified: DataFrame) -> DataFrame:
    """Per fetch run, the first page it did not consume (a missing number included).

    The stop page is the smallest of: a landed page that is not good; the page
    after a good page when that one is not good-and-landed; and page 1 when
    page 1 is not good. Runs with contiguous good pages stop one past the end.
    """
    good = classified.where(F.col("good") & (F.col("page") >= 1)).select("fetch_id", "page")
    bad = classified.where(~F.col("good") & (F.col("page") >= 1)).select("fetch_id", "page")
    after_good = (
        good.select("fetch_id", (F.col("page") + 1).alias("page"))
        .join(good, ["fetch_id", "page"], "left_anti")
    )
    no_first = (
        classified.select("fetch_id")
        .distinct()
        .join(good.where(F.col("page") == 1).select("fetch_id"), "fetch_id", "left_anti")
        .select("fetch_id", F.lit(1).alias("page"))
    )
    return (
        bad.unionByName(after_good)
        .unionByName(no_first)
        .groupBy("fetch_id")
        .agg(F.min("page").alias("stop_page"))
    )


def page_runs(pages: DataFrame) -> DataFrame:
    """Facts of every latest landed page with ``counted``, its run's stop page and run metadata.

    The per-page facts feed several joins and aggregations; they are
    checkpointed once (to the session's checkpoint folder) so the page bodies
    are decoded a single time, however many branches read the facts.
    """
    classified = latest_page_copies(pages).checkpoint(eager=True)
    stops = run_stop_pages(classified)
    markets = classified.groupBy("fetch_id").agg(F.max("market").alias("run_market"))
    runs = run_starts(pages).join(markets, "fetch_id", "left")
    out = classified.join(stops, "fetch_id", "left").join(runs, "fetch_id", "left")
    return out.withColumn(
        "counted", F.col("good") & (F.col("page") >= 1) & (F.col("page") < F.col("stop_page"))
    )


def counted_pages_detail(pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Pages a run consumed, with their bodies, decoded record texts and run metadata.

    The counted copies are picked on narrow facts (``runs``, from :func:`page_runs`), then their
    bodies are joined back by (fetch_id, page, body hash): bodies cross a shuffle at
    most once. Copies with the same body are interchangeable.
    """
    counted = (page_runs(pages) if runs is None else runs).where("counted").select(
        "fetch_id",
        "page",
        F.col("body_hash").alias("c_body_hash"),
        "market",
        "run_started",
        "run_start",
        "run_market",
    )
    held = [c for c in ("body", "raw_records") if c in pages.columns]
    bodies = pages.where(F.col("fetch_id").isNotNull() & F.col("page").isNotNull()).select(
        "fetch_id", "page", *held, _body_columns(pages)[0].alias("body_hash")
    )
    chosen = bodies.join(
        counted,
        (bodies.fetch_id == counted.fetch_id)
        & (bodies.page == counted.page)
        & (bodies.body_hash == counted.c_body_hash),
        "inner",
    ).select(
        bodies.fetch_id, bodies.page, "market", *held, "run_started", "run_start", "run_market"
    )
    return chosen.dropDuplicates(["fetch_id", "page"]).withColumn("raw_records", _body_columns(pages)[1])


def valid_page_prefix(pages: DataFrame) -> DataFrame:
    """Pages each run would have consumed: those before its first bad or missing page.

    Output: fetch_id, market, page, body, records (length of the reviews array).
    """
    return counted_pages_detail(pages).select(
        "fetch_id",
        "market",
        "page",
        "body",
        F.size("raw_records").cast("bigint").alias("records"),
    )


def has_id(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def flatten_counted(counted: DataFrame) -> DataFrame:
    """One typed row per record of the counted pages, plus the run's ordering columns."""
    exploded = counted.select(
        "fetch_id",
        "market",
        "page",
        "run_started",
        "run_start",
        F.posexplode("raw_records").alias("pos", "raw"),
    )
    rec = decode_record(F.col("raw"))
    return exploded.select(
        "fetch_id",
        "market",
        "page",
        F.col("pos").cast("int").alias("pos"),
        *typed_record_columns(rec),
        "run_started",
        "run_start",
    )


def fetched_records(pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Typed records of all counted pages, with ordering columns (``run_started``, ``run_start``)."""
    return flatten_counted(counted_pages_detail(pages, runs))


def flatten_review_pages(pages: DataFrame) -> DataFrame:
    """One typed row per review record of the counted pages.

    Output: fetch_id, market, page, pos and the 13 review fields.
    """
    return fetched_records(pages).select("fetch_id", "market", "page", "pos", *REVIEW_FIELDS)


def latest_records(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One record per (market, id): the one fetched last (latest run, page, position), with all or some ``fields``.

    A per-key ``max_by`` aggregation: partial aggregation collapses repeats of
    a hot key map-side before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    values = F.struct(*[F.col(c) for c in fields or REVIEW_FIELDS[1:]] + [order.alias("order")])
    return (
        records.where(has_id(F.col("id")))
        .groupBy("market", "id")
        .agg(F.max_by(values, order).alias("w"))
        .select("market", "id", "w.*")
    )


def dedupe_reviews(records: DataFrame) -> DataFrame:
    """The winning record per (market, id), as the 14 stored review columns."""
    return latest_records(records).select(*REVIEW_COLUMNS)


def ingest_metrics(pages: DataFrame) -> DataFrame:
    """Per fetch run: pages landed, pages consumed, records consumed, records without an id."""
    runs = page_runs(pages)
    return run_metrics(runs, fetched_records(pages, runs))


def run_metrics(runs: DataFrame, records: DataFrame) -> DataFrame:
    """The metrics of :func:`ingest_metrics` from the runs' pages and records."""
    per_run = runs.groupBy("fetch_id").agg(
        F.max("run_market").alias("market"),
        F.count("page").cast("bigint").alias("landed_pages"),
        F.count(F.when(F.col("counted"), 1)).cast("bigint").alias("pages_processed"),
        F.sum(F.when(F.col("counted"), F.col("n_records")).otherwise(0)).cast("bigint").alias("records"),
    )
    missing = (
        records.where(~has_id(F.col("id")))
        .groupBy("fetch_id")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    return per_run.join(missing, "fetch_id", "left").select(
        "fetch_id",
        "market",
        "landed_pages",
        "pages_processed",
        "records",
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def quarantine_bad_reviews(records: DataFrame) -> DataFrame:
    """Records that cannot be merged or dated, each with its first failing reason.

    Reasons, checked in order: ``missing_id`` (null or empty id), ``bad_date``
    (null or unparsable date), ``bad_stars`` (stars not one of 1..5).
    """
    reason = (
        F.when(~has_id(F.col("id")), F.lit("missing_id"))
        .when(review_day(F.col("date")).isNull(), F.lit("bad_date"))
        .when(
            F.col("stars").isNull() | ~F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0),
            F.lit("bad_stars"),
        )
    )
    return (
        records.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "page", "pos", "id", "date", "reason")
    )


def refetch_candidates(pages: DataFrame) -> DataFrame:
    """Runs that stopped early while later landed pages still held reviews."""
    pr = page_runs(pages)
    beyond = (F.col("page") > F.col("stop_page")) & F.col("good")
    stop_status = pr.where(F.col("page") == F.col("stop_page")).select(
        "fetch_id", F.col("status").alias("stop_status")
    )
    dropped = (
        pr.where(beyond)
        .groupBy("fetch_id")
        .agg(
            F.max("run_market").alias("market"),
            F.max("stop_page").alias("stop_page"),
            F.count("page").cast("bigint").alias("dropped_pages"),
            F.sum("n_records").cast("bigint").alias("dropped_records"),
        )
    )
    return dropped.join(stop_status, "fetch_id", "left").select(
        "fetch_id",
        "market",
        F.col("stop_page").cast("int").alias("stop_page"),
        F.col("stop_status").cast("int").alias("stop_status"),
        "dropped_pages",
        "dropped_records",
    )


def review_edits(records: DataFrame) -> DataFrame:
    """Keys that came back with different content across fetches.

    versions: distinct tuples of the 12 value fields (nulls equal); runs:
    distinct fetch runs holding the key; first/last stars by fetch order.
    """
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    value = F.struct(*[F.col(c) for c in REVIEW_FIELDS[1:]])
    return (
        records.where(has_id(F.col("id")))
        .groupBy("market", "id")
        .agg(
            F.count_distinct(value).alias("versions"),
            F.count_distinct("fetch_id").alias("runs"),
            F.min_by("stars", order).alias("first_stars"),
            F.max_by("stars", order).alias("last_stars"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "market",
            "id",
            F.col("versions").cast("bigint"),
            F.col("runs").cast("bigint"),
            "first_stars",
            "last_stars",
        )
    )


def late_records(records: DataFrame) -> DataFrame:
    """Runs that returned records dated before the run's start bound."""
    day = review_day(F.col("date"))
    start = F.try_to_date(F.col("run_start"), "yyyy-MM-dd")
    late = records.where(start.isNotNull() & day.isNotNull() & (day < start))
    return late.groupBy("fetch_id").agg(
        F.max("market").alias("market"),
        F.max("run_start").alias("start"),
        F.count(F.lit(1)).cast("bigint").alias("late_records"),
        F.min(day).alias("oldest_day"),
    )
