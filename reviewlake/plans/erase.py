"""Erasing reviews from every table that holds their text or scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import decode_body, decode_record, replace_records, typed_record_columns
from ..sources.tables import TableStore, dealt_out

KEYED_TABLES = ["reviews", "sentiment", "sentiment_staged", "topic_scores", "needs", "complaints"]


def _erase_rows(store: TableStore, name: str, ids: DataFrame) -> DataFrame:
    rows = store.read(name)
    before = rows.groupBy("market").agg(F.count(F.lit(1)).alias("all"))
    partitions = ["market"] if name in ("reviews", "sentiment", "needs", "complaints") else None
    left = store.write(rows.join(ids, "id", "left_anti").select(*rows.columns), name, partition_by=partitions)
    return before.join(left.groupBy("market").agg(F.count(F.lit(1)).alias("kept")), "market", "left")


def page_records(pages: DataFrame) -> DataFrame:
    """``market, body_key, is_record, id`` of every record of the landed pages; a page without any gives one row."""
    # Decoded in a step of its own: what stands beside an explode is computed for every record.
    decoded = pages.select("market", F.sha2("body", 256).alias("body_key"), decode_body(F.col("body")).alias("records"))
    records = decoded.select("market", "body_key", (F.size("records") > 0).alias("is_record"), "records")
    records = records.select("market", "body_key", "is_record", F.explode_outer("records").alias("raw"))
    return records.select("market", "body_key", "is_record", typed_record_columns(decode_record(F.col("raw")))[0])


def _erase_records(store: TableStore, ids: DataFrame) -> DataFrame:
    pages = dealt_out(store.read("review_pages"), "fetch_id", "page")
    named = page_records(pages).join(ids.withColumn("gone", F.lit(True)), "id", "left")
    named = named.checkpoint()  # the pages are decoded once for both uses
    counts = named.groupBy("market").agg(
        F.count(F.when(F.col("is_record"), 1)).alias("all"), F.count(F.when(F.col("is_record") & F.col("gone").isNull(), 1)).alias("kept")
    )
    erased = named.where("gone").groupBy("body_key").agg(F.collect_set("id").alias("erased_ids"))
    kept = pages.withColumn("body_key", F.sha2("body", 256)).join(erased, "body_key", "left")

    def without(raw, json):
        return F.when(F.array_contains("erased_ids", typed_record_columns(decode_record(raw))[0]), F.lit("{}")).otherwise(json)

    body = F.when(F.col("erased_ids").isNull() & decode_body(F.col("body")).isNotNull(), F.col("body")).otherwise(replace_records(F.col("body"), without))
    store.write(kept.withColumn("body", body).select(*pages.columns), "review_pages")
    return counts


def erase_reviews(store: TableStore, ids: DataFrame) -> DataFrame:
    """Remove the reviews of ``ids`` (``id``) from all markets, and return counts: ``source_table, market, erased, kept``.

    Review and score tables lose the rows. Landed pages keep their rows, so that pages counted before
    stay counted: each record with such an id becomes an empty object, and a body that is not valid
    JSON becomes null, as nobody can tell what it holds. ``erased`` and ``kept`` count records there. Null
    ids are kept. Nothing but these counts is returned or logged.

    Every table gets a new version. Earlier versions and the files a store started from still hold the
    erased content; :meth:`TableStore.earlier_paths` names the folders to remove.
    """
    ids = ids.where("id is not null").select("id").distinct().checkpoint()
    counts = [_erase_rows(store, name, ids).withColumn("source_table", F.lit(name)) for name in KEYED_TABLES]
    counts.append(_erase_records(store, ids).withColumn("source_table", F.lit("review_pages")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    kept = F.coalesce("kept", F.lit(0))
    return out.select("source_table", "market", (F.col("all") - kept).alias("erased"), kept.alias("kept"))
