"""Building and refreshing the one big table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..markets import Market, validate_markets
from ..operators.obt import build_obt_frame
from ..schemas import KEY, OBT_COLUMNS
from ..sources.tables import TableStore
from .enrich import apply_sentiment_updates

OBT_TABLE = "obt"


def build_obt(store: TableStore, markets: list[Market], output: str = OBT_TABLE) -> DataFrame:
    """Rebuild the OBT whole for ``markets`` and write it as a new version partitioned by country.

    Readers keep seeing the previous version until the new one is committed.
    """
    markets = validate_markets(markets)
    frame = build_obt_frame(
        markets,
        store.read("reviews"),
        store.read("sentiment"),
        store.read("needs"),
        store.read("complaints"),
    )
    return store.write(frame, output, partition_by=["country"])


def build_obt_from_market_tables(spark, markets: list[Market], locate) -> DataFrame:
    """The OBT over a per-country layout: one join per market, stacked with UNION ALL.

    ``locate(market, suffix)`` gives each table's path (see
    :func:`reviewlake.sources.tables.scan_market_tables`). Each market's join
    reads only its own four tables; the stacked result is not written.
    """
    from ..operators.obt import join_enrichments, project_obt, tag_country, union_countries
    from ..sources.tables import scan_market_tables

    frames = []
    for m in validate_markets(markets):
        t = scan_market_tables(spark, m, locate)
        joined = join_enrichments(t["reviews"], t["sentiment"], t["needs"], t["complaints"])
        frames.append(project_obt(tag_country(joined)))
    return union_countries(frames)


def refresh_obt_sentiment(
    store: TableStore, markets: list[Market], sentiment_updates: DataFrame, output: str = OBT_TABLE
) -> DataFrame:
    """Bring a stored OBT up to date after new sentiment scores, touching only changed keys.

    ``sentiment_updates`` holds one row per (market, id). The sentiment table
    is upserted; OBT rows of keys whose sentiment changed are dropped and
    rebuilt from the four tables restricted to those keys; all other rows are
    copied. The result equals a full rebuild over the upserted table. The
    changed-key set is joined as a (usually broadcast) filter, so the large
    tables are scanned but not re-joined as a whole.
    """
    markets = validate_markets(markets)
    old_obt = store.read(output)
    sentiment, changed = apply_sentiment_updates(store, sentiment_updates)
    changed_obt = changed.select(F.col("market").alias("country"), "id")
    keep = old_obt.join(changed_obt, ["country", "id"], "left_anti")

    def only_changed(df: DataFrame) -> DataFrame:
        return df.join(changed, KEY, "left_semi")

    fresh = build_obt_frame(
        markets,
        only_changed(store.read("reviews")),
        only_changed(sentiment),
        only_changed(store.read("needs")),
        only_changed(store.read("complaints")),
    )
    return store.write(keep.select(*OBT_COLUMNS).unionByName(fresh), output, partition_by=["country"])
