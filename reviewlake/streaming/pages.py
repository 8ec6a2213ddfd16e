"""Streaming ingestion of landed page files.

Page files land in a folder as fetch runs proceed. A Structured Streaming
query reads them with a declared schema (``trigger(availableNow=True)``
processes everything landed, then stops) and hands each micro-batch to
``foreachBatch``. Progress lives in the stream checkpoint; all other state
lives in versioned tables of a :class:`~reviewlake.sources.tables.TableStore`:

* ``landed_pages``: every page seen so far, one folder per micro-batch id,
  rewritten whole when a batch is replayed, so a replay adds nothing;
* ``key_winners``: per (market, id), the date of the record fetched last so far
  and its fetch order (run start, fetch id, page, position), but no text.

For each batch the job recomputes the counted pages of the runs the batch
touched (a run may span batches, and a late page can fill a gap), picks each
key's last record, and keeps only records that beat the stored winner. Those
are merged into the outputs: a batch writes only the reviews it changes, and the
whole table is rewritten once, when everything landed is processed. Nothing is dropped for lateness: there is no
event-time watermark, since an old review may be edited at any time.

Every write goes to a new table version and the winner state is written
last, so a batch replayed after a failure recomputes the same changes and
merges them again with the same result. The keys a batch inserts are listed
under its id before the merge, so a replay still enriches them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import review_day
from ..operators import pages as pg
from ..plans.staging import stage
from ..schemas import KEY, PAGES_SCHEMA, REVIEW_COLUMNS
from ..sources.tables import TableStore, new_run_dir

ORDER_COL = "fetch_order"
WINNER_COLUMNS = [*KEY, "date", ORDER_COL]


def read_page_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed page files (Parquet) with the declared page schema."""
    reader = spark.readStream.schema(PAGES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_dir).select(*PAGES_SCHEMA.fieldNames())


class PageStreamState:
    """Landed pages, a run-to-batch index and per-key winners.

    Landed pages are kept one folder per micro-batch. A narrow index records
    which batches hold pages of which run, so a batch re-reads only the
    folders of the runs it touches, not the whole landing history.
    """

    # A run's pages land within a few batches; beyond this many folders the
    # whole landing history is read instead of listing folders on the driver.
    MAX_FOLDERS_PER_BATCH = 10_000

    def __init__(self, store: TableStore, landed_dir: str):
        self.store = store
        self.landed_dir = landed_dir.rstrip("/")
        self.index_dir = f"{self.landed_dir}_index"
        self.spark = store.spark

    def _folder(self, batch_id: int) -> str:
        return f"{self.landed_dir}/batch_id={int(batch_id)}"

    def record_landing(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self._folder(batch_id))
        runs = self.spark.read.schema(PAGES_SCHEMA).parquet(self._folder(batch_id)).select("fetch_id").distinct()
        runs.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.index_dir}/batch_id={int(batch_id)}"
        )

    def landed_for_runs(self, runs: DataFrame) -> DataFrame:
        """All landed pages of ``runs`` (fetch_id), read from the folders that hold them."""
        index = (
            self.spark.read.schema("fetch_id string, batch_id bigint")
            .option("recursiveFileLookup", "true")
            .parquet(self.index_dir)
        )
        batch_ids = [
            r.batch_id
            for r in index.join(runs, "fetch_id", "left_semi")
            .select("batch_id")
            .distinct()
            .take(self.MAX_FOLDERS_PER_BATCH + 1)
        ]
        reader = self.spark.read.schema(PAGES_SCHEMA)
        if len(batch_ids) > self.MAX_FOLDERS_PER_BATCH:
            pages = reader.option("recursiveFileLookup", "true").parquet(self.landed_dir)
        else:
            pages = reader.parquet(*[self._folder(b) for b in sorted(batch_ids)])
        return pages.join(runs, "fetch_id", "left_semi")

    def winners(self) -> DataFrame | None:
        return self.store.read("key_winners") if self.store.has("key_winners") else None

    def changed_winners(self, batch: DataFrame, texts: bool = True) -> DataFrame:
        """Records of the batch's runs that beat the stored winner of their key; without ``texts`` only their dates."""
        runs = batch.select("fetch_id").distinct()
        pages = pg.decoded_pages(self.landed_for_runs(runs))
        if not texts:
            pages = pg.only_fields(pages, ["id", "date"])
        pages = stage(pages, f"{new_run_dir(self.spark, 'pages')}/decoded")
        candidates = pg.latest_records(pg.fetched_records(pages), None if texts else ["date"]).withColumnRenamed("order", ORDER_COL)
        stored = self.winners()
        if stored is None:
            return candidates
        prev = stored.select(*KEY, F.col(ORDER_COL).alias("prev_order"))
        return (
            candidates.join(prev, KEY, "left")
            .where(F.col("prev_order").isNull() | (F.col(ORDER_COL) > F.col("prev_order")))
            .drop("prev_order")
        )

    def save_winners(self, changed: DataFrame) -> DataFrame:
        """Replace the stored winners of the changed keys, each of which stands there once."""
        stored, new = self.winners(), changed.select(*WINNER_COLUMNS)
        if stored is not None:
            kept = stored.select(*WINNER_COLUMNS).join(new.select(*KEY), KEY, "left_anti")
            new = kept.unionByName(new.where(F.col("market").isNotNull()))
        return self.store.write(new, "key_winners")


class PageStreamJob:
    """Keep ``reviews`` current from a stream of landed page files.

    ``on_inserted`` (optional) receives the store and the keys a batch
    inserted into ``reviews``, after the merge; the standard use enriches
    them (sentiment, topics). ``on_changed`` receives the store and the
    changed winners (with their previous winner's day) for derived state;
    if no reviews are maintained, these hold keys and dates only.
    """

    def __init__(
        self,
        store: TableStore,
        state_dir: str,
        maintain_reviews: bool = True,
        on_inserted: Callable[[TableStore, DataFrame, int], None] | None = None,
        on_changed: Callable[[TableStore, DataFrame, DataFrame | None, int], None] | None = None,
    ):
        self.store = store
        self.state = PageStreamState(store, f"{state_dir.rstrip('/')}/landed_pages")
        self.maintain_reviews = maintain_reviews
        self.on_inserted = on_inserted
        self.on_changed = on_changed

    def merge_reviews(self, changed: DataFrame, batch_id: int) -> DataFrame | None:
        """Upsert the changed winners into ``reviews``; returns the keys newly inserted if anything asks for them."""
        # Once merged, new keys look like old ones, so a replay must find the list made before.
        keys = f"batch_inserted/{int(batch_id)}"
        if self.on_inserted is not None and not self.store.has(keys):
            self.store.write(changed.select(*KEY).join(self.store.read("reviews").select(*KEY), KEY, "left_anti"), keys)
        self.store.merge(changed.select(*REVIEW_COLUMNS), "reviews")
        return self.store.read(keys) if self.on_inserted is not None else None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.state.record_landing(batch, batch_id)
        changed = self.state.changed_winners(batch, texts=self.maintain_reviews)
        changed = self.store.write(changed, "batch_changes")
        if changed.isEmpty():
            return
        previous = self.state.winners()
        if self.maintain_reviews:
            inserted = self.merge_reviews(changed, batch_id)
            if inserted is not None and not inserted.isEmpty():
                self.on_inserted(self.store, inserted, batch_id)
        if self.on_changed is not None:
            self.on_changed(self.store, changed, previous, batch_id)
        self.state.save_winners(changed)

    def start(self, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1):
        spark = self.store.spark
        stream = read_page_stream(spark, landing_dir, files_per_batch)
        return (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, landing_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
        """Process every landed file, stop, and return the current reviews table."""
        query = self.start(landing_dir, checkpoint_dir, files_per_batch)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.store.fold("reviews", partition_by=["market"]) if self.maintain_reviews else self.store.read("reviews")


def daily_counts_updater(table: str = "daily_review_counts"):
    """Maintain distinct keys per (market, review day) from changed winners.

    A key counts on the day of its current winner's parsable date. The days
    that changed keys leave or enter are counted anew from the winners, so a
    replayed batch gives the same counts; all other days stay as they are.
    """

    def update(store: TableStore, changed: DataFrame, previous: DataFrame | None, batch_id: int) -> None:
        now = changed.select(*KEY, review_day(F.col("date")).alias("day"))
        touched = now.select("market", "day")
        if previous is not None:
            before = previous.select(*KEY, review_day(F.col("date")).alias("day"))
            keys = changed.select(*KEY)
            touched = touched.unionByName(before.join(keys, KEY, "left_semi").select("market", "day"))
            now = now.unionByName(before.join(keys, KEY, "left_anti"))
        touched = touched.where(F.col("day").isNotNull()).distinct()
        counts = now.join(touched, ["market", "day"], "left_semi").groupBy("market", "day").agg(
            F.count(F.lit(1)).alias("reviews")
        )
        if store.has(table):
            counts = counts.unionByName(store.read(table).join(touched, ["market", "day"], "left_anti"))
        store.write(counts.select("market", "day", "reviews"), table)

    return update

