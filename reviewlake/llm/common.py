"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.staging import stage
from ..sources.tables import new_run_dir
from ..workers import ship_package

# A word is a run of characters other than the ASCII space and the controls tab to carriage return.
SPACES = r"\x20\x09-\x0D"


# Rows and bytes that go to a Python task at a time. Spark's usual 10,000 rows are much for whole texts:
# both the task and the executor hold several copies of a batch.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def prepare(spark: SparkSession) -> None:
    """Make Python tasks over texts possible, in batches of bounded size unless the application sets its own."""
    ship_package(spark)
    given = spark.sparkContext.getConf()
    for key, value in BATCHES.items():
        if not given.contains(key):
            spark.conf.set(key, value)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """A document's fold: crc32 of its id written as text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def staged(df: DataFrame, job: str, **options: int) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    return stage(df, f"{new_run_dir(df.sparkSession, job)}/rows", **options)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, without shuffling the texts of most others.

    A table of hashed bits, at most ``2 ** 18`` rows whatever the number of ids, goes to every task and
    rules out most other rows before the exact join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    bits = ids.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("bits"))
    held = (F.shiftright(place, 6) == F.col("word")) & (F.getbit("bits", (place % 64).cast("int")) == 1)
    return docs.join(F.broadcast(bits), held, "left_semi").join(ids, "doc_id", "left_semi")


def hashed_sample(rows: DataFrame, group: str, size: int, seed: int) -> DataFrame:
    """At most ``size`` rows of each ``group``: those whose ``doc_id`` has the lowest hashes.

    The group's count tells below which hash they must lie (six standard deviations allowed), so only
    about ``size`` rows of even the largest group are ranked.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_total"))
    share = (size + 6 * size**0.5 + 36) / F.col("_total")
    near = rows.join(totals, F.col(group).eqNullSafe(F.col("_group"))).where(place / F.lit(2.0**64) + 0.5 <= share)
    order = Window.partitionBy(group).orderBy(place, "doc_id")
    return near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= size).select(*rows.columns)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
