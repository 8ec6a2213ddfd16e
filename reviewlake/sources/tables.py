"""Table access: declared-schema scans and a versioned Parquet table store.

Plain Parquet has no MERGE and no atomic replace, and overwriting a path that
the running plan reads destroys it. So every write of a table goes to a new
version folder ``<root>/<name>/v<NNNNNNNN>``; a version is current once Spark's
commit has written its ``_SUCCESS`` marker. Readers always take the newest
committed version, so a failed or interrupted write leaves the previous one
readable. The store assumes a single writer per table.

Small merges into a large table need not rewrite it: :meth:`TableStore.merge`
writes only the merged rows, beside the version they change, and every read
applies them. The next version written from such a read holds them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import KEY, TABLE_SCHEMAS

TASKS_PER_CORE = 4
_VERSION_DIR = re.compile(r"^v(\d{8})$")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet with a declared schema so empty inputs keep their types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_input_table(
    spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    ``partitions`` deals the rows out to that many tasks, for a table stored as a few large row
    groups that feeds costly steps.
    """
    df = read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS.get(name))
    return df.repartition(partitions) if partitions else df


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` to a few tasks per core, ahead of steps that cost much for each row.

    Spark never splits a row group, so a table stored as one or a few large ones would otherwise be decoded
    or scored by as few tasks, however large the cluster is.
    """
    spark = df.sparkSession
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *columns)


class _FileSystem:
    """Minimal listing/existence checks through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def list_dirs(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs stage batches and write table versions below it. On a local master
    with no setting, a private temporary folder is created and registered, so
    tests and notebooks work; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="reviewlake-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` inside the workspace."""
    return f"{workspace_root(spark)}/reviewlake/{job}-{uuid.uuid4().hex[:12]}"


@dataclass
class TableStore:
    """Versioned Parquet tables under ``root``.

    ``initial`` maps a table name to an existing Parquet path that serves as
    its version 0 until the store writes a version of its own; the initial
    data is read, never modified.
    """

    spark: SparkSession
    root: str
    initial: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=lambda: dict(TABLE_SCHEMAS))

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self._fs = _FileSystem(self.spark, self.root)
        self._written: set[str] = set()

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        out = []
        for d in self._fs.list_dirs(self._table_dir(name)):
            m = _VERSION_DIR.match(d)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        """Newest committed version number, or None if the store has written none."""
        for v in reversed(self._versions(name)):
            if self._fs.exists(f"{self.version_path(name, v)}/_SUCCESS"):
                return v
        return None

    def version_path(self, name: str, version: int) -> str:
        return f"{self._table_dir(name)}/v{version:08d}"

    def current_path(self, name: str) -> str:
        v = self.current_version(name)
        if v is not None:
            return self.version_path(name, v)
        if name in self.initial:
            return self.initial[name]
        raise KeyError(f"table {name!r} has no version in {self.root} and no initial data")

    def earlier_paths(self, name: str) -> list[str]:
        """Folders of the versions before the current one, for the caller to remove once nothing reads them."""
        current = self.current_version(name) or 0
        changes = [self._changes_dir(name, v) for v in [0, *self._versions(name)] if v < current]
        return [self.version_path(name, v) for v in self._versions(name) if v < current] + [p for p in changes if self._fs.exists(p)]

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None or name in self.initial

    def _changes_dir(self, name: str, version: int | None) -> str:
        return f"{self._table_dir(name)}/changes-{version or 0:08d}"

    def _changes(self, name: str) -> list[str]:
        """Folders of the rows merged into the current version, oldest first."""
        root = self._changes_dir(name, self.current_version(name))
        return [f"{root}/{d}" for d in sorted(self._fs.list_dirs(root)) if self._fs.exists(f"{root}/{d}/_SUCCESS")]

    def merge(self, source: DataFrame, name: str) -> None:
        """Upsert ``source``, one row per (market, id), by writing its rows only. All merges into a version have the same columns.

        Merging the same rows again changes nothing. :meth:`fold` rewrites the table once many merges slow its readers.
        """
        root = self._changes_dir(name, self.current_version(name))
        source.dropna(subset=KEY).write.parquet(f"{root}/{len(self._fs.list_dirs(root)):08d}")

    def fold(self, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write the merged rows into a new version, if there are any, and return the table."""
        return self.write(self.read(name), name, partition_by) if self._changes(name) else self.read(name)

    def read(self, name: str) -> DataFrame:
        """The current version of a table with all rows merged into it since."""
        from ..operators.merge import upsert

        table, changes = self._read_version(name), self._changes(name)
        if not changes:
            return table
        schema = read_parquet(self.spark, changes[0]).schema
        merged = [read_parquet(self.spark, path, schema).withColumn("__at", F.lit(i)) for i, path in enumerate(changes)]
        values = F.struct(*[c for c in schema.names if c not in KEY])
        rows = reduce(DataFrame.unionByName, merged).groupBy(*KEY).agg(F.max_by(values, "__at").alias("last"))
        return upsert(table, rows.select(*KEY, "last.*"), KEY, stage_source=False)

    def _read_version(self, name: str) -> DataFrame:
        """Current version of a table, scanned with its declared schema.

        A version written by an earlier session may hold more columns than declared, since a merge
        may have added some; those are typed by the files. Folders of a partitioned table name their
        values without a type, so declared columns always keep the declared one: market ``01`` is text.
        """
        v = self.current_version(name)
        path = self.current_path(name)
        schema = self.schemas.get(name)
        if v is not None and name not in self._written:
            declared = {f.name: f for f in schema or ()}
            found = read_parquet(self.spark, path).schema
            extra = [f for f in found if f.name not in declared]
            if set(declared) <= set(found.names):
                schema = T.StructType([*declared.values(), *extra])
            else:
                schema = T.StructType([declared.get(f.name, f) for f in found])
        df = read_parquet(self.spark, path, schema)
        return df.select(*schema.fieldNames()) if schema is not None else df

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the committed data.

        The new version is a new folder, so ``df`` may itself read the current
        version. Columns keep the order of ``df``; the table's schema is
        updated to the written one, so new columns (a new topic label) stick.
        """
        existing = self._versions(name)
        version = (existing[-1] + 1) if existing else 1
        path = self.version_path(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.schemas[name] = df.schema
        self._written.add(name)
        out = read_parquet(self.spark, path, df.schema)
        return out.select(*df.columns)


# Suffixes of a market's four table names in the per-country layout.
MARKET_TABLE_SUFFIXES = {
    "reviews": "reviews",
    "sentiment": "nlpapi_sentiment",
    "needs": "hf_needs",
    "complaints": "hf_complaints",
}


def scan_market_tables(spark: SparkSession, market, locate) -> dict[str, DataFrame]:
    """The four tables of one market in a per-country layout.

    ``locate(market, suffix)`` returns the Parquet path of the market's table
    with that suffix (``reviews``, ``nlpapi_sentiment``, ``hf_needs``,
    ``hf_complaints``); :meth:`reviewlake.markets.Market.table_name` gives the
    conventional table name to build it from. Tables in this layout carry no
    ``market`` column, so it is added from the market's label.
    """
    out = {}
    for name, suffix in MARKET_TABLE_SUFFIXES.items():
        schema = TABLE_SCHEMAS[name]
        fields = [f for f in schema.fields if f.name != "market"]
        df = read_parquet(spark, locate(market, suffix), T.StructType(fields))
        out[name] = df.withColumn("market", F.lit(market.country_merge)).select(*schema.fieldNames())
    return out
