"""Run-scoped staging: materialise a batch once so nothing upstream is recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage(df: DataFrame, path: str, **options: int) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and return the data read back.

    Used after fetches and scorers: later filters and merges read the staged
    files, so a remote call or a model runs exactly once per row, and the
    lineage is cut at a point that survives lost executors. ``options`` go to the Parquet writer.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
