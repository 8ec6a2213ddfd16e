"""Keyed upsert (MERGE) of a source batch into a target table, as DataFrame algebra.

Semantics, shared by the reviews, sentiment and topic merges:

* every target row whose key matches a source key takes the source's values
  for all merged columns, nulls included: the source always wins;
* source keys absent from the target are inserted once;
* all other target rows stay as they are, repeated rows and null keys included;
* source columns the target lacks become new columns, null for unmatched rows.

The source must hold at most one row per key (callers deduplicate first);
``check_unique=True`` verifies it with one extra aggregation. Null-key source
rows are never merged.

Plan shape: the source is first written to the run's work folder, so it is
computed a single time although several branches read it, and Spark knows its
size. A small batch is therefore broadcast to the target, which is scanned but
never shuffled. Inserts are the source keys without a match, found against
only those target keys that the source names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.staging import stage
from ..sources.tables import new_run_dir


class DuplicateSourceKeyError(ValueError):
    """Raised when a merge source holds a key more than once."""


def _not_null(key: Sequence[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def assert_unique_keys(source: DataFrame, key: Sequence[str]) -> None:
    dup = source.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeyError(f"merge source repeats key {dup[0].asDict()}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] = ("market", "id"),
    *,
    check_unique: bool = False,
    stage_source: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``; see the module docstring."""
    key = list(key)
    missing = [k for k in key if k not in target.columns or k not in source.columns]
    if missing:
        raise ValueError(f"key columns {missing} must exist in both target and source")
    source = source.where(_not_null(key))
    if stage_source:
        source = stage(source, f"{new_run_dir(source.sparkSession, 'merge')}/source")
    if check_unique:
        assert_unique_keys(source, key)

    src_values = [c for c in source.columns if c not in key]
    tgt_values = [c for c in target.columns if c not in key]
    new_cols = [c for c in src_values if c not in tgt_values]
    src_types = {f.name: f.dataType for f in source.schema.fields}
    tgt_types = {f.name: f.dataType for f in target.schema.fields}

    marked = source.select(
        *key,
        *[F.col(c).alias(f"__src_{c}") for c in src_values],
        F.lit(True).alias("__matched"),
    )
    matched = F.col("__matched").isNotNull()
    updated = target.join(marked, key, "left").select(
        *[
            F.col(c)
            if c in key
            else (
                F.when(matched, F.col(f"__src_{c}")).otherwise(F.col(c)).cast(tgt_types[c]).alias(c)
                if c in src_values
                else F.col(c)
            )
            for c in target.columns
        ],
        *[F.col(f"__src_{c}").alias(c) for c in new_cols],
    )

    matched_keys = target.select(*key).join(source.select(*key), key, "left_semi").distinct()
    inserts = source.join(matched_keys, key, "left_anti").select(
        *[
            F.col(c)
            if c in key or c in src_values
            else F.lit(None).cast(tgt_types[c]).alias(c)
            for c in target.columns
        ],
        *[F.col(c).cast(src_types[c]) for c in new_cols],
    )
    return updated.unionByName(inserts)
