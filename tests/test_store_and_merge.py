"""The versioned table store and the upsert, against a reference merge."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.operators.merge import upsert
from reviewlake.sources.tables import TableStore

SCHEMA = "market string, id string, v int"


def test_versions_and_failed_write(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    first = store.write(spark.createDataFrame([("m", "a", 1)], SCHEMA), "t")
    assert store.current_version("t") == 1 and first.count() == 1
    # A write whose job fails leaves the committed version readable.
    bad = spark.createDataFrame([("m", "b", 0)], SCHEMA).select(
        "market", "id", (F.lit(1) / F.col("v")).cast("int").alias("v")
    )
    with pytest.raises(Exception):
        store.write(bad, "t")
    assert store.current_version("t") == 1
    assert [tuple(r) for r in store.read("t").collect()] == [("m", "a", 1)]
    # The next write may read the current version and still commits a new one.
    cur = store.read("t")
    store.write(cur.unionByName(spark.createDataFrame([("m", "c", 3)], SCHEMA)), "t")
    assert store.current_version("t") == 3
    assert sorted(r.id for r in store.read("t").collect()) == ["a", "c"]


def test_initial_data_is_version_zero(spark, scratch):
    src = f"{scratch}/initial"
    spark.createDataFrame([("m", "a", 1)], SCHEMA).write.parquet(src)
    store = TableStore(spark, f"{scratch}/tables", initial={"t": src}, schemas={})
    assert store.current_version("t") is None and store.read("t").count() == 1
    store.write(store.read("t").withColumn("v", F.col("v") + 1), "t")
    assert store.read("t").first().v == 2
    assert spark.read.parquet(src).first().v == 1


def reference_merge(target, source):
    src = {}
    for m, i, v in source:
        if m is not None and i is not None:
            src[(m, i)] = v
    out = [(m, i, src[(m, i)]) if (m, i) in src else (m, i, v) for m, i, v in target]
    keys = {(m, i) for m, i, _ in target}
    out += [(m, i, v) for (m, i), v in src.items() if (m, i) not in keys]
    return sorted(out, key=repr)


keys = st.tuples(st.sampled_from(["m", "n"]), st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])))
rows = st.lists(st.builds(lambda k, v: (k[0], k[1], v), keys, st.one_of(st.none(), st.integers(0, 9))), max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_upsert_matches_reference_merge(spark, target, source):
    seen, uniq = set(), []
    for r in source:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            uniq.append(r)
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(uniq, SCHEMA)
    got = sorted((tuple(r) for r in upsert(t, s, stage_source=False).collect()), key=repr)
    assert got == reference_merge(target, uniq)
