"""Removing later copies of line runs that repeat across the corpus.

Every text is a sequence of line ids. Prefix doubling ranks all suffixes of these sequences by
their first 1, 2, 4, ... lines; a rank is the place of the first suffix that begins the same way,
so equal ranks are the intervals of suffixes with a common prefix. Suffixes alone in their
interval drop out, which leaves little after the first round. All of it is joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACES, staged

MIN_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, pos, line, id, n_words`` of every line with a word; ``pos`` counts only these."""
    each = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x, F.length(x)).alias("id"), F.size(F.array_remove(F.split(x, f"[{SPACES}]+"), "")).alias("n_words")),
    )
    return docs.where("text is not null").select("doc_id", F.posexplode(F.filter(each, lambda x: x["n_words"] > 0)).alias("pos", "l")).select("doc_id", "pos", "l.*")


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds the first place with the same ``keys`` as ``name``, and drops rows that are alone with theirs."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "pos")).alias(name), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return rows.join(first, keys)


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, line``: every line (numbered from 0) in a later copy of a repeated run.

    A run is any stretch of consecutive lines, blank ones aside, with ``min_words`` words or more.
    A copy is later if the same lines also start in a document with a smaller id or further up in
    the same one. ``docs`` holds ``doc_id, text``; null texts have no lines, and of rows that share
    an id, lines at the same place count as one.
    """
    lines = _lines(docs)
    rows = staged(_ranked(lines, ["id"], "r0").select("doc_id", "pos", "line", "n_words", "r0").dropDuplicates(["doc_id", "pos"]), "lines")
    places = rows.select("doc_id", "pos", "line")
    place = Window.partitionBy("doc_id").orderBy("pos")
    levels, k = [rows.select("doc_id", "pos", F.lit(0).alias("level"), F.col("r0").alias("rank"))], 0
    while 2 ** (k + 1) <= min_words:
        after = F.first("rank").over(place.rangeBetween(2**k, 2**k))
        pairs = levels[-1].withColumn("next", after).where("next is not null").withColumnRenamed("rank", "head")
        level = staged(_ranked(pairs, ["head", "next"], "rank").select("doc_id", "pos", F.lit(k + 1).alias("level"), "rank"), "lines")
        if level.isEmpty():
            break
        levels.append(level)
        k += 1
    ranks = levels[0]
    for level in levels[1:]:
        ranks = ranks.unionByName(level)

    # The shortest stretches of enough words that start and that end at each line. Together they
    # cover every longer run.
    rows = rows.withColumn("end", F.sum("n_words").over(place.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    rows = rows.withColumn("begin", F.col("end") - F.col("n_words"))
    ahead = Window.partitionBy("doc_id").orderBy("begin").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc_id").orderBy("end").rangeBetween(1 - min_words, 0)
    pos, count = F.col("pos"), F.count("*")
    from_here = F.struct(
        pos.alias("first"), F.max("pos").over(ahead).alias("last"), count.over(ahead).alias("n"),
        (F.max("end").over(ahead) - F.col("begin")).alias("words"),
    )
    to_here = F.struct(
        F.min("pos").over(behind).alias("first"), pos.alias("last"), count.over(behind).alias("n"),
        (F.col("end") - F.min("begin").over(behind)).alias("words"),
    )
    rows = rows.select("doc_id", from_here.alias("a"), to_here.alias("b"))
    rows = rows.select("doc_id", F.explode(F.array("a", "b")).alias("s")).select("doc_id", "s.*")
    whole = rows.where((F.col("words") >= min_words) & (F.col("last") - F.col("first") + 1 == F.col("n"))).distinct()
    whole = whole.withColumn("level", F.floor(F.log2("n") + 1e-9).cast("int"))
    # A stretch is named by the ranks of the two halves, overlapping or not, that cover it.
    tail = (F.col("last") + 1 - F.pow(F.lit(2), "level")).cast("int")
    heads = ranks.withColumnsRenamed({"pos": "first", "rank": "head"})
    tails = ranks.withColumnsRenamed({"pos": "tail", "rank": "rest"})
    named = whole.withColumn("tail", tail).join(heads, ["doc_id", "first", "level"]).join(tails, ["doc_id", "tail", "level"])
    named = named.withColumnRenamed("first", "pos").select("doc_id", "pos", "n", "head", "rest")
    later = _ranked(named, ["head", "rest", "n"], "origin").where(F.col("origin") != F.struct("doc_id", "pos"))
    gone = later.select("doc_id", F.explode(F.sequence(F.col("pos"), (F.col("pos") + F.col("n") - 1).cast("int"))).alias("pos")).distinct()
    return gone.join(places, ["doc_id", "pos"]).select("doc_id", "line")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every column of ``docs`` with the later copies of repeated line runs taken out of ``text``."""
    gone = repeated_line_runs(docs, min_words).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left")
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
