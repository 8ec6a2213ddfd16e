"""Mixing sources to target weights, in blocks of words.

The documents of a source, laid end to end, are cut into blocks of a fixed number of words. The
mix is a list of slots; each belongs to a source and to an output shard, and holds one block. A
pseudorandom permutation of the source's block numbers says which, so a source is used up
evenly: no block comes again before all others had their turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACES, staged

BLOCK_WORDS = 512
WEIGHTS = (3.0, 1.0, 2.0)
# Multipliers of the permutations: two primes, so that one of them shares no factor with any block count.
PRIMES = (179424673, 179424691)
RUN_ROWS = 100_000


def word_list(text: Column) -> Column:
    """Words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn. They divide ``share`` times
    all words by weight; none gets more than ``limit`` times its own words, and what that leaves
    over is divided among the rest in the same way.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source from here on
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(limit))
        .withColumn("level", F.col("cap") / F.col("weight"))
    )
    # At a common level x each source gets min(cap, x * weight). A source is full if the level
    # that fills it hands out no more than there is.
    up_to = everything.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.sum("source_size").over(everything) * F.lit(share)
    filled = F.sum("cap").over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    rows = rows.withColumn("wanted", wanted).withColumn("full", filled <= wanted)
    rest = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight") / open_weight)
    return rows.select("source", F.col("source_size").cast("long"), target.cast("double").alias("target"))


def _placed(sized: DataFrame) -> DataFrame:
    """Adds ``first``, the number of words before each document in its source.

    Rows are spread over runs by a hash of the id; sums run inside each run, then over the runs,
    so a source with most of the rows is no single task.
    """
    runs = max(1, -(-sized.count() // RUN_ROWS)) * 8
    rows = sized.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(runs)))
    totals = rows.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    before = F.sum("run_size").over(Window.partitionBy("source").orderBy("run")) - F.col("run_size")
    totals = totals.select(F.col("source").alias("s"), F.col("run").alias("r"), before.alias("run_first"))
    inside = Window.partitionBy("source", "run").orderBy("doc_id", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("first", F.sum("size").over(inside) - F.col("size"))
    return rows.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r"))).select(
        *sized.columns, (F.col("first") + F.col("run_first")).alias("first")
    )


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = 64, seed: int = 17) -> DataFrame:
    """The mix as slots: ``source, shard, epoch, block, n_words``.

    Every slot draws its shard at random, which gives each shard multinomial counts of slots per
    source, with the sources' totals held at their targets. An epoch runs through all blocks of a
    source once, in a permuted order; the last epoch stops where the target is reached, inside a
    block if need be.
    """
    size, want = F.col("source_size"), F.round("target").cast("long")
    sources = (
        targets.where(size > 0)
        .withColumn("n", F.ceil(size / block_words).cast("long"))
        .withColumn("short", F.col("n") * block_words - size)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor(want / size).cast("int"))))
        .withColumn("left", F.least(size, want - size * F.col("epoch")))
        .where("left > 0")
        .withColumn("step", F.when(F.col("n") % PRIMES[0] != 0, PRIMES[0]).otherwise(PRIMES[1]) % F.col("n"))
        # Where the last block, which may be short, comes in this epoch's order.
        .withColumn("last_at", F.pmod(F.xxhash64("source", "epoch", F.lit(seed)), F.col("n")))
    )
    turn = F.col("turn")
    used = F.least(F.col("n"), F.ceil((F.col("left") + F.col("short")) / block_words).cast("long"))
    spread = (
        sources.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((used - 1) / RUN_ROWS))))
        .repartition(F.col("source"), F.col("epoch"), F.col("part"))
        .withColumn("turn", F.explode(F.sequence(F.col("part") * RUN_ROWS, F.least((F.col("part") + 1) * RUN_ROWS, used) - 1)))
    )
    block = F.pmod((turn - F.col("last_at")) * F.col("step") + F.col("n") - 1, F.col("n"))
    before = turn * block_words - F.when(F.col("last_at") < turn, F.col("short")).otherwise(0)
    length = F.lit(block_words) - F.when(turn == F.col("last_at"), F.col("short")).otherwise(0)
    return spread.select(
        "source",
        F.pmod(F.xxhash64("source", "epoch", "turn", F.lit(seed)), F.lit(shards)).cast("int").alias("shard"),
        "epoch",
        block.alias("block"),
        F.least(length, F.col("left") - before).alias("n_words"),
    ).where("n_words > 0")


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, limit: float = 2.0,
    block_words: int = BLOCK_WORDS, shards: int = 64, seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents with their targets, and the pieces of them that the mix takes.

    ``docs`` holds ``doc_id, text, source``. The first table has one row per row of it: ``doc_id,
    key, size, source_size, target``; ``key`` tells apart texts that share an id. The second has a
    row for each stretch of a document in a slot: ``doc_id, key, source, shard, epoch, begin, n_words``,
    ``begin`` counted in words from 0. Null and blank texts have no words and give no pieces.
    """
    sized = staged(
        docs.select("doc_id", "source", F.size(word_list(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("key")), "mix"
    )
    targets = staged(source_targets(sized, weights, share, limit), "mix")
    plan = targets.withColumnRenamed("source", "s")
    known = sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).select("doc_id", "key", "source", "size", "source_size", "target")
    first, last = F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words)
    stretches = _placed(sized.where("size > 0")).withColumn("b", F.explode(F.sequence(first, last)))
    # Spark takes the slots for as small as the sources they are counted out from: never broadcast them.
    chosen = slots(targets, block_words, shards, seed).withColumnRenamed("source", "s").hint("merge")
    begin = F.greatest(F.col("first"), F.col("b") * block_words)
    end = F.least(F.col("first") + F.col("size"), F.col("b") * block_words + F.col("n_words"))
    pieces = (
        stretches.join(chosen, F.col("source").eqNullSafe(F.col("s")) & (F.col("b") == F.col("block")))
        .select("doc_id", "key", "source", "shard", "epoch", (begin - F.col("first")).alias("begin"), (end - begin).alias("n_words"))
        .where("n_words > 0")
    )
    return known, pieces


def taken_words(known: DataFrame, pieces: DataFrame) -> DataFrame:
    """The first table of ``mix`` with ``taken``, the words that the mix takes of each row.

    Rows alike in id, text and source divide what is taken of them all evenly.
    """
    alike = ["doc_id", "key", "source"]
    taken = pieces.groupBy(*[F.col(c).alias(f"p_{c}") for c in alike]).agg(F.sum("n_words").alias("all_taken"))
    same = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in alike]
    rows = known.groupBy(*known.columns).agg(F.count("*").alias("copies")).join(taken, same, "left")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.select(*known.columns, F.expr("coalesce((all_taken + copy - 1) div copies, 0)").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: every column of ``docs``, one row for each epoch that takes words of it.

    A document taken whole keeps its text; of one taken in part, the taken words remain, in order,
    with single spaces between them. Rows alike in id and text count as one document.
    """
    _, pieces = mix(docs, **options)
    taken = pieces.groupBy("doc_id", "key", "epoch").agg(
        F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(F.struct("begin", "n_words"))).alias("_pieces")
    )
    # Rows alike in id and text have the same pieces several times over: keep one text for them.
    left = docs.withColumn("_key", F.xxhash64("text")).withColumnRenamed("doc_id", "_doc").dropDuplicates(["_doc", "_key"])
    joined = left.join(taken, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("key")))
    words = word_list(F.col("text"))
    part = F.array_join(F.flatten(F.transform("_pieces", lambda p: F.slice(words, (p["begin"] + 1).cast("int"), p["n_words"].cast("int")))), " ")
    text = F.when(F.col("_taken") >= F.size(words), F.col("text")).otherwise(part)
    return joined.select(*[text.alias(c) if c == "text" else F.col("_doc").alias(c) if c == "doc_id" else F.col(c) for c in docs.columns])
