"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF shingles.

Each text is reduced to 64 samples of its five-word shingles, drawn so that two texts draw the
same sample with the probability of their weighted Jaccard similarity. Sixteen bands of four
samples name candidates. In every band the texts of a bucket are first compared with its first and
last member, which joins most of what belongs together. For texts whose buckets still hold several
classes, an exact join on their rarest shingles finds every link that is left. A link counts once the exact weighted similarity
of the two texts reaches the threshold. Connected links form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged, with_ids
from .shingles import chunks, mixed, powers, shingles, words

BANDS, ROWS = 16, 4
SLOTS = 1 << 16
COUNTERS, PARTS = 1 << 18, 16
# A shingle found once weighs 1; one found in every document weighs less by this share. It stays
# small so that texts with thousands of near copies, whose shingles are common, remain similar.
COMMON_DISCOUNT = 0.2


class Sampler:
    """Random numbers of the sampling, by shingle slot, and the samples of texts."""

    def __init__(self, discount: np.ndarray, seed: int = 64):
        random = np.random.default_rng(seed)
        shape = (BANDS * ROWS, SLOTS)
        self.discount = discount
        self.r = random.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self.beta = random.random(shape).astype(np.float32)
        self.usual = np.stack([self._order(k, np.arange(SLOTS), np.float32(0)) for k in range(BANDS * ROWS)])

    def _order(self, k: int, slot: np.ndarray, log_weight: np.ndarray | np.float32) -> np.ndarray:
        """The sampling value of shingles by their weight, as integers in the same order."""
        r, beta = self.r[k, slot], self.beta[k, slot]
        value = self.log_c[k, slot] - r * (np.floor(log_weight / r + beta) - beta + 1)
        return np.clip((value + 2000) * 1e6, 0, 4.2e9).astype(np.uint64) << np.uint64(32)

    def samples(self, found: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Samples of every text that has shingles, one row each, and those texts."""
        shingle, text, weight = weighted(found, owner, self.discount)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        slot = (shingle >> np.uint64(48)).astype(np.int64)
        low = shingle & np.uint64(0xFFFFFFFF)
        special = np.flatnonzero(weight != 1)
        log_weight = np.log(weight[special]).astype(np.float32)
        out = np.empty((len(starts), BANDS * ROWS), np.uint64)
        for k in range(BANDS * ROWS):
            value = self.usual[k][slot]
            value[special] = self._order(k, slot[special], log_weight)
            out[:, k] = np.minimum.reduceat(value | low, starts)
        return out & np.uint64(0xFFFFFFFF), text[starts]


def weighted(found: np.ndarray, owner: np.ndarray, discount: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their weights: count in the text times rarity."""
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])]))
    count = np.diff(np.append(first, len(found)))
    return found[first], owner[first], count * discount[_counter(found[first])]


def _counter(shingle: np.ndarray) -> np.ndarray:
    return (shingle & np.uint64(COUNTERS - 1)).astype(np.int64)


def holders(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and how many hold each shingle, in a fixed number of hashed counters."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, n = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            texts = list(batch["text"])
            n += len(texts)
            for part in chunks(texts):
                found, owner = shingles(*words(texts[part]), short=True)
                if len(found):
                    pair = np.unique(owner.astype(np.uint64) * np.uint64(COUNTERS) + (found & np.uint64(COUNTERS - 1)))
                    totals += np.bincount((pair % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        pieces = [p.tobytes() for p in np.split(totals, PARTS)]
        yield pd.DataFrame({"part": range(PARTS), "task": TaskContext.get().partitionId(), "n": n, "totals": pieces})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(t, np.int64) for t in rows["totals"])
        return pd.DataFrame({"part": [rows["part"][0]], "task": [rows["task"][0] // 512], "n": [rows["n"].sum()], "totals": [total.tobytes()]})

    schema = "part int, task int, n long, totals binary"
    sums = docs.select("text").mapInPandas(tally, schema)
    sums = sums.groupBy("part", F.floor(F.col("task") / 512)).applyInPandas(add, schema)
    rows = sums.groupBy("part").applyInPandas(add, schema).orderBy("part").collect()
    if not rows:
        return 0, np.zeros(COUNTERS, np.int64)
    return rows[0].n, np.concatenate([np.frombuffer(r.totals, np.int64) for r in rows])


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight factor of shingles by the share of all documents that hold them.

    What a counter holds on average comes from rare shingles and is taken off, so only truly common
    ones are discounted.
    """
    n, totals = holders(docs)
    usual = np.median(totals)
    above = totals - usual
    common = above > 6 * np.sqrt(usual + 1) + 1
    return np.where(common, 1 - COMMON_DISCOUNT * np.log1p(np.maximum(above, 0)) / np.log1p(max(1, n)), 1.0)


def similarity(a: str, b: str, discount: np.ndarray) -> float:
    """Exact weighted Jaccard similarity of two texts' shingles."""
    found, owner = shingles(*words([a, b]), short=True)
    shingle, text, weight = weighted(found, owner, discount)
    left, right = text == 0, text == 1
    _, i, j = np.intersect1d(shingle[left], shingle[right], assume_unique=True, return_indices=True)
    shared = np.minimum(weight[left][i], weight[right][j]).sum()
    total = weight.sum() - shared
    return float(shared / total) if total else 0.0


def connected(links: DataFrame) -> DataFrame:
    """``id, class_id`` of every linked id: the smallest id it is connected to.

    Alternates between pointing each id's larger neighbours at its smallest one, and its smaller
    neighbours likewise, until nothing changes. Everything stays in tables.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    edges, state = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.join(smallest(large), "u")
        small = low.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(low.select("u", F.col("m").alias("v")))
        edges = staged(small.where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id"))
        state = now


def end_pairs(texts: DataFrame) -> DataFrame:
    """Every text with the first and the last text of each of its buckets, as ``a > b``."""
    banded = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    ends = banded.groupBy("band", "key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    near = banded.join(ends, ["band", "key"]).select("doc_id", F.explode(F.array("lo", "hi")).alias("other")).where("doc_id != other")
    return near.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b"))


def classed(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``texts`` with the class each belongs to so far."""
    named = texts.join(classes, texts.doc_id == classes.id, "left")
    return staged(named.select(*texts.columns, F.coalesce("class_id", "doc_id").alias("class_id")), "near")


def open_texts(texts: DataFrame) -> DataFrame:
    """``doc_id`` of the texts that share a bucket with a text of another class."""
    banded = texts.select("doc_id", "class_id", F.posexplode("bands").alias("band", "key"))
    several = banded.groupBy("band", "key").agg(F.min("class_id").alias("lo"), F.max("class_id").alias("hi")).where("lo < hi")
    return banded.join(several.select("band", "key"), ["band", "key"], "left_semi").select("doc_id").distinct()


def rarest(found: np.ndarray, owner: np.ndarray, discount: np.ndarray, held: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each text, of which similar texts share one.

    Returns ``shingle, text, weight, tail, size``: ``size`` is the weight of the whole text and
    ``tail`` that of the shingle and all more common ones. Texts of similarity ``least`` share at
    least that part of either's weight, so their first common shingle has such a tail in both.
    """
    shingle, text, weight = weighted(found, owner, discount)
    order = np.lexsort((shingle, held[_counter(shingle)], text))
    shingle, text, weight = shingle[order], text[order], weight[order]
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    n = np.diff(np.append(starts, len(text)))
    before = np.cumsum(weight) - weight
    size = np.repeat(np.add.reduceat(weight, starts), n)
    tail = size - before + np.repeat(before[starts], n)
    keep = tail >= least * size - 1e-6
    return shingle[keep], text[keep], weight[keep], tail[keep], size[keep]


def rarest_pairs(texts: DataFrame, discount: np.ndarray, least: float) -> DataFrame:
    """All pairs ``a > b`` of different classes that can reach the similarity ``least``.

    ``texts`` holds ``doc_id, class_id, text``. Texts of one class are never paired, and a pair drops
    out if its shared rare shingles and all that follows them can't make up the weight it needs.
    """
    shared = texts.sparkSession.sparkContext.broadcast((discount, holders(texts)[1]))

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = list(batch["text"])
            for part in chunks(bodies):
                found, owner = shingles(*words(bodies[part]), short=True)
                if len(found):
                    shingle, text, weight, tail, size = rarest(found, owner, *shared.value, least)
                    ids, classes = (batch[c].to_numpy()[part][text] for c in ("doc_id", "class_id"))
                    yield pd.DataFrame({"shingle": shingle.view(np.int64), "doc_id": ids, "class_id": classes, "weight": weight, "tail": tail, "size": size})

    rows = staged(texts.mapInPandas(begin, "shingle long, doc_id long, class_id long, weight double, tail double, size double"), "near")
    several = rows.groupBy("shingle").agg(F.min("class_id").alias("lowest"), F.max("class_id").alias("hi")).where("lowest < hi").drop("hi")
    rows = staged(rows.join(several, "shingle"), "near")
    # The lowest class of a shingle, often a large one, stands on one side only.
    x, y = rows.where("class_id > lowest").alias("x"), rows.alias("y")
    needed = (F.col("x.size") + F.col("y.size")) * (least / (1 + least)) - 1e-6
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class_id") > F.col("y.class_id")) & (F.least("x.tail", "y.tail") >= needed))
    met = met.select(
        F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"), needed.alias("needed"),
        F.least("x.weight", "y.weight").alias("weight"), F.least(F.expr("x.tail - x.weight"), F.expr("y.tail - y.weight")).alias("rest"),
    )
    most = met.groupBy("a", "b").agg((F.sum("weight") + F.min("rest")).alias("most"), F.min("needed").alias("needed"))
    return most.where("most >= needed").select("a", "b")


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    Texts with the same words, and texts linked by a similarity of ``least`` or more, share a
    class, named by its smallest id. Null texts and texts without a word are classes of their own.
    Ids are integers; rows that repeat an id share its class.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    discount = rarity(docs)
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(discount)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler(shared.value)
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), list(batch["text"])
            for part in chunks(texts):
                hashes, text = words(texts[part])
                if not len(hashes):
                    continue
                samples, owner = sampler.samples(*shingles(hashes, text, short=True))
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
                keys = [mixed(np.add.reduceat(hashes * powers(np.uint64(p), int(place.max()) + 1)[place], starts)).view(np.int64) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
                bands = np.zeros((len(owner), BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + samples[:, r::ROWS])
                yield pd.DataFrame({"doc_id": ids[part][owner], "k1": keys[0], "k2": keys[1], "bands": list(bands.view(np.int64))})

    rows = staged(docs.where("text is not null and doc_id is not null").mapInPandas(sample, "doc_id long, k1 long, k2 long, bands array<long>"), "near")
    # Texts with the same words are one text from here on, named by its first document.
    texts = staged(rows.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "bands")).alias("f")).select("k1", "k2", "f.*"), "near")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose texts are similar enough."""
        pairs = staged(pairs.distinct(), "near")
        involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        bodies = staged(with_ids(docs, involved).dropDuplicates(["doc_id"]), "near")
        both = pairs.join(bodies.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            bodies.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return both.mapInPandas(verify, "a long, b long")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [similarity(x, y, shared.value) >= least for x, y in zip(batch["text_a"], batch["text_b"], strict=True)]
            yield batch.loc[alike, ["a", "b"]]

    def merged(texts: DataFrame, pairs: DataFrame) -> DataFrame:
        """``texts`` with the classes joined that the similar ones of the pairs link."""
        names = texts.select("doc_id", "class_id")
        both = linked(pairs).join(names.toDF("a", "class_a"), "a").join(names.toDF("b", "class_b"), "b")
        joint = connected(both.select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))).toDF("class_id", "joint")
        return staged(texts.join(joint, "class_id", "left").withColumn("class_id", F.coalesce("joint", "class_id")).drop("joint"), "near")

    joined = classed(texts, connected(linked(end_pairs(texts))))
    left = joined.join(open_texts(joined), "doc_id", "left_semi").select("doc_id", "class_id").dropDuplicates(["doc_id"])
    left = staged(left, "near")
    left = staged(left.join(with_ids(docs.where("text is not null"), left).dropDuplicates(["doc_id"]), "doc_id"), "near")
    joined = merged(joined, rarest_pairs(left, discount, least))
    named = joined.select("k1", "k2", "class_id")
    found = rows.select("doc_id", "k1", "k2").join(named, ["k1", "k2"]).groupBy(F.col("doc_id").alias("d")).agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("d"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
