"""Ranked search for the documents that best match each query, over an inverted index.

The index is a table of segments. A segment lists, for some thousand documents, every term with the
documents that hold it and how often. Each segment answers all queries in two steps. Terms that few of
its documents hold are added up first, term at a time. Their sums then act as one more list with a
known greatest value, and all lists are read document at a time, in stretches of documents: where some
lists together cannot reach the worst result kept so far, they are only looked up for the documents
that other lists bring.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
lower-cased. A term's weight in a document grows with its rarity and its count there, and falls with
the document's length.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

SEGMENT_TERMS = 1 << 21  # a segment ends with the document that passes this many terms
QUERIES_AT_ONCE = 5000  # more queries are answered in several passes over the index
STRETCH = 1 << 11  # documents read between two looks at the worst result kept
RARE = 16  # a term is added up first if at most one in so many documents holds it
# Segments are rows of many megabytes. Parquet usually looks at the size of what it holds after 100 rows,
# and readers take up to 4096 rows of a row group at a time; so a group ends with the row that fills it.
ROW_GROUPS = {"parquet.block.size": 1 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
NO_ID = -(1 << 63)  # stands for a null document id, which sorts first

INDEX_SCHEMA = "n_docs long, n_terms long, doc_ids array<long>, lengths array<int>, terms array<binary>, held_by array<int>, docs array<int>, counts array<int>"
_COLUMNS = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
# Every byte that belongs to no term becomes a space, A to Z become a to z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _segment(doc_ids: list[int], lengths: list[int], numbers: array, terms: list[bytes]) -> pa.RecordBatch:
    """One row of the index from the documents' ids and lengths and the numbers of all their terms in turn."""
    docs = np.repeat(np.arange(len(doc_ids), dtype=np.int64), lengths)
    pairs, counts = np.unique(np.frombuffer(numbers, np.int32) * np.int64(len(doc_ids)) + docs, return_counts=True)
    held_by = np.bincount(pairs // len(doc_ids), minlength=len(terms))
    row = [int(np.count_nonzero(lengths)), len(docs), np.array(doc_ids, np.int64), np.array(lengths, np.int32), terms]
    row += [held_by.astype(np.int32), (pairs % len(doc_ids)).astype(np.int32), counts.astype(np.int32)]
    types = [pa.int64(), pa.int64(), *map(pa.list_, [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int32()])]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types, strict=True)], _COLUMNS)


def _segments(batches: Iterator[pa.RecordBatch], segment_terms: int) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, numbers = [], [], array("i")
    known = defaultdict()
    known.default_factory = known.__len__
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            terms = terms_of(text.as_py())
            doc_ids.append(doc_id.as_py())
            lengths.append(len(terms))
            numbers.extend(map(known.__getitem__, terms))
            if len(numbers) >= segment_terms:
                yield _segment(doc_ids, lengths, numbers, list(known))
                doc_ids, lengths, numbers = [], [], array("i")
                known.clear()
    if doc_ids:
        yield _segment(doc_ids, lengths, numbers, list(known))


def index_documents(docs: DataFrame, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """The index of the whole texts of ``docs`` (``doc_id, text``), written to the shared work folder.

    Every row is a document of its own, also if its id is null or comes again. A null text has no terms.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text")
    return staged(rows.mapInArrow(lambda batches: _segments(batches, segment_terms), INDEX_SCHEMA), "search", **ROW_GROUPS)


class _Best:
    """The best documents so far: highest scores first, then smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def worst(self) -> int:
        """The least score that can still get in; equal scores may, by their id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _read(lists: list[tuple[int, np.ndarray, np.ndarray]], doc_ids: np.ndarray, best: _Best, stretch: int) -> None:
    """Add the best documents of a segment. A list is its greatest value, its documents in order and their values."""
    rare = [x for x in lists if len(x[1]) * RARE <= len(doc_ids)]
    lists = [x for x in lists if len(x[1]) * RARE > len(doc_ids)]
    if rare:
        sums = np.zeros(len(doc_ids), np.int64)
        for _, docs, values in rare:
            sums[docs] += values
        docs = np.flatnonzero(sums)
        lists.append((int(sums.max()), docs, sums[docs]))
    lists.sort(key=lambda x: x[0])
    reach = np.cumsum([0] + [x[0] for x in lists])  # what the lists up to each one can give at most
    for begin in range(0, len(doc_ids), stretch):
        leading = int(np.searchsorted(reach[1:], best.worst))
        if leading == len(lists):
            return
        scores = np.zeros(min(stretch, len(doc_ids) - begin), np.int64)
        for _, docs, values in lists[leading:]:
            i, j = np.searchsorted(docs, (begin, begin + len(scores)))
            scores[docs[i:j] - begin] += values[i:j]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for n in range(leading, 0, -1):
            able = scores + reach[n] >= best.worst
            found, scores = found[able], scores[able]
            _, docs, values = lists[n - 1]
            at = np.minimum(np.searchsorted(docs, found + begin), len(docs) - 1)
            scores += np.where(docs[at] == found + begin, values[at], 0)
        able = scores >= best.worst
        best.add(scores[able], doc_ids[found[able] + begin])


def _answer(index: DataFrame, queries: list[Counter], totals: tuple[int, int], weights: dict[bytes, int], k: int, stretch: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of every task for each query."""
    n_docs, n_terms = totals

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        wanted = pa.array(list(weights), pa.binary())
        for batch in batches:
            for doc_ids, lengths, terms, held_by, docs, counts in zip(*batch.columns, strict=True):
                doc_ids, lengths, held_by, docs, counts = (x.values.to_numpy() for x in (doc_ids, lengths, held_by, docs, counts))
                slowed = 8 * (25 + 75 * lengths.astype(np.int64) * n_docs // n_terms)
                ends = np.cumsum(held_by, dtype=np.int64)
                lists = {}
                for term, at in zip(weights, pc.index_in(wanted, terms.values).to_pylist(), strict=True):
                    if at is not None:
                        held = slice(ends[at] - held_by[at], ends[at])
                        often = counts[held].astype(np.int64)
                        lists[term] = docs[held], weights[term] * (1_000_000_000 * often // (1000 * often + slowed[docs[held]]))
                tops = {term: int(values.max()) for term, (_, values) in lists.items()}
                for query, kept in zip(queries, best, strict=True):
                    _read([(tops[t] * n, lists[t][0], lists[t][1] * n) for t, n in query.items() if tops.get(t)], doc_ids, kept, stretch)
        numbers = np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])
        columns = [numbers, *(np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return index.select("doc_ids", "lengths", "terms", "held_by", "docs", "counts").mapInArrow(search, "query int, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 10, at_once: int = QUERIES_AT_ONCE, stretch: int = STRETCH) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id, text``. A term that a query repeats counts as often. Equal scores rank by
    ascending ``doc_id``, a null one first. A query without a term that some document holds has no
    results; one that comes twice is answered twice. Queries reach the tasks in groups of
    ``at_once``, each with one pass over the index, so their number is not limited.
    """
    spark = index.sparkSession
    totals = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    results, group = [], []

    def answer() -> None:
        items = [Counter(terms_of(text)) for _, text in group]
        wanted = spark.createDataFrame([(t,) for t in sorted(set().union(*items))], "term binary")
        held = index.select(F.explode(F.arrays_zip("terms", "held_by")).alias("t")).select(F.col("t.terms").alias("term"), "t.held_by")
        counts = held.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("held_by")).collect()
        weights = {bytes(t): math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for t, n in counts}
        found = _answer(index, items, tuple(totals), weights, k, stretch)
        place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(group)], f"query int, item_id {item_type}")
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))

    item_type = queries.schema["item_id"].dataType.simpleString()
    for row in queries.select("item_id", "text").toLocalIterator():
        group.append(tuple(row))
        if len(group) == at_once:
            answer()
            group = []
    if group or not results:
        answer()
    return reduce(DataFrame.unionByName, results)
