"""Removing every byte string of 100 bytes that occurred earlier in the corpus.

Exact substring de-duplication sorts the suffixes of all texts and compares neighbours. Two steps
keep that affordable. First, each text is cut into segments at places that its content alone
chooses, so that equal strings are cut alike; sorting the segments' fingerprints shows those that
repeat whole and those that could share a string with another. Then only the latter's suffixes are
sorted: sampled splitters deal them out by their leading bytes, each bucket is sorted by multikey
quicksort, and equal neighbours are repeats, also where two buckets meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged
from .shingles import mixed, powers

LENGTH = 100
GRAM = 40  # a segment is chosen by the least hash among the 40-byte strings inside a 100-byte one
PIECE = 1 << 21
SPANS = 1 << 13
_CODE = np.random.default_rng(100).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = powers(np.uint64(_BASE), 1), powers(np.uint64(1), 1)


class _Hashes:
    """Hash of any stretch of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        global _UP, _DOWN
        if len(_UP) <= len(data):
            size = max(len(data) + 1, PIECE * 2)
            _UP, _DOWN = powers(np.uint64(_BASE), size), powers(np.uint64(pow(_BASE, -1, 1 << 64)), size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[data] * _UP[: len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * _DOWN[start]


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into arrays of bounded size: the bytes, and each part's text, offset in it and place.

    A text longer than an array continues in the next one, overlapping by one byte less than a string.
    """
    parts, size = [], 0
    for i, t in enumerate(texts):
        for at in range(0, max(1, len(t) - LENGTH + 1), PIECE):
            part = t[at : at + PIECE + LENGTH - 1]
            parts.append((i, at, part))
            size += len(part)
            if size >= PIECE:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    index, offset, data = zip(*parts, strict=True)
    place = np.cumsum([0, *map(len, data)])
    return np.frombuffer(b"".join(data), np.uint8), np.array(index), np.array(offset), place


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All segments: text, first string's offset, number of strings, choice fingerprint, content fingerprint."""
    out = []
    for data, index, offset, place in pieces(texts):
        n = len(data) - LENGTH + 1
        if n <= 0:
            continue
        hashes, at = _Hashes(data), np.arange(len(data) - GRAM + 1)
        gram = mixed(hashes.of(at, at + GRAM))
        low = np.uint64((1 << 28) - 1)
        # The place in the low bits makes the last of equal hashes the least.
        least = (gram & ~low) | (low - at.astype(np.uint64))
        width, wanted = 1, LENGTH - GRAM + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[wanted - width : wanted - width + n])
        chosen = (low - (least & low)).astype(np.int64)
        part = np.searchsorted(place, np.arange(n), side="right") - 1
        valid = np.arange(n) + LENGTH <= place[part + 1]
        first = np.flatnonzero(valid & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (part[1:] != part[:-1]) | ~valid[:-1]]))
        stops = np.append(np.flatnonzero(~valid), n)
        last = np.minimum(np.append(first[1:], n), stops[np.searchsorted(stops, first)])
        content = mixed(hashes.of(first, last + LENGTH - 1) + (last - first).astype(np.uint64))
        out.append((index[part[first]], first - place[part[first]] + offset[part[first]], last - first, gram[chosen[first]], content))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True)) if out else tuple(np.zeros(0, np.int64) for _ in range(5))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys: quicksort by the first, then each run of equals by the next."""
    order = np.argsort(keys[0], kind="quicksort")
    run = np.zeros(len(order), np.int64)
    for depth, key in enumerate(keys[1:]):
        before = keys[depth][order]
        run = np.cumsum(np.concatenate([[0], (before[1:] != before[:-1]) | (run[1:] != run[:-1])]))
        tied = np.flatnonzero(np.bincount(run)[run] > 1) if len(run) else run
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((key[order[tied]], run[tied]))]
    return order


def splitters(sample: DataFrame, keys: list[str], buckets: int) -> np.ndarray:
    """Sorted key tuples that divide the sample evenly; they decide how full buckets are, not what is found."""
    rows = sample.select(*keys).toPandas()
    rows = rows.iloc[multikey_order([rows[c].to_numpy() for c in keys])].to_numpy(np.int64)
    return rows[np.unique(len(rows) * np.arange(1, buckets) // buckets)] if len(rows) else rows


def bucket_of(keys: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """The bucket of each row: how many splitters come before it or equal it, in the order of all keys."""
    bucket = np.searchsorted(bounds[:, 0], keys[0])
    tied = np.flatnonzero(bucket < np.searchsorted(bounds[:, 0], keys[0], side="right"))
    if len(tied):
        # The first key decides for all but the rows that share it with a splitter.
        kind = [(str(i), np.int64) for i in range(len(keys))]
        rows = np.rec.fromarrays([k[tied] for k in keys], dtype=kind)
        bucket[tied] = np.searchsorted(np.rec.fromarrays(list(bounds.T), dtype=kind), rows, side="right")
    return bucket


def _dealt(docs: DataFrame, cut, keys: list[str], schema: str, compare, result: str) -> DataFrame:
    """Rows that ``cut`` makes of the documents, dealt to buckets by ``keys`` and compared inside each.

    The splitters come from a sample of about two documents for each bucket, 2000 at least, so the
    documents are cut once only.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, docs.count() // max(2000, 2 * buckets))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("splitters")), F.lit(share)) == 0)
    bounds = splitters(sample.mapInPandas(cut, schema), keys, buckets)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in cut(batches):
            yield rows.assign(bucket=bucket_of([rows[c].to_numpy() for c in keys], bounds) if len(bounds) else 0)

    rows = docs.mapInPandas(numbered, f"{schema}, bucket int")
    return rows.repartitionById(buckets, "bucket").drop("bucket").mapInPandas(compare, result)


def _sorted_bucket(batches: Iterator[pd.DataFrame], keys: list[str]) -> pd.DataFrame | None:
    """One range-partitioned bucket, sorted, with ``first``: where its row's run of equal strings begins."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    rows = pd.concat(frames, ignore_index=True)
    return rows.iloc[multikey_order([rows[c].to_numpy() for c in (*keys, "doc_id", "at")])].reset_index(drop=True)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row differs from the one before, and the first row of its run."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _elsewhere(rows: pd.DataFrame, first: np.ndarray) -> np.ndarray:
    """Rows that aren't the same place as the first of their run (a document may be stored twice)."""
    doc, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
    return (doc != doc[first]) | (at != at[first])


def _compare_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments whose whole content occurred earlier, and those that may share a string with another."""
    rows = _sorted_bucket(batches, ["choice", "content"])
    if rows is None:
        return
    choice = rows["choice"].to_numpy()
    new, first = _runs(choice, rows["content"].to_numpy())
    heads = np.flatnonzero(new)
    same = choice[heads[1:]] == choice[heads[:-1]]
    # A run at either end may go on in the next bucket, so its strings are compared too.
    shared = np.concatenate([[True], same]) | np.concatenate([same, [True]])
    whole = _elsewhere(rows, first)
    compare = np.zeros(len(rows), bool)
    compare[heads[shared]] = True
    out = rows.loc[whole | compare, ["doc_id", "at", "n"]]
    yield out.assign(whole=whole[whole | compare])


def _compare_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings of a bucket; its first and last string too, to compare with the neighbours."""
    rows = _sorted_bucket(batches, ["lead", "rest"])
    if rows is None:
        return
    _, first = _runs(rows["lead"].to_numpy(), rows["rest"].to_numpy())
    bucket = TaskContext.get().partitionId()
    repeated = rows.loc[_elsewhere(rows, first)].assign(bucket=bucket, role=0)
    yield pd.concat([repeated, rows.iloc[[0]].assign(bucket=bucket, role=1), rows.iloc[[-1]].assign(bucket=bucket, role=2)])


def _utf8(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text, at, n, choice, content = segments(_utf8(batch["text"]))
        ids = batch["doc_id"].to_numpy()
        yield pd.DataFrame({"choice": choice.view(np.int64), "content": content.view(np.int64), "doc_id": ids[text], "at": at, "n": n})


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first eight bytes and a fingerprint of all 100 for every string of the segments to compare."""
    for batch in batches:
        spans = [
            (doc_id, m["at"], m["n"], text[m["at"] : m["at"] + m["n"] + LENGTH - 1])
            for doc_id, text, marks in zip(batch["doc_id"], _utf8(batch["text"]), batch["marks"], strict=True)
            for m in marks
            if not m["whole"]
        ]
        for k in range(0, len(spans), SPANS):
            doc_id, at, n, parts = zip(*spans[k : k + SPANS], strict=True)
            # The stretches to compare, end to end.
            data, n = np.frombuffer(b"".join(parts), np.uint8), np.array(n)
            place = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = np.repeat(place, n) + within
            lead = np.zeros(len(start), np.uint64)
            for j in range(8):
                lead = lead << np.uint64(8) | data[start + j].astype(np.uint64)
            rest = mixed(_Hashes(data).of(start, start + LENGTH))
            yield pd.DataFrame({
                "lead": (lead ^ np.uint64(1 << 63)).view(np.int64), "rest": rest.view(np.int64),
                "doc_id": np.repeat(doc_id, n), "at": np.repeat(at, n) + within,
            })


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, marks, strings in zip(batch["doc_id"], _utf8(batch["text"]), batch["marks"], batch["strings"], strict=True):
            change = np.zeros(len(text) + 1, np.int64)
            for m in marks:
                if m["whole"]:
                    change[m["at"]] += 1
                    change[m["at"] + m["n"] + LENGTH - 1] -= 1
            if strings is not None and len(strings):
                np.add.at(change, strings, 1)
                np.add.at(change, np.asarray(strings) + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    Removes each byte of a text (``doc_id, text``; integer ids) that lies in a 100-byte string which
    also starts earlier: in a document with a smaller id, or earlier in the same one. Strings never
    span two documents and are judged on the input. ``kept`` holds the remaining UTF-8 bytes, which
    may begin or end inside a character. Null and empty texts have no bytes; ties cannot arise, since
    a place in a document is unique, and a row stored twice counts as one document. A text without an
    id has no place in the order: it stays whole, and no other text loses anything to it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    segment = "choice long, content long, doc_id long, at long, n long"
    marks = _dealt(long, _cut, ["choice", "content", "doc_id", "at"], segment, _compare_segments, "doc_id long, at long, n long, whole boolean")
    marks = staged(marks, "strings").groupBy(F.col("doc_id").alias("d")).agg(F.collect_set(F.struct("at", "n", "whole")).alias("marks"))
    joined = docs.join(marks, F.col("doc_id") == F.col("d"), "left")
    # A text without marks is final; only its size and checksum go on.
    whole = F.when(F.col("marks").isNull(), F.sha2("text", 256)).alias("sha")
    held = staged(joined.select("doc_id", F.octet_length("text").alias("size"), whole, "text", "marks"), "strings")
    marked = held.where("marks is not null").select("doc_id", "text", "marks")

    suffix = "lead long, rest long, doc_id long, at long"
    compared = _dealt(marked, _suffixes, ["lead", "rest", "doc_id", "at"], suffix, _compare_suffixes, f"{suffix}, bucket int, role int")
    compared = staged(compared, "strings")
    ends = compared.where("role = 2").select("lead", "rest", *[F.col(c).alias(f"{c}_2") for c in ("doc_id", "at", "bucket")])
    earlier = (F.col("bucket_2") < F.col("bucket")) & ((F.col("doc_id_2") != F.col("doc_id")) | (F.col("at_2") != F.col("at")))
    across = compared.where("role = 1").join(ends, ["lead", "rest"]).where(earlier)
    strings = compared.where("role = 0").select("doc_id", "at").unionByName(across.select("doc_id", "at"))
    strings = strings.groupBy(F.col("doc_id").alias("d")).agg(F.collect_set("at").alias("strings"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    changed = marked.join(strings, F.col("doc_id") == F.col("d"), "left").drop("d").mapInPandas(_without, schema)
    zero = F.lit(0).cast("long")
    same = held.where("marks is null").select(
        "doc_id", F.col("size").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
        F.col("sha").alias("kept_sha256"), F.encode("text", "UTF-8").alias("kept"),
    )
    return changed.unionByName(same)
