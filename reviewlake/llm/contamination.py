"""Finding benchmark items inside documents by MinHash containment search.

A short item inside a long document has a tiny share of its shingles, so the two are never
similar as wholes. Items are therefore grouped by size, and for each size class a document is cut
into overlapping windows about twice as long as the items: one of them holds the whole item and
is similar to it. Equal MinHash values name the candidates, whose shingles are then compared
exactly with those of the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import chunks, shingles, words

HASHES = 48
ITEMS_AT_ONCE = 20_000
_SEEDS = np.random.default_rng(8).integers(1, 1 << 32, (HASHES, 2), np.uint32) | np.uint32(1)


def _permuted(low: np.ndarray, k: int) -> np.ndarray:
    h = (low ^ _SEEDS[k, 0]) * _SEEDS[k, 1]
    return h ^ (h >> np.uint32(15))


class ItemIndex:
    """MinHash values of items by size class, and their exact shingles."""

    def __init__(self, ids: list, texts: list[str | None]):
        found, owner = shingles(*words(texts))
        self.ids = ids
        self.items = {int(i): np.unique(found[owner == i]) for i in np.unique(owner)}
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        by_size: dict[int, list[int]] = {}
        for i, s in self.items.items():
            by_size.setdefault(1 << int(len(s) - 1).bit_length(), []).append(i)
        for size, members in by_size.items():
            low = [(self.items[i] >> np.uint64(32)).astype(np.uint32) for i in members]
            self.classes[size] = []
            for k in range(HASHES):
                smallest = np.array([_permuted(x, k).min() for x in low])
                order = np.argsort(smallest, kind="stable")
                self.classes[size].append((smallest[order], np.array(members)[order]))

    def search(self, texts: list[str | None], least: float) -> Iterator[tuple[int, int, int, int]]:
        """``text index, item index, shared shingles, the item's shingles`` at containment ``least`` or more."""
        found, owner = shingles(*words(texts))
        if not len(found) or not self.items:
            return
        low = (found >> np.uint64(32)).astype(np.uint32)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
        blocks = {size: np.flatnonzero(place % size == 0) for size in self.classes}
        pairs = set()
        for k in range(HASHES):
            permuted = _permuted(low, k)
            for size, cuts in blocks.items():
                # A window is a block and the next one of the same text.
                smallest = np.minimum.reduceat(permuted, cuts)
                text = owner[cuts]
                joined = np.where(text[:-1] == text[1:], np.minimum(smallest[:-1], smallest[1:]), smallest[:-1])
                window = np.append(joined, smallest[-1])
                values, members = self.classes[size][k]
                first, last = np.searchsorted(values, window), np.searchsorted(values, window, side="right")
                for w in np.flatnonzero(first < last):
                    pairs.update((int(text[w]), int(m)) for m in members[first[w] : last[w]])
        ends = np.append(starts[1:], len(owner))
        where = {int(owner[s]): (s, e) for s, e in zip(starts, ends, strict=True)}
        for t, i in sorted(pairs):
            own = self.items[i]
            shared = int(np.isin(own, found[slice(*where[t])]).sum())
            if shared >= least * len(own):
                yield t, i, shared, len(own)


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, n_shared, n_shingles, containment``.

    ``docs`` holds ``doc_id, text`` and ``items`` holds ``item_id, text``. A pair is returned if at
    least the share ``least`` of the item's distinct five-word shingles occur in the document.
    Null texts and items of fewer than five words have no shingles and match nothing; repeated
    rows are matched one by one. Items are the query set: they are sent to the tasks in blocks of
    about ``ITEMS_AT_ONCE``, with one pass over the documents for each block.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, n_shared long, n_shingles long, containment double"
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    out = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r.item_id for r in block], [r.text for r in block]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, texts = list(batch["doc_id"]), list(batch["text"])
                rows = [
                    (ids[part.start + t], index.value.ids[i], shared, size, shared / size)
                    for part in chunks(texts)
                    for t, i, shared, size in index.value.search(texts[part], least)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "n_shared", "n_shingles", "containment"])

        found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).mapInPandas(search, schema)
        out = found if out is None else out.unionByName(found)
    return out
