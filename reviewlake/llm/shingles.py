"""Hashes of words and of runs of words, computed for many texts at once with numpy.

A word is a run of ASCII letters and digits or other non-ASCII characters, in lower case, so
spacing and punctuation make no difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base)]).astype(np.uint64))


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the index of the text each belongs to."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    power = powers(_PRIME, int(lengths.max()))
    hashes = mixed(np.add.reduceat(_CODE[data[inside]] * power[place], first))
    text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
    return hashes, text


def shingles(hashes: np.ndarray, text: np.ndarray, n: int = 5, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside a text, and their texts.

    A text of fewer words has none, or with ``short`` one that covers all its words.
    """
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    power = powers(_PRIME, n)
    for j in range(n):
        out += hashes[j : j + count] * power[j]
    whole = text[:count] == text[n - 1 :] if count else np.zeros(0, bool)
    found, owner = mixed(out[whole]), text[:count][whole]
    if short and len(text):
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        sizes = np.diff(np.append(starts, len(text)))
        few = np.flatnonzero(sizes < n)
        if len(few):
            sums = np.array([(hashes[s : s + k] * power[:k]).sum() for s, k in zip(starts[few], sizes[few], strict=True)], np.uint64)
            found, owner = np.append(found, mixed(sums + np.uint64(1))), np.append(owner, text[starts[few]])
            order = np.argsort(owner, kind="stable")
            found, owner = found[order], owner[order]
    return found, owner


def chunks(texts: Iterable[str | None], most: int = 1 << 18) -> Iterator[slice]:
    """Slices of consecutive texts with about ``most`` characters each, one text at least."""
    begin = size = i = 0
    for i, t in enumerate(texts, 1):
        size += len(t or "")
        if size >= most:
            yield slice(begin, i)
            begin, size = i, 0
    if begin < i:
        yield slice(begin, i)
