"""Runs of words that repeat with a period, such as a phrase pasted ten times in a row.

A run is a stretch of words in which the words one period apart are the same, at least four periods
and six words long, that no neighbouring word extends. Its period is the smallest that fits.

Short periods are found by comparing the words with themselves at every lag. For the others there is
a scale for each doubling of the period: stretches of ``k`` words stand for periods over ``k / 2`` and
up to ``k``. Inside a run the least fingerprint of every window lies one period after the least of the
window before, and the same stretch never comes sooner. So neighbours among equal minima give a period
and a place, and comparing words from there gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_LAG = 8  # longest period that is found by lag; a power of two
MIN_PERIODS, MIN_WORDS = 4, 6
GROUP_WORDS = 1 << 20  # texts are searched together up to this many words
RUNS_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_LIST = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of pairs of numbers."""
    x = x * np.uint64(0x9E3779B97F4A7C15) ^ (y + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers ``a`` and ``b`` have in common before they first differ."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        same = a[done : min(done + step, n)] == b[done : min(done + step, n)]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return n


def _by_lag(words: np.ndarray, lag: int) -> list[tuple[int, int, int]]:
    at = np.flatnonzero(words[lag:] == words[:-lag])
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) != 1)
    first, last = at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)]
    long = last + 1 + lag - first >= max(MIN_WORDS, MIN_PERIODS * lag)
    return [(int(i), int(j) + 1 + lag, lag) for i, j in zip(first[long], last[long])]


def _minima(prints: np.ndarray, width: int) -> np.ndarray:
    """Places of the least fingerprint of every window of ``width`` (a power of two), the first of equal ones."""
    places = np.uint64((1 << len(prints).bit_length()) - 1)
    least = prints & ~places | np.arange(len(prints), dtype=np.uint64)
    step = 1
    while step < width and len(least) > step:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    found = (least & places).astype(np.int64)
    return found[np.append(True, np.diff(found) > 0)] if len(found) else found


def _by_minima(words: np.ndarray, prints: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    at = _minima(prints, k // 2)
    at = at[np.argsort(prints[at], kind="stable")]
    lags = np.diff(at)
    pairs = np.flatnonzero((prints[at[1:]] == prints[at[:-1]]) & (lags > k // 2) & (lags <= k))
    runs, start, end, period = [], 0, 0, 0
    for lag, i in sorted(zip(lags[pairs].tolist(), at[pairs].tolist())):
        if lag == period and start <= i < end - lag:
            continue  # in the stretch found last
        period = lag
        start = i - _agreeing(words[:i][::-1], words[: i + lag][::-1])
        end = i + lag + _agreeing(words[i:], words[i + lag :])
        if end - start >= MIN_PERIODS * lag:
            runs.append((start, end, lag))
    return runs


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each text, given as word numbers from 0, by start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    ends = np.cumsum(sizes + 1)
    # A number of its own after every text keeps runs from crossing into the next one.
    words = np.concatenate([x for n, i in enumerate(order) for x in (texts[i], [-1 - n])]).astype(np.int64) if texts else np.zeros(0, np.int64)
    found = [run for lag in range(1, LAST_LAG + 1) for run in _by_lag(words, lag)]

    prints, k = _mixed(words.view(np.uint64), words.view(np.uint64)), 1
    while True:
        # The longest texts stand first; the rest cannot hold four periods of this scale.
        fitting = np.searchsorted(-sizes, -MIN_PERIODS * (k // 2 + 1), side="right")
        if not fitting:
            break
        prints = prints[: ends[fitting - 1]]
        if k > LAST_LAG:
            found += _by_minima(words, prints, k)
        if len(prints) <= k:
            break
        prints, k = _mixed(prints[:-k], prints[k:]), 2 * k

    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    taken = set()
    for start, end, period in sorted(found):
        if (start, end) not in taken:  # a multiple of the period spans the same words
            taken.add((start, end))
            n = int(np.searchsorted(ends, start, side="right"))
            out[order[n]].append((start - int(ends[n - 1] if n else 0), end - start, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
    return b" ".join(words)


def _runs_of(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    group, size = [], 0

    def search() -> None:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in group])
        runs.extend(found)
        collapsed.extend(map(_without_repeats, group, found))

    for text in texts:
        group.append((text.as_py() or "").encode().split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            search()
            group, size = [], 0
    search()
    fields = list(chain.from_iterable(runs))
    columns = [pa.array([run[i] for run in fields], pa.int64()) for i in range(3)]
    ends = pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32())
    lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=list(_LIST.value_type)))
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def word_runs(text: Column) -> Column:
    """Runs of each whole text and the text without them: ``struct<runs, collapsed>``.

    Words stand between white space (the ASCII space and the controls tab to carriage return). ``runs``
    lists every run by its first word, counted from 0, its length and its period, in words.
    ``collapsed`` joins the words by one space and leaves out all that a run holds after its first
    period. A null or empty text has no runs and collapses to an empty text. Equal texts get equal
    results, so repeated rows need no care.
    """
    return F.arrow_udf(_runs_of, RUNS_TYPE)(text)
