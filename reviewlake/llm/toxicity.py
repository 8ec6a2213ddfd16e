"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A word's vector is the mean of the vectors of its hashed character n-grams and of the whole
word. A span of text is the average of its words' vectors, and a two-class softmax reads it.
A misspelt word shares most n-grams with the word it stands for, so it lands close to it
without having been seen. Every span of a text is scored and the most toxic one decides, so
an insult weighs as much in a long text as in a short one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import hashed_sample

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
SPAN = 32
MAX_CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; one that follows itself counts once."""
    words = _WORD.findall(text.lower()) if text else []
    return [w for w, before in zip(words, ["", *words], strict=False) if w != before]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of ``<word>`` and of its character n-grams, word by word, and where each word starts."""
    marked = [f"<{w}>" for w in words]
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(w) for w in marked])
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(marked)), lengths)
    place = (np.arange(len(chars)) - starts[word]).astype(np.uint32)
    whole = np.add.reduceat((chars + np.uint32(7)) * (place * np.uint32(0x9E3779B1) | np.uint32(1)), starts, dtype=np.uint32)
    grams, owners = [_bucket(whole)], [np.arange(len(marked))]
    for n in SIZES:
        if (count := len(chars) - n + 1) > 0:
            code = np.full(count, n, np.uint32)
            for j in range(n):
                code = code * np.uint32(0x01000193) ^ chars[j : j + count]
            inside = word[:count] == word[n - 1 :]
            grams.append(_bucket(code[inside]))
            owners.append(word[:count][inside])
    gram, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return gram[order], np.searchsorted(owner[order], np.arange(len(marked)))


def _bucket(code: np.ndarray) -> np.ndarray:
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64)


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0) / np.diff(np.append(starts, len(values)))


def _span_starts(n_words: int) -> np.ndarray:
    """First words of half-overlapping spans; the last one ends with the text."""
    return np.arange(0, max(1, n_words - SPAN // 2), SPAN // 2)


@dataclass
class ToxicityModel:
    """Margin of the toxic class over the other: one part per n-gram, and that of an empty text."""

    margins: np.ndarray
    bias: float
    _cache: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": {}}

    def _learn_words(self, words: set[str]) -> None:
        new = list(words)
        grams, starts = subwords(new)
        self._cache.update(zip(new, _means(self.margins[grams], starts).tolist(), strict=True))

    def score(self, text: str | None) -> float:
        """Probability of the toxic class for one whole text."""
        words, best = words_of(text), 0.0
        if words:
            distinct = set(words)
            new = distinct.difference(self._cache)
            if len(self._cache) + len(new) > MAX_CACHED_WORDS:
                self._cache.clear()
                new = distinct
            if new:
                self._learn_words(new)
            sums = np.zeros(len(words) + 1)
            np.cumsum(np.fromiter(map(self._cache.__getitem__, words), float, len(words)), out=sums[1:])
            starts = _span_starts(len(words))
            best = float((sums[np.minimum(starts + SPAN, len(words))] - sums[starts]).max()) / SPAN
        return float(1 / (1 + np.exp(-np.clip(best + self.bias, -50, 50))))


def train(
    texts: list[str], toxic: np.ndarray, weights: np.ndarray | None = None,
    dims: int = 6, rounds: int = 40, steps: int = 5, rate: float = 0.2, seed: int = 5,
) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient descent.

    Every round finds each text's most toxic span under the current weights and takes ``steps``
    steps on those spans. ``weights`` says how many documents each text of the sample stands for.
    """
    toxic = np.asarray(toxic, bool)
    weights = np.ones(len(toxic)) if weights is None else np.asarray(weights, float)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    docs = [words_of(t) or [""] for t in texts]
    vocabulary = {w: i for i, w in enumerate(sorted({w for d in docs for w in d}))}
    tokens = np.fromiter((vocabulary[w] for d in docs for w in d), np.int64)
    doc_ends = np.cumsum([len(d) for d in docs])
    spans = [_span_starts(len(d)) for d in docs]
    span_doc = np.repeat(np.arange(len(docs)), [len(s) for s in spans])
    starts = np.concatenate(spans) + (doc_ends - [len(d) for d in docs])[span_doc]
    ends = np.minimum(starts + SPAN, doc_ends[span_doc])
    last_span = np.append(np.flatnonzero(np.diff(span_doc)), len(span_doc) - 1)
    words = list(vocabulary)
    grams, gram_starts = subwords(words)

    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.05, (BUCKETS, dims))
    softmax, bias = random.normal(0, 0.5, (dims, 2)), np.zeros(2)
    params = [embedding, softmax, bias]
    speed = [np.zeros_like(p) for p in params]
    scale = [1e-8] * 3
    target = np.stack([~toxic, toxic], axis=1).astype(float)
    share = (weights / weights.sum())[:, None]
    sums = np.zeros(len(tokens) + 1)
    for _ in range(rounds):
        margin_of = _means((embedding @ (softmax[:, 1] - softmax[:, 0]))[grams], gram_starts)
        np.cumsum(margin_of[tokens], out=sums[1:])
        top = np.lexsort((sums[ends] - sums[starts], span_doc))[last_span]
        lengths = ends[top] - starts[top]
        first = np.cumsum(lengths) - lengths
        doc = np.repeat(np.arange(len(docs)), lengths)
        used, word = np.unique(tokens[starts[top][doc] + np.arange(len(doc)) - first[doc]], return_inverse=True)
        gram, gram_first = subwords([words[i] for i in used])
        per_word = np.diff(np.append(gram_first, len(gram)))[:, None]
        gram_word = np.repeat(np.arange(len(used)), per_word[:, 0])
        for _ in range(steps):
            word_vectors = np.add.reduceat(embedding[gram], gram_first) / per_word
            vectors = np.add.reduceat(word_vectors[word], first) / SPAN
            logits = vectors @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - target) * share
            to_doc = error @ softmax.T / SPAN
            to_word = np.stack([np.bincount(word, to_doc[doc, j], len(used)) for j in range(dims)], axis=1) / per_word
            to_gram = np.stack([np.bincount(gram, to_word[gram_word, j], BUCKETS) for j in range(dims)], axis=1)
            for k, g in enumerate((to_gram, vectors.T @ error, error.sum(axis=0))):
                # One step size for a whole matrix: rare n-grams move little and aren't learned by heart.
                speed[k] = 0.9 * speed[k] + 0.1 * g
                scale[k] = max(0.99 * scale[k], float((speed[k] ** 2).max()))
                params[k] -= rate * speed[k] / np.sqrt(scale[k])
    return ToxicityModel(embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, seed: int = 3) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class, drawn by a hash of the id.

    ``docs`` holds ``doc_id, text`` and ``labels`` holds ``doc_id, toxic``; rows with a null label
    are left out and a null text counts as empty. Only the sample reaches the driver.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).alias("toxic")).distinct()
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = hashed_sample(known, "toxic", per_class, seed)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    toxic = rows["toxic"].to_numpy(bool)
    sampled = np.where(toxic, max(1, toxic.sum()), max(1, (~toxic).sum()))
    return train(list(rows["text"]), toxic, np.where(toxic, totals.get(True, 0), totals.get(False, 0)) / sampled)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic, computed in Arrow batches; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return score(text)
