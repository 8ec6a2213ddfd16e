"""Language identification in two steps: the language family, then the language within it.

A text becomes the relative frequencies of its hashed letter pairs and triples. One linear
support vector machine per family picks the family; inside it, one machine per pair of
languages votes. All machines are linear in the frequencies, so scoring a text is one table
lookup per letter position, whatever its length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import hashed_sample

UNDETERMINED = "und"

# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

BUCKETS = 1 << 14
CHUNK_BYTES = 1 << 18
_LETTER = re.compile(r"[^\W\d_]")  # and numbers such as ½, which are no letters
_ASCII_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _holds_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def _letters(text: str) -> bytes:
    """Lower-case UTF-8 letters with one space between words and around the text."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_ASCII_LETTERS).split()) + b" "


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the letter pair and of the letter triple that start at each byte."""
    a = data.astype(np.uint32)
    pair = a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77)
    triple = pair + a[2:] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    mixed = np.stack([pair, triple])
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> shift


def frequencies(text: str) -> np.ndarray:
    """Relative frequency of every bucket in one text."""
    data = np.frombuffer(_letters(text), np.uint8)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    grams = _grams(data)
    return np.bincount(grams.ravel(), minlength=BUCKETS).astype(np.float32) / grams.size


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 20, seed: int = 7) -> tuple[np.ndarray, float]:
    """Linear support vector machine (squared hinge loss) by dual coordinate descent."""
    y = np.where(positive, 1.0, -1.0)
    # Weigh both sides alike, however many rows each has.
    c = cost * len(y) / (2 * np.where(positive, max(1, positive.sum()), max(1, (~positive).sum())))
    diagonal = 1 / (2 * c)
    norms = np.einsum("ij,ij->i", x, x) + 1 + diagonal
    w, bias, alpha, order = np.zeros(x.shape[1]), 0.0, np.zeros(len(y)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            gradient = y[i] * (x[i] @ w + bias) - 1 + diagonal[i] * alpha[i]
            new = max(0.0, alpha[i] - gradient / norms[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w += step * x[i]
                bias += step
                alpha[i] = new
    return w, bias


@dataclass
class LanguageModel:
    """Weights of all machines, one column each: families first, then pairs of languages."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        """Margin of every machine for every text, from running sums over letter positions."""
        out, start = np.zeros((len(texts), len(self.bias)), np.float64), 0
        while start < len(texts):
            parts, size, end = [], 0, start
            while end < len(texts) and (not parts or size < CHUNK_BYTES):
                parts.append(_letters(texts[end]))
                size += len(parts[-1])
                end += 1
            lengths = np.array([len(p) for p in parts])
            grams = _grams(np.frombuffer(b"".join(parts) + b"  ", np.uint8))
            ends = np.cumsum(lengths)
            firsts = ends - lengths
            # The last two positions of a text reach into the next one.
            for p in (ends - 1, ends - 2):
                grams[:, p[p >= 0]] = BUCKETS
            counts = 2 * np.maximum(1, lengths - 2)
            for j in range(len(self.bias)):
                column = self.weights[:, j]
                sums = np.add.reduceat(column[grams[0]] + column[grams[1]], firsts, dtype=np.float64)
                out[start:end, j] = sums / counts + self.bias[j]
            start = end
        return out

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and a score from 0 to 1 for each text; ``und`` and 0 without a letter."""
        known = np.array([bool(t) and _holds_letter(t) for t in texts], bool)
        langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if known.any() and self.families:
            margins = self.margins(list(texts[known]))
            sure = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
            n = len(self.families)
            best = margins[:, :n].argmax(axis=1)
            lang, score = np.empty(len(margins), object), np.empty(len(margins))
            for f, family in enumerate(self.families):
                rows = np.flatnonzero(best == f)
                if not len(rows):
                    continue
                members = self.members[family]
                votes = np.zeros((len(rows), len(members)))
                for j, (a, b) in enumerate(self.pairs):
                    if a in members:
                        p = sure[rows, n + j]
                        # A vote each, and ties go to the larger summed certainty.
                        votes[:, members.index(a)] += (p >= 0.5) + p / 1e3
                        votes[:, members.index(b)] += (p < 0.5) + (1 - p) / 1e3
                winner = votes.argmax(axis=1)
                lang[rows] = np.array(members, object)[winner]
                rivals = max(1, len(members) - 1)
                within = (votes.max(axis=1) / (rivals * 1.001)) if len(members) > 1 else 1.0
                score[rows] = sure[rows, f] * within
            langs[known], scores[known] = lang, np.clip(score, 0, 1)
        return pd.DataFrame({"lang_pred": langs, "score": scores})


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Fit all machines on labelled texts."""
    labels = np.array(langs, object)
    names = sorted(set(langs))
    members: dict[str, list[str]] = {}
    for lang in names:
        members.setdefault(family_of(lang), []).append(lang)
    families = sorted(members)
    x = np.stack([frequencies(t) for t in texts]) if len(texts) else np.zeros((0, BUCKETS), np.float32)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-6) if len(x) else np.ones(BUCKETS)
    x = x * scale.astype(np.float32)
    family = np.array([family_of(lang) for lang in langs], object)
    machines = []
    for name in families:
        machines.append(fit_svm(x, family == name) if len(families) > 1 else (np.zeros(BUCKETS), 1.0))
    pairs = [p for name in families for p in combinations(members[name], 2)]
    for a, b in pairs:
        rows = (labels == a) | (labels == b)
        machines.append(fit_svm(x[rows], labels[rows] == a))
    weights = np.zeros((BUCKETS + 1, len(machines)), np.float32)
    for j, (w, _) in enumerate(machines):
        weights[:-1, j] = w * scale
    return LanguageModel(families, members, pairs, np.asfortranarray(weights), np.array([b for _, b in machines]))


def fit_languages(docs: DataFrame, per_language: int = 500, seed: int = 11) -> LanguageModel:
    """Train on at most ``per_language`` documents of each label in ``docs`` (``doc_id, text, lang``).

    Rows with a null text or label are left out. The sample is drawn by a hash of the id, so
    reruns agree; only its ids and texts reach the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    chosen = hashed_sample(labelled.select("doc_id", "lang"), "lang", per_language, seed)
    rows = (
        labelled.where(F.col("text").isNotNull()).select("doc_id", "lang", "text")
        .join(F.broadcast(chosen.distinct()), ["doc_id", "lang"], "left_semi")
        .toPandas()
        .sort_values(["doc_id", "lang", "text"])
    )
    return train(list(rows["text"]), list(rows["lang"]))


def has_letter(text: Column) -> Column:
    """Whether a text holds what ``language_of`` takes for a letter; null for a null text."""
    return text.rlike(r"\p{L}")


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score`` for each text, computed in Arrow batches."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text)
