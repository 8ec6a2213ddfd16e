"""Text helpers: blank checks, tokenisation and label-to-column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """True when text is null, empty or only white space (Unicode aware)."""
    return c.isNull() | ~F.rlike(c, F.lit(r"[^\s\p{Z}]"))


def tokens(c: Column) -> Column:
    """Lower-cased words: maximal runs of letters (any script)."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"(\p{L}+)"), 1)


def alnum_words(c: Column) -> Column:
    """Lower-cased words made of letters and digits."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"([\p{L}\p{N}]+)"), 1)


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def label_to_column(label: str) -> str:
    """Column name of a topic label: lower-cased, runs of other characters become ``_``.

    >>> label_to_column("Payment method")
    'payment_method'
    """
    return _NON_ALNUM.sub("_", label.lower())


def label_columns(labels: list[str]) -> list[str]:
    """Column names for a label set, rejecting empty sets, collisions and reserved names."""
    if not labels:
        raise ValueError("a label set must not be empty")
    cols = [label_to_column(x) for x in labels]
    seen: dict[str, str] = {}
    for label, c in zip(labels, cols):
        if c in ("id", "market"):
            raise ValueError(f"label {label!r} would shadow the key column {c!r}")
        if c == "" or c == "_":
            raise ValueError(f"label {label!r} has no letters or digits")
        if c in seen:
            raise ValueError(f"labels {seen[c]!r} and {label!r} both map to column {c!r}")
        seen[c] = label
    return cols
