"""Quality rules whose thresholds come from the corpus itself.

Every document is measured in a few ratios. Mergeable quantile sketches (KLL) of each ratio, per
language and source, say what is usual there; a document far outside that is dropped. All of it
runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, free_name, staged
from .mixing import word_list

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5
# What is judged, and whether a value may also be too low.
RATIOS = {"symbol_ratio": False, "dup_line_ratio": False, "repeat_ratio": False, "word_length": True}
SPREAD = 6.0
SOME_TEXTS = 20.0


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text."""
    n = F.size(words) - (WINDOW_WORDS - 1)
    windows = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.slice(h, 1, n), lambda first, i: F.xxhash64(first, *[F.get(h, i + j) for j in range(1, WINDOW_WORDS)])),
    )

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = F.filter(
                F.transform(
                    o,
                    lambda x, k: F.when(
                        ((k > 0) & (F.get(o, k - 1)["h"] == x["h"])) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False)), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            )
            return F.sort_array(same)

        def total(s: Column) -> Column:
            # Each window adds five words, less those it shares with the next one.
            steps = F.transform(s, lambda i, k: F.least(F.coalesce(F.get(s, k + 1) - i, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(ordered, starts), total)

    return F.when(
        n >= 2, _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    ).otherwise(0).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def measures(text: Column) -> Column:
    """Struct of a text's counts: words, their characters, symbols, lines, repeated lines and words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return _let(
        word_list(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _ratios(m: str) -> list[Column]:
    """Logarithms of smoothed ratios.

    Shares count one case more than there is, and word length counts ten more words of five
    characters. So a short text isn't unusual for a single symbol or long word, and shares have a
    spread even where most texts have no case at all.
    """
    def share(a: str, b: str) -> Column:
        return F.log((F.col(f"{m}.{a}") + 1) / (F.col(f"{m}.{b}") + 1))

    return [
        share("n_symbols", "word_chars").alias("symbol_ratio"),
        share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        share("n_repeat_words", "n_words").alias("repeat_ratio"),
        F.log((F.col(f"{m}.word_chars") + 50) / (F.col(f"{m}.n_words") + 10)).alias("word_length"),
    ]


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``, the highest and lowest usual value of every ratio.

    The range reaches ``SPREAD`` times as far from the median as the quartiles do, and further where
    few texts are known. Texts with the same ratios count once, so that a large group of copies
    doesn't narrow it. Each limit lies between those of the source and of its whole language, whose
    sketch merges those of its sources: the more texts a source has, the nearer to its own.
    """
    n = F.count("*").alias("n")
    sketches = measured.select("lang", "source", *RATIOS).distinct().groupBy("lang", "source").agg(n, *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])
    merged = [F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATIOS]
    by_lang = sketches.groupBy(F.col("lang").alias("l")).agg(F.sum("n").alias("all_n"), *merged)

    def limit(prefix: str, ratio: str, quartile: float) -> Column:
        middle, far = (F.kll_sketch_get_quantile_double(F.col(prefix + ratio), F.lit(q)) for q in (0.5, quartile))
        return middle + (far - middle) * SPREAD * (1 + SOME_TEXTS / F.col(f"{prefix}n"))

    def blended(ratio: str, quartile: float) -> Column:
        common = limit("all_", ratio, quartile)
        return common + (limit("", ratio, quartile) - common) * F.col("n") / (F.col("n") + SOME_TEXTS)

    lowest = [(blended(r, 0.25) if both else F.lit(float("-inf"))).alias(f"{r}_min") for r, both in RATIOS.items()]
    highest = [blended(r, 0.75).alias(f"{r}_max") for r in RATIOS]
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
    return joined.select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), *lowest, *highest)


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id, text, lang, source``).

    ``base_failed`` marks texts under ``min_words`` words or with more than ``max_repeat_percent``
    per cent of their words in repeated windows; ``kept`` is false for them and for texts outside
    the usual ranges of their language and source. A null text has no words; a null language or
    source is a group like any other.
    """
    m = free_name(docs, "m")
    measured = docs.select("doc_id", "lang", "source", measures(F.col("text")).alias(m))
    measured = staged(measured.select("doc_id", "lang", "source", f"{m}.*", *_ratios(m)), "quality")
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured.withColumn("base_failed", base)
    ranges = usual_ranges(judged.where(~base))
    usual = F.lit(True)
    for r in RATIOS:
        usual &= F.coalesce(F.col(r).between(F.col(f"{r}_min"), F.col(f"{r}_max")), F.lit(True))
    matched = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    return judged.join(ranges, matched, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~base & usual).alias("kept"), *RATIOS
    )
