"""Document sentiment: scorers, scoring of stored reviews, staging and merges.

A sentiment scorer turns ``(market, id, review)`` rows into ``(market, id,
sentiment_score, sentiment_magnitude, error)``: score in [-1, 1] (negative to
positive), magnitude >= 0 (overall strength), and ``error`` set exactly when
both scores are null. Blank text (null, empty or only white space) is always a
failure. The default scorer is a deterministic lexicon baseline that runs as
native Spark expressions; model-backed scorers plug in through
:func:`reviewlake.operators.inference.batch_inference`.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, tokens
from ..plans.staging import stage
from ..schemas import KEY
from ..sources.tables import dealt_out

BLANK_TEXT_ERROR = "blank text: nothing to score"

# Default sentiment lexicon: word -> integer valence from -4 (most negative)
# to 4 (most positive), in the style of rule-based lexicons such as VADER
# (Hutto and Gilbert, ICWSM 2014), covering the English, German, French,
# Spanish and Portuguese words common in app-store reviews. It is a baseline,
# not a trained model; pass your own mapping to LexiconSentimentScorer.
DEFAULT_LEXICON: dict[str, int] = {
    # English
    "amazing": 3, "awesome": 3, "best": 3, "excellent": 3, "great": 3, "love": 3,
    "perfect": 3, "brilliant": 3, "fantastic": 3, "good": 2, "nice": 2, "easy": 2,
    "fast": 2, "smooth": 2, "handy": 2, "quick": 2, "instant": 2, "helpful": 2,
    "happy": 2, "fun": 2, "super": 2, "thanks": 2, "reliable": 2, "fine": 1,
    "simple": 1, "free": 1, "cheap": 1, "like": 1, "works": 1, "better": 1,
    "okay": 1, "clear": 1, "fixed": 1, "bad": -2, "terrible": -3, "awful": -3,
    "worst": -3, "hate": -3, "horrible": -3, "useless": -3, "waste": -3,
    "broken": -2, "crash": -2, "crashes": -2, "crashing": -2, "frozen": -2,
    "stuck": -2, "slow": -2, "confusing": -2, "error": -2, "fails": -2, "fail": -2,
    "failed": -2, "lose": -2, "lost": -2, "worse": -2, "annoying": -2, "problem": -2,
    "bug": -2, "bugs": -2, "poor": -2, "wrong": -2, "disappointed": -2,
    "expensive": -1, "hard": -1, "cannot": -1, "never": -1, "forever": -1,
    # German
    "gut": 2, "toll": 3, "tolle": 3, "schnell": 2, "einfach": 2, "prima": 2,
    "klasse": 3, "perfekt": 3, "liebe": 3, "praktisch": 2, "hervorragend": 3,
    "schlecht": -2, "langsam": -2, "kaputt": -2, "absturz": -2, "fehler": -2,
    "teuer": -1, "schwer": -1, "nutzlos": -3, "furchtbar": -3, "schrecklich": -3,
    "verlieren": -2, "nie": -1,
    # French
    "génial": 3, "bien": 2, "rapide": 2, "facile": 2, "parfait": 3, "pratique": 2,
    "adore": 3, "top": 2, "lent": -2, "cher": -1, "nul": -3, "bloqué": -2,
    "erreur": -2, "cassé": -2, "pire": -3, "jamais": -1, "inutile": -3,
    "difficile": -1, "perdu": -2, "plantage": -2,
    # Spanish
    "genial": 3, "excelente": 3, "bueno": 2, "buena": 2, "fácil": 2, "rápido": 2,
    "rápida": 2, "encanta": 3, "perfecto": 3, "fluida": 2, "gratis": 1, "mal": -2,
    "malo": -2, "mala": -2, "lento": -2, "caro": -1, "roto": -2, "colgado": -2,
    "fallo": -2, "difícil": -1, "perder": -2, "nunca": -1, "peor": -3,
    "inútil": -3, "bloqueado": -2, "pésimo": -3,
    # Portuguese
    "ótimo": 3, "bom": 2, "boa": 2, "adoro": 3, "perfeito": 3, "ruim": -2,
    "péssimo": -3, "travado": -2, "erro": -2, "problema": -2, "horrível": -3,
    "quebrado": -2, "lenta": -2,
}


class SentimentScorer(Protocol):
    def score(self, texts: DataFrame) -> DataFrame:
        """(market, id, review) -> (market, id, sentiment_score, sentiment_magnitude, error)."""


class LexiconSentimentScorer:
    """Lexicon baseline: score = sum(w) / (4 * hits), magnitude = sum(|w|) / 4.

    Both are 0 when no word of the text is in the lexicon. Tokens are
    lower-cased runs of letters. Runs entirely as native Spark operators in
    one pass: the tokens that the lexicon holds are exploded, joined to it and
    summed per key; the input is already partitioned by key, so the sum needs
    no shuffle.
    """

    def __init__(self, lexicon: dict[str, int] | None = None):
        lexicon = dict(DEFAULT_LEXICON if lexicon is None else lexicon)
        for w, v in lexicon.items():
            if not -4 <= int(v) <= 4:
                raise ValueError(f"weight of {w!r} must lie in [-4, 4]")
        self.lexicon = {w.lower(): int(v) for w, v in lexicon.items()}

    def _lexicon_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(list(self.lexicon.items()), "token string, weight int")

    def score(self, texts: DataFrame) -> DataFrame:
        spark = texts.sparkSession
        # Split in a step of its own: what stands beside an explode is computed for every token.
        # Most words carry no weight and are left out there, before each becomes a row with its key.
        weighted = F.filter(tokens(F.col("review")), lambda t: t.isin(list(self.lexicon)))
        words = texts.select(*KEY, is_blank(F.col("review")).alias("blank"), weighted.alias("tokens"))
        toks = words.select(*KEY, "blank", F.explode_outer("tokens").alias("token"))
        per_key = (
            toks.join(self._lexicon_frame(spark), "token", "left")
            .groupBy(*KEY)
            .agg(
                F.max("blank").alias("blank"),
                F.sum("weight").alias("w_sum"),
                F.sum(F.abs("weight")).alias("w_abs"),
                F.count("weight").alias("w_hits"),
            )
        )
        ok = ~F.col("blank")
        return per_key.select(
            *KEY,
            F.when(ok, F.coalesce(F.col("w_sum") / (F.lit(4.0) * F.col("w_hits")), F.lit(0.0))).alias(
                "sentiment_score"
            ),
            F.when(ok, F.coalesce(F.col("w_abs") / F.lit(4.0), F.lit(0.0))).alias("sentiment_magnitude"),
            F.when(~ok, F.lit(BLANK_TEXT_ERROR)).alias("error"),
        )


def review_texts(reviews: DataFrame) -> DataFrame:
    """One row per (market, id) with non-null id, and the text to score.

    A key stored with several texts uses the smallest non-blank one, so a
    key with any scorable text is scored; all-blank keys keep a blank text.
    The rows are dealt out by key first, since a text is costly to look through.
    """
    return (
        dealt_out(reviews.where(F.col("id").isNotNull()).select(*KEY, "review"), *KEY)
        .groupBy(*KEY)
        .agg(
            F.coalesce(
                F.min(F.when(~is_blank(F.col("review")), F.col("review"))),
                F.min("review"),
            ).alias("review")
        )
    )


def score_sentiment(reviews: DataFrame, scorer: SentimentScorer | None = None) -> DataFrame:
    """Score every distinct stored (market, id): id, market, score, magnitude, error."""
    scorer = scorer or LexiconSentimentScorer()
    out = scorer.score(review_texts(reviews))
    return out.select("id", "market", "sentiment_score", "sentiment_magnitude", "error")


def split_failed_rows(attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged attempts into (successes, failures) without rescoring.

    ``attempts`` must be staged (read back from storage) so that a scorer is
    never re-run by the two filters.
    """
    ok = attempts.where(F.col("error").isNull())
    failed = attempts.where(F.col("error").isNotNull())
    return ok, failed


def rejected_attempts(attempts: DataFrame) -> DataFrame:
    """The failed attempts of every key that never succeeded: ``id, market, error``, never the review text.

    A null id forms its own key per market.
    """
    status = attempts.groupBy("market", "id").agg(F.max(F.col("error").isNull()).alias("any_ok"))
    bad = status.where(~F.col("any_ok")).select(F.col("market").alias("k_market"), F.col("id").alias("k_id"))
    same = F.col("market").eqNullSafe(F.col("k_market")) & F.col("id").eqNullSafe(F.col("k_id"))
    return attempts.join(bad, same, "left_semi").select("id", "market", "error")


def write_rejects(attempts: DataFrame, path: str) -> DataFrame:
    """Write the rejected attempts to ``path`` and return how often each (id, market, error) stands there."""
    rejects = stage(rejected_attempts(attempts), path)
    return rejects.groupBy("id", "market", "error").agg(F.count(F.lit(1)).alias("attempts"))


def latest_successful_attempts(attempts: DataFrame) -> DataFrame:
    """One successful attempt per (market, id): latest scored_at, then larger score, then magnitude."""
    order = F.struct("scored_at", "sentiment_score", "sentiment_magnitude")
    return (
        attempts.where(F.col("error").isNull() & F.col("id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(order).alias("w"))
        .select(
            "id",
            "market",
            F.col("w.sentiment_score").alias("sentiment_score"),
            F.col("w.sentiment_magnitude").alias("sentiment_magnitude"),
        )
    )


def scorer_agreement(reviews: DataFrame, stored: DataFrame, scorer: SentimentScorer | None = None) -> DataFrame:
    """Per market, how well a scorer agrees with the stored sentiment scores.

    For keys with a stored, non-null score that the scorer also scores:
    keys (their number), correlation (Pearson, null below 2 keys or with zero
    variance) and mean_abs_diff (mean absolute score difference). A check to
    run before swapping one scorer for another. Stored keys scored more than
    once use their mean stored score.
    """
    fresh = score_sentiment(reviews, scorer).where(F.col("error").isNull()).select(
        *KEY, F.col("sentiment_score").alias("new_score")
    )
    old = (
        stored.where(F.col("id").isNotNull() & F.col("sentiment_score").isNotNull())
        .groupBy(*KEY)
        .agg(F.avg("sentiment_score").alias("old_score"))
    )
    pairs = fresh.join(old, KEY, "inner")
    agg = pairs.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.corr("old_score", "new_score").alias("r"),
        F.var_pop("old_score").alias("v_old"),
        F.var_pop("new_score").alias("v_new"),
        F.avg(F.abs(F.col("old_score") - F.col("new_score"))).alias("mean_abs_diff"),
    )
    defined = (F.col("keys") >= 2) & (F.col("v_old") > 0) & (F.col("v_new") > 0)
    return agg.select("market", "keys", F.when(defined, F.col("r")).alias("correlation"), "mean_abs_diff")
