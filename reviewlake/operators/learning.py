"""Models learned from the reviews themselves, with Spark ML.

* :func:`learn_sentiment_from_stars`: a text classifier trained on star
  ratings (positive 4-5, negative 1-2) of older reviews, used to score newer
  ones. It needs no hosted service; it reads the text only.
* :func:`discover_topic_labels`: k-means over TF-IDF vectors of review
  texts (Lloyd's iterations of assignment and refinement), summarised by
  each theme's heaviest terms, as suggestions for new topic labels.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, NGram, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import review_day
from ..functions.text import is_blank
from ..plans.staging import stage
from ..schemas import KEY
from ..sources.tables import new_run_dir
from .sentiment import review_texts

TOKEN_GAPS = r"[^\p{L}\p{N}]+"
STOP_WORD_LANGUAGES = ["english", "german", "french", "spanish", "portuguese"]


def _usable(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("id").isNotNull() & ~is_blank(F.col("review"))).withColumn(
        "day", review_day(F.col("date"))
    ).where(F.col("day").isNotNull())


def with_text_terms(df: DataFrame, text: str = "review", out: str = "terms") -> DataFrame:
    """Add ``out``: the lower-cased words and adjacent word pairs of ``text``.

    Words are split by Spark ML's regex tokenizer and paired by its n-gram
    transformer, both JVM-side; the two term arrays are then concatenated.
    """
    tok = RegexTokenizer(inputCol=text, outputCol="__words", pattern=TOKEN_GAPS, toLowercase=True)
    pairs = NGram(n=2, inputCol="__words", outputCol="__pairs")
    staged = pairs.transform(tok.transform(df))
    return staged.withColumn(out, F.concat("__words", "__pairs")).drop("__words", "__pairs")


def learn_sentiment_from_stars(
    reviews: DataFrame, cutoff: str = "2024-07-01", num_features: int = 1 << 16, reg: float = 0.02
) -> DataFrame:
    """Train on reviews dated before ``cutoff`` and score each key dated on or after it.

    Features are hashed term frequencies of words and word pairs with IDF
    weights; the classifier is a regularised logistic regression. Output:
    market, id, p_positive (probability that the text is positive). The
    feature vectors are persisted once for the optimiser's passes, so text
    parsing is not repeated per iteration.
    """
    usable = _usable(reviews)
    cut = F.to_date(F.lit(cutoff))
    train = with_text_terms(
        usable.where((F.col("day") < cut) & F.col("stars").isin(1.0, 2.0, 4.0, 5.0))
    ).select("terms", (F.col("stars") >= 4).cast("double").alias("label"))
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    train_tf = tf.transform(train).select("tf", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(train_tf)
        feats = idf.transform(train_tf).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=reg).fit(feats)
        finally:
            feats.unpersist()
    finally:
        train_tf.unpersist()
    newer = with_text_terms(usable.where(F.col("day") >= cut).groupBy(*KEY).agg(F.min("review").alias("review")))
    scored = lr.transform(idf.transform(tf.transform(newer)))
    return scored.select("market", "id", vector_to_array("probability")[1].alias("p_positive"))


def discover_topic_labels(reviews: DataFrame, k: int = 12, top_terms: int = 5, buckets: int = 1 << 13, seed: int = 11) -> DataFrame:
    """Themes of review texts: one row per theme with its size and most telling words.

    Texts are clustered on hashed words, so every word counts whatever the vocabulary's size. The
    words of a theme are then ranked by how many of its reviews hold them, times their rarity.
    Output: theme, reviews, top_terms (array), suggested_label (top two terms).
    """
    texts = review_texts(reviews).where(~is_blank(F.col("review")))
    stop = {w.lower() for language in STOP_WORD_LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(language)}
    telling = F.filter(F.split(F.lower("review"), TOKEN_GAPS), lambda w: (w != "") & ~w.isin(sorted(stop)))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=buckets)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    norm = Normalizer(inputCol="tfidf", outputCol="features")
    km = KMeans(featuresCol="features", k=k, seed=seed, maxIter=30)
    words = stage(tf.transform(texts.select(telling.alias("words"))), f"{new_run_dir(reviews.sparkSession, 'themes')}/words")
    # Not persisted here: the clustering then keeps the vectors themselves in memory, ready for each of its passes.
    feats = Pipeline(stages=[idf, norm]).fit(words).transform(words)
    themed = km.fit(feats.select("features")).transform(feats).select(F.col("prediction").cast("int").alias("theme"), F.array_distinct("words").alias("words"))
    sizes = themed.groupBy("theme").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    counts = themed.select("theme", F.explode("words").alias("word")).where("word != ''").groupBy("theme", "word").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("word").agg(F.sum("n").alias("df"))
    total = sizes.agg(F.sum("reviews").alias("total"))
    weight = F.col("n") * F.log((F.col("total") + 1) / F.col("df"))
    best = Window.partitionBy("theme").orderBy(F.desc("weight"), "word")
    ranked = counts.join(found, "word").join(F.broadcast(total)).select("theme", "word", weight.alias("weight"))
    top = (
        ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
        .groupBy("theme").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("top_terms"))
    )
    label = F.array_join(F.slice("top_terms", 1, 2), " ").alias("suggested_label")
    return sizes.join(top, "theme", "left").select("theme", "reviews", F.coalesce("top_terms", F.array().cast("array<string>")).alias("top_terms")).select("*", label)
