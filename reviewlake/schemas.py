"""Declared schemas and column orders of every table the jobs touch.

Schemas are never inferred: empty or all-null batches keep their types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields a fetched review record carries, in stored order.
REVIEW_FIELDS = [
    "id",
    "title",
    "review",
    "original_title",
    "stars",
    "iso",
    "version",
    "date",
    "deleted",
    "has_response",
    "product",
    "product_id",
    "store",
]

# Stored reviews: the record fields plus the market whose table holds the row.
REVIEW_COLUMNS = ["id", "market"] + REVIEW_FIELDS[1:]

# Columns a merge overwrites on a matching (market, id).
REVIEW_VALUE_COLUMNS = REVIEW_FIELDS[1:]

KEY = ["market", "id"]

_REVIEW_TYPES = {
    "id": T.StringType(),
    "market": T.StringType(),
    "title": T.StringType(),
    "review": T.StringType(),
    "original_title": T.StringType(),
    "stars": T.DoubleType(),
    "iso": T.StringType(),
    "version": T.StringType(),
    "date": T.StringType(),
    "deleted": T.BooleanType(),
    "has_response": T.BooleanType(),
    "product": T.LongType(),
    "product_id": T.StringType(),
    "store": T.StringType(),
}

REVIEWS_SCHEMA = T.StructType([T.StructField(c, _REVIEW_TYPES[c], True) for c in REVIEW_COLUMNS])

# One landed response of the paginated review service.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.StringType(), True),
        T.StructField("market", T.StringType(), True),
        T.StructField("products", T.StringType(), True),
        T.StructField("start", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
    ]
)

SENTIMENT_COLUMNS = ["id", "market", "sentiment_score", "sentiment_magnitude"]
SENTIMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("market", T.StringType(), True),
        T.StructField("sentiment_score", T.DoubleType(), True),
        T.StructField("sentiment_magnitude", T.DoubleType(), True),
    ]
)

SENTIMENT_STAGED_SCHEMA = T.StructType(
    SENTIMENT_SCHEMA.fields
    + [
        T.StructField("error", T.StringType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
    ]
)

TOPIC_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("market", T.StringType(), True),
        T.StructField("topic_table", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
    ]
)

# Topic columns of the stored wide topic tables, in stored order.
NEEDS_COLUMNS = [
    "payment_method",
    "add_credit",
    "wallet",
    "loyalty_points",
    "collect_points",
    "add_money",
    "customer_service",
    "app_upgrade",
    "load_money",
    "collect_stars",
    "app_update",
    "password_change",
    "password_reset",
]
COMPLAINTS_COLUMNS = ["payment", "login", "order", "scan", "reward", "registration"]
TOPIC_COLUMNS = NEEDS_COLUMNS + COMPLAINTS_COLUMNS


def topic_table_schema(columns: list[str]) -> T.StructType:
    """Schema of a wide topic table: key columns, then one double per label column."""
    return T.StructType(
        [T.StructField("id", T.StringType(), True), T.StructField("market", T.StringType(), True)]
        + [T.StructField(c, T.DoubleType(), True) for c in columns]
    )


NEEDS_SCHEMA = topic_table_schema(NEEDS_COLUMNS)
COMPLAINTS_SCHEMA = topic_table_schema(COMPLAINTS_COLUMNS)

MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("country_merge", T.StringType(), True),
        T.StructField("country_short_replica", T.StringType(), True),
        T.StructField("country_short", T.StringType(), True),
    ]
)

TOPIC_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType(), True),
        T.StructField("topic_table", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
    ]
)

# The one big table: review fields, sentiment (magnitude first), then all topics.
OBT_COLUMNS = (
    ["country", "review", "id", "date", "store", "title", "stars", "version"]
    + ["sentiment_magnitude", "sentiment_score"]
    + TOPIC_COLUMNS
)

OBT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in ("stars", "sentiment_magnitude", "sentiment_score", *TOPIC_COLUMNS) else T.StringType(), True)
        for c in OBT_COLUMNS
    ]
)

TABLE_SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "review_pages": PAGES_SCHEMA,
    "sentiment": SENTIMENT_SCHEMA,
    "sentiment_staged": SENTIMENT_STAGED_SCHEMA,
    "topic_scores": TOPIC_SCORES_SCHEMA,
    "needs": NEEDS_SCHEMA,
    "complaints": COMPLAINTS_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "topic_labels": TOPIC_LABELS_SCHEMA,
    "obt": OBT_SCHEMA,
}
