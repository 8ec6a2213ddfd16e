"""Personal data in review text: redaction and an audit of what is present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pii import PII_TEXT_COLUMNS, pii_flags, redact_text


def redact_pii(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace e-mails, IPv4 addresses and phone numbers in ``columns`` with placeholders.

    Same rows and columns; other text, case and white space are unchanged.
    Run it before scoring or sharing; redacting twice equals redacting once.
    """
    columns = columns or [c for c in PII_TEXT_COLUMNS if c in df.columns]
    return df.select(*[redact_text(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def pii_audit(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per market: rows, and rows whose texts hold an e-mail, a phone number or an IPv4 address."""
    columns = columns or PII_TEXT_COLUMNS
    flags = [pii_flags(F.col(c)) for c in columns]
    any_email = F.lit(False)
    any_ip = F.lit(False)
    any_phone = F.lit(False)
    for e, i, p in flags:
        any_email, any_ip, any_phone = any_email | e, any_ip | i, any_phone | p
    return reviews.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(any_email, 1)).cast("bigint").alias("with_email"),
        F.count(F.when(any_phone, 1)).cast("bigint").alias("with_phone"),
        F.count(F.when(any_ip, 1)).cast("bigint").alias("with_ip"),
    )
