"""Patterns for personal data in review text, and their placeholders.

Matches are replaced in a fixed order, e-mail addresses first, then IPv4
addresses, then phone numbers, each scanning left to right and taking the
longest match; text already replaced cannot match a later pattern, and the
placeholders themselves match nothing, so redaction is idempotent. The
patterns use only syntax shared by Java and RE2 regular expressions, plus
look-arounds that Java supports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail: local part of letters, digits and . _ % + -, then @, then
# dot-joined labels of letters, digits and hyphens, the last of 2+ letters.
EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}"

# IPv4: four dot-joined groups of 1-3 digits, each at most 255, with no digit
# or dot directly before and no digit, nor a dot and a digit, directly after.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4_PATTERN = r"(?<![0-9.])" + _OCTET + r"(?:\." + _OCTET + r"){3}(?![0-9]|\.[0-9])"

# Phone: a + then a run of digits, spaces, hyphens and parentheses, cut after
# its last digit, holding 8 to 15 digits.
PHONE_PATTERN = r"\+(?:[ ()\-]*[0-9]){8,15}(?![ ()\-]*[0-9])"

EMAIL_PLACEHOLDER = "[EMAIL]"
IP_PLACEHOLDER = "[IP]"
PHONE_PLACEHOLDER = "[PHONE]"

PII_TEXT_COLUMNS = ["title", "review", "original_title"]


def redact_text(c: Column) -> Column:
    """Replace e-mails, then IPv4 addresses, then phone numbers; nulls stay null."""
    c = F.regexp_replace(c, EMAIL_PATTERN, EMAIL_PLACEHOLDER)
    c = F.regexp_replace(c, IPV4_PATTERN, IP_PLACEHOLDER)
    return F.regexp_replace(c, PHONE_PATTERN, PHONE_PLACEHOLDER)


def pii_flags(c: Column) -> tuple[Column, Column, Column]:
    """(has_email, has_ip, has_phone) for one text, each kind searched after the earlier ones."""
    no_email = F.regexp_replace(c, EMAIL_PATTERN, EMAIL_PLACEHOLDER)
    no_ip = F.regexp_replace(no_email, IPV4_PATTERN, IP_PLACEHOLDER)
    has_email = F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))
    has_ip = F.coalesce(no_email.rlike(IPV4_PATTERN), F.lit(False))
    has_phone = F.coalesce(no_ip.rlike(PHONE_PATTERN), F.lit(False))
    return has_email, has_ip, has_phone
