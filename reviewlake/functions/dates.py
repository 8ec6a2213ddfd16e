"""Review date handling.

Review times are stored as text ``yyyy-MM-ddTHH:mm:ss`` with no zone. A date
is *parsable* when it is exactly year-month-dayThour:minute:second with a
four-digit year, the other fields one or two digits, no zone and no fraction,
and names a valid calendar time. Anything else (a ``Z`` suffix, milliseconds,
a bare date, empty text) is not a date for filtering or grouping purposes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a parsable review time; the parser below checks the calendar.
REVIEW_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
REVIEW_TIME_PATTERN = "yyyy-M-d'T'H:m:s"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_review_time(c: str | Column) -> Column:
    """Timestamp of a parsable review time, else null. Never raises."""
    c = _col(c)
    return F.when(
        c.rlike(REVIEW_TIME_SHAPE),
        F.try_to_timestamp(c, F.lit(REVIEW_TIME_PATTERN)),
    )


def review_day(c: str | Column) -> Column:
    """Calendar date of a parsable review time (local, no zone shift), else null."""
    return F.to_date(parse_review_time(c))


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """ISO-8601 week-numbering year: 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")
