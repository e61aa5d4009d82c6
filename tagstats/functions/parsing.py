"""Parsing of counts and post timestamps, plus time bucketing.

Every expression here is independent of the session time zone: instants are
turned into UTC days and hours through epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count: base-10 digits with an optional sign, optionally padded with spaces.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# Post creation time as captured, e.g. "Sun Mar 01 00:04:02 +0000 2026", after
# the line has been lower-cased. The weekday is checked for shape only.
CREATED_AT_PATTERN = r"^[a-z]{3} ([a-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_integer(text: Column) -> Column:
    """BIGINT of a strictly formatted decimal integer, else null."""
    return F.when(
        F.regexp_like(text, F.lit(INTEGER_PATTERN)),
        F.trim(text).try_cast("bigint"),
    )


def parse_created_at(text: Column) -> Column:
    """Instant of a capture timestamp string, null when missing or unreadable.

    Month names match in any letter case, so the string may come from a
    lower-cased line.
    """
    body = F.regexp_extract(F.lower(text), CREATED_AT_PATTERN, 1)
    return F.when(body != F.lit(""), F.try_to_timestamp(body, F.lit(CREATED_AT_FORMAT)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def whole_seconds(ts: Column) -> Column:
    """Instant truncated to whole seconds (towards the past)."""
    return F.timestamp_seconds(F.unix_seconds(ts))
