"""Counting and summing per key.

Aggregations run as partial (map-side) plus final hash aggregates, so a key
that holds a large share of all rows (a campaign hashtag) is pre-summed in
every task before the shuffle and never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.operators.cleaning import first_hashtag


def leading_hashtags(cleaned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per cleaned post: its first hashtag (the unit the jobs count)."""
    return cleaned.select(*(keys or []), first_hashtag().alias("hashtag"))


def all_hashtags(cleaned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence; a tag repeated in a post appears twice."""
    return cleaned.select(*(keys or []), F.explode("hashtags").alias("hashtag"))


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_hashtag(tags: DataFrame) -> DataFrame:
    return count_by(tags, "hashtag")


def sum_by_key(pairs: DataFrame, key: str = "hashtag", value: str = "cnt") -> DataFrame:
    """Sum of a 64-bit weight per key; merges partial counts."""
    return pairs.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def dedup_with_count(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned posts (hashtags, text, lang) with how many times each occurs.
    Tag order and repeats are part of a post's identity."""
    return count_by(cleaned, "hashtags", "text", "lang")
