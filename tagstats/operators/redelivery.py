"""Re-delivered lines: keep each post id once, at its earliest arrival.

The earliest arrival is the least (received_at, file_name, line_no); taking
the minimum of that struct per id is an ordinary aggregation with map-side
combining, so no id's copies are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["received_at", "file_name", "line_no"]


def first_arrivals(posts: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per integer post id: the earliest arrival, the carried columns of that
    line, and ``copies`` (how many lines hold the id)."""
    carry = carry or []
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL + carry])).alias("__first")
    grouped = posts.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select("post_id", *[F.col(f"__first.{c}").alias(c) for c in ARRIVAL + carry], "copies")


def hashtags_once_per_post(posts: DataFrame) -> DataFrame:
    """Counts per ``hashtag`` where a post id counts once, with its earliest arrival's
    hashtag. Posts without an id all count, summed per hashtag in the same aggregation."""
    anonymous = F.when(F.col("post_id").isNull(), F.col("hashtag")).alias("__anonymous")
    first = F.min(F.struct(*ARRIVAL, "hashtag"))["hashtag"].alias("hashtag")
    once = posts.groupBy("post_id", anonymous).agg(first, F.count(F.lit(1)).alias("__lines"))
    cnt = F.when(F.col("post_id").isNull(), F.col("__lines")).otherwise(F.lit(1)).alias("cnt")
    return once.select("hashtag", cnt).groupBy("hashtag").agg(F.sum("cnt").alias("cnt"))
