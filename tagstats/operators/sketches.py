"""Summaries in bounded memory: the most frequent hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(occurrences: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Hashtags whose share of all rows exceeds ``support``, with estimated counts.

    One aggregation fills a mergeable sketch of ``tracked`` counters. Its estimates are
    off by a few rows in ``tracked`` at most, so hashtags from three quarters of
    ``support`` on are returned, and none below half of it.
    """
    least = 0.75 * support
    sketch = F.expr(f"approx_top_k(hashtag, {int(2 / support)}, {tracked})")
    summary = occurrences.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total"))
    found = summary.select("total", F.inline("top").alias("hashtag", "est_cnt"))
    return found.where(F.col("est_cnt") > least * F.col("total")).select("hashtag", "est_cnt")
