"""Hours in which a hashtag is used far more than is usual for it at that time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstats.sources.scratch import checkpoint

BASELINE_DAYS = 7
LEAST_SCORE = 3.0
DAY = 86_400
# The median distance from the median, times this, is the standard deviation of normal data.
NORMAL = 1.4826


def _middle(values: Column, count: int) -> Column:
    """The median of an odd number of values."""
    return F.get(F.sort_array(values), count // 2)


def unusual_hours(hourly: DataFrame, days: int = BASELINE_DAYS, least_score: float = LEAST_SCORE) -> DataFrame:
    """``window_start, hashtag, cnt, expected, score`` of hours that stand out.

    ``hourly`` has one count for each hour and hashtag that occurs; others are zero. What is
    usual is the median of the same hour on the ``days`` days before, so one earlier spike
    does not hide a new one. ``days`` must be odd. The spread is their median distance
    from it, but no less than chance alone gives such a count. Hours without a whole
    baseline since the first hour of all are left out.
    """
    counts = checkpoint(hourly.select("window_start", "hashtag", "cnt"))
    own = counts.select("window_start", "hashtag", "cnt", F.lit(None).cast("long").alias("before"))
    # Each count is sent to the hours whose baseline it belongs to, so no hashtag's history is gathered.
    later = counts.select("window_start", "hashtag", "cnt", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("later"))
    sent = later.select(F.timestamp_seconds(F.unix_seconds("window_start") + DAY * F.col("later")).alias("window_start"), "hashtag", F.lit(None).cast("long").alias("cnt"), F.col("cnt").alias("before"))
    met = own.unionByName(sent).groupBy("window_start", "hashtag").agg(F.max("cnt").alias("cnt"), F.collect_list("before").alias("before"))
    padded = F.concat("before", F.array_repeat(F.lit(0).cast("long"), F.lit(days) - F.size("before")))
    usual = met.where("cnt IS NOT NULL").withColumn("before", padded).withColumn("expected", _middle(F.col("before"), days))
    distance = _middle(F.transform("before", lambda count: F.abs(count - F.col("expected"))), days)
    spread = F.greatest(NORMAL * distance, F.sqrt("expected"), F.lit(1.0))
    first = counts.agg(F.min("window_start").alias("first"))  # one row
    complete = F.unix_seconds("window_start") >= F.unix_seconds("first") + days * DAY
    scored = usual.withColumn("score", (F.col("cnt") - F.col("expected")) / spread).where(F.col("score") >= least_score)
    return scored.join(F.broadcast(first), complete).select("window_start", "hashtag", "cnt", "expected", "score")
