"""Event-time series of hashtag counts: per UTC day and per UTC hour.

Buckets come from epoch seconds, so they do not depend on the session time
zone, and a post counts in the bucket it was written in however late it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstats.functions.parsing import utc_day, utc_hour_start
from tagstats.operators import counting, ranking
from tagstats.sources.scratch import checkpoint


def with_event_time(cleaned: DataFrame) -> DataFrame:
    """Cleaned posts that have a readable ``created_at``."""
    return cleaned.where(F.col("created_at").isNotNull())


def daily_counts(timed: DataFrame) -> DataFrame:
    tags = timed.select(utc_day(F.col("created_at")).alias("day"), F.get("hashtags", 0).alias("hashtag"))
    return counting.count_by(tags, "day", "hashtag")


def hourly_counts(timed: DataFrame) -> DataFrame:
    tags = timed.select(utc_hour_start(F.col("created_at")).alias("window_start"), F.get("hashtags", 0).alias("hashtag"))
    return counting.count_by(tags, "window_start", "hashtag")


def rolling_counts(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Counts per hashtag of every ``hours``-long window that ends at a whole hour.
    Each hour's count, not each post, goes to the windows that hold it."""
    later = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("later")
    spread = hourly.select("window_start", "hashtag", "cnt", later)
    end = F.timestamp_seconds(F.unix_seconds("window_start") + 3600 * F.col("later"))
    return spread.groupBy(end.alias("window_end"), "hashtag").agg(F.sum("cnt").alias("cnt"))


def top_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    top = ranking.top_k_per_group(daily, ["day"], ranking.rank_order(), k)
    return top.select("day", "hashtag", "cnt", "rank")


def rising(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day after the first day present, the k hashtags whose count grew most
    over the day before (a missing day counts 0), growth > 0 only. The daily counts
    are read three times, so they are computed once and stored."""
    daily = checkpoint(daily)
    first_day = daily.agg(F.min("day")).scalar()
    prev = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("cnt").alias("prev_cnt"))
    joined = (
        daily.where(F.col("day") > first_day)
        .join(prev, ["day", "hashtag"], "left")
        .select("day", "hashtag", "cnt", F.coalesce("prev_cnt", F.lit(0).cast("bigint")).alias("prev_cnt"))
        .withColumn("growth", F.col("cnt") - F.col("prev_cnt"))
        .where(F.col("growth") > 0)
    )
    order = [F.col("growth").desc(), F.col("hashtag").desc()]
    top = ranking.top_k_per_group(joined, ["day"], order, k)
    return top.select("day", "hashtag", "cnt", "prev_cnt", "growth", "rank")


def first_last_seen(timed: DataFrame) -> DataFrame:
    tags = timed.select(F.get("hashtags", 0).alias("hashtag"), "created_at")
    return tags.groupBy("hashtag").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("posts"),
    )


def bursts(hourly: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Bursts of each hashtag's use: runs of active hours separated by more
    than ``gap_hours`` quiet hours.

    Works on hourly counts, not posts, so a hashtag's ordered rows are bounded
    by the hours in the capture however many posts it has.
    """
    by_tag = Window.partitionBy("hashtag").orderBy("window_start")
    gap = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(by_tag))
    starts = hourly.withColumn("__new", F.when(gap.isNull() | (gap > gap_hours * 3600), 1).otherwise(0))
    numbered = starts.withColumn("burst", F.sum("__new").over(by_tag.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("hashtag", "burst").agg(
        F.min("window_start").alias("burst_start"),
        (F.max("window_start") + F.expr("INTERVAL 1 HOUR")).alias("burst_end"),
        F.count(F.lit(1)).alias("active_hours"),
        F.sum("cnt").alias("posts"),
        F.max("cnt").alias("peak_hour_posts"),
    ).select("hashtag", F.col("burst").cast("int").alias("burst"), "burst_start", "burst_end", "active_hours", "posts", "peak_hour_posts")
