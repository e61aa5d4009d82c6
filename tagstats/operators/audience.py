"""Who is behind a hashtag: distinct accounts, exact and estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimate: three standard
# deviations stay under 5%.
DISTINCT_RSD = 0.01
# Stored summaries of accounts have 2**14 registers: a standard deviation of 0.8%.
SKETCH_BITS = 14


def distinct_users(tagged: DataFrame) -> DataFrame:
    """Per hashtag: posts, distinct user ids, and the most posts by one user.

    Counts per (hashtag, user) are taken first with map-side combining, so one
    account writing a large share of posts is pre-summed in every task.
    """
    per_user = tagged.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hashtag").agg(
        F.sum("n").alias("posts"),
        F.count("user_id").alias("users"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("top_user_posts"),
    )


def estimated_users(tagged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per hashtag: exact posts and a HyperLogLog++ estimate of distinct users."""
    return tagged.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id", rsd).alias("est_users"),
    )


def estimated_distinct(df: DataFrame, group: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(name))


def busiest_account_share(tagged_daily: DataFrame) -> DataFrame:
    """Per (day, hashtag): posts, distinct accounts, and the share of posts
    written by the busiest account (ties to the smaller user id).
    ``tagged_daily`` holds day, hashtag and user_id; posts without a user id
    count in ``posts`` only."""
    per_user = tagged_daily.groupBy("day", "hashtag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("user_id").isNotNull(), F.struct(F.col("n"), (-F.col("user_id")).alias("neg")))
    grouped = per_user.groupBy("day", "hashtag").agg(
        F.sum("n").alias("posts"),
        F.count("user_id").alias("users"),
        F.max(known).alias("top"),
    )
    return grouped.select(
        "day", "hashtag", "posts", "users",
        (-F.col("top.neg")).alias("top_user_id"),
        F.col("top.n").alias("top_user_posts"),
        (F.col("top.n") / F.col("posts")).alias("top_user_share"),
    )


def daily_account_sketches(posts: DataFrame) -> DataFrame:
    """Per day and hashtag, a summary of its accounts that can be merged with others.
    ``posts`` has ``day``, ``hashtag`` and ``user_id``."""
    return posts.groupBy("day", "hashtag").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("accounts"))


def reach(sketches: DataFrame, *groups: str) -> DataFrame:
    """The estimated number of different accounts in all summaries of each group."""
    merged = sketches.groupBy(*groups).agg(F.hll_union_agg("accounts").alias("accounts"))
    return merged.select(*groups, F.hll_sketch_estimate("accounts").alias("est_accounts"))


def reach_in_spans(sketches: DataFrame, days: int) -> DataFrame:
    """Per hashtag, its reach in every span of ``days`` days that has a post, from stored
    daily summaries alone. Spans may begin before the first day and end after the last."""
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spans = reach(sketches.select("hashtag", "accounts", ends.alias("last_day")), "last_day", "hashtag")
    return spans.select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day", "hashtag", "est_accounts")
