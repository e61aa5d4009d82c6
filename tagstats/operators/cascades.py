"""Repost chains followed to their original post.

Every repost points to the post it repeats. Pointers are doubled: in each round a
repost that points to another repost takes over where that one points, and adds its
steps. A chain of any length is so followed in a number of rounds that grows with the
logarithm of its length. If a round brings no repost to an original, all that are left
run into loops: on a chain that ends, some repost is always near enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.sources.scratch import checkpoint


def follow_chains(posts: DataFrame, post: str = "post_id", repeats: str = "retweet_of") -> DataFrame:
    """All rows that repost something, with ``original`` and ``depth``, the steps to it.

    ``post`` is unique. An original need not be among the rows. Reposts whose chain runs
    into a loop are left out.
    """
    reposts = checkpoint(posts.where(F.col(repeats).isNotNull()).withColumns({"original": F.col(repeats), "depth": F.lit(1).cast("long")}))
    known = reposts.select(F.col(post).alias("original"), F.lit(True).alias("__open"))
    chains = checkpoint(reposts.join(known, "original", "left").withColumn("__open", F.coalesce("__open", F.lit(False))))
    left = chains.where("__open").count()
    while left:
        ahead = chains.select(F.col(post).alias("original"), F.col("original").alias("__next"), F.col("depth").alias("__more"), F.col("__open").alias("__still"))
        moved = chains.where("__open").join(ahead, "original").select(
            *posts.columns, F.col("__next").alias("original"), (F.col("depth") + F.col("__more")).alias("depth"), F.col("__still").alias("__open")
        )
        chains = checkpoint(chains.where("NOT __open").unionByName(moved))
        before, left = left, chains.where("__open").count()
        if left == before:
            break
    return chains.where("NOT __open").drop("__open")


def cascades(posts: DataFrame) -> DataFrame:
    """For each original with reposts, how many there are, how far and how late they reach,
    and by how many accounts. Columns read: post_id, retweet_of, user_id, created_at."""
    return follow_chains(posts).groupBy(F.col("original").alias("post_id")).agg(
        F.count(F.lit(1)).alias("reposts"),
        F.count_if(F.col("depth") == 1).alias("direct"),
        F.max("depth").alias("depth"),
        F.count_distinct("user_id").alias("accounts"),
        F.max("created_at").alias("last_at"),
    )
