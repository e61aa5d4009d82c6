"""Sets of hashtags that many posts have in common.

Only complete sets are built: those that no further hashtag shares all posts with. A
list of thirty hashtags pasted into many posts is so found as one set, not as its
thousand million parts. A complete set grows by one hashtag, and by all others that its
remaining posts share. To reach each set in one way only, it grows by hashtags in
ascending order, and a step that brings in an earlier hashtag is left to the way that
begins with that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.sources.scratch import checkpoint

SET = "array<string>"


def complete_sets(posts: DataFrame, least_posts: int, least_size: int = 3) -> DataFrame:
    """``hashtags, posts``: every complete set of at least ``least_size`` hashtags that at
    least ``least_posts`` posts have. ``posts`` has an array ``hashtags`` without nulls.

    Every round extends all sets of the round before by one step, so there are no more
    rounds than a post has hashtags. Posts with the same hashtags are one row, and all
    counts are summed within tasks first.
    """
    tags = F.array_sort(F.array_distinct("hashtags")).alias("rest")
    rows = posts.select(tags).groupBy("rest").agg(F.count(F.lit(1)).alias("posts"))
    # held: a set; last: the hashtag it grew by; rest: what else a post that has the set has.
    open_rows = checkpoint(rows.select(F.array().cast(SET).alias("held"), F.lit(None).cast("string").alias("last"), "rest", "posts"))
    found = open_rows.select(F.col("held").alias("hashtags"), "posts").limit(0)
    while not open_rows.isEmpty():
        later = F.filter("rest", lambda tag: F.col("last").isNull() | (tag > F.col("last")))
        steps = open_rows.select("held", F.explode(later).alias("tag"), "rest", "posts")
        shared = steps.select("held", "tag", F.explode("rest").alias("other"), "posts").groupBy("held", "tag", "other").agg(F.sum("posts").alias("posts"))
        shared = checkpoint(shared.where(F.col("posts") >= least_posts))
        in_all = shared.join(shared.where("tag = other").select("held", "tag", "posts"), ["held", "tag", "posts"])
        grown = in_all.groupBy("held", "tag", "posts").agg(F.collect_list("other").alias("more")).where(F.array_min("more") == F.col("tag"))
        grown = checkpoint(grown.withColumn("hashtags", F.array_sort(F.concat("held", "more"))))
        found = found.unionByName(grown.where(F.size("hashtags") >= least_size).select("hashtags", "posts"))
        left = steps.join(grown.select("held", "tag", "more", "hashtags"), ["held", "tag"]).select(
            F.col("hashtags").alias("held"), F.col("tag").alias("last"), F.array_except("rest", "more").alias("rest"), "posts"
        )
        open_rows = checkpoint(left.where(F.exists("rest", lambda tag: tag > F.col("last"))))
    return found
