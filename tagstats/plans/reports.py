"""The daily trend report, written as one file for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstats.functions.parsing import utc_day
from tagstats.operators import ranking
from tagstats.plans.typed import tagged_posts
from tagstats.sources.scratch import checkpoint, scratch_path


def trend_report(posts: DataFrame, n: int = 10) -> DataFrame:
    """Each day's ``n`` leading hashtags with their place the day before, the days they
    have been leading in a row, their accounts and their most reposted post.

    ``posts`` has ``day, hashtag, post_id, user_id, text, retweet_count``. A day's rows
    depend on that day and earlier ones only.
    """
    counts = checkpoint(posts.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max_by(F.struct("post_id", "text"), F.struct("retweet_count", "post_id")).alias("best"),
    ))
    top = checkpoint(ranking.top_k_per_group(counts, ["day"], ranking.rank_order("posts"), n))
    # A place the day before is one more than the number of hashtags that were ahead of it, so only the few asked for are compared.
    before = counts.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("posts").alias("had"))
    asked = top.select("day", "hashtag").join(before, ["day", "hashtag"])
    others = before.select("day", F.col("hashtag").alias("other"), F.col("had").alias("other_had"))
    ahead = (F.col("other_had") > F.col("had")) | ((F.col("other_had") == F.col("had")) & (F.col("other") > F.col("hashtag")))
    places = asked.join(others, "day").groupBy("day", "hashtag").agg((F.count_if(ahead) + 1).cast("int").alias("prev_rank"))
    # Days in a row have the same distance from their number among the hashtag's leading days.
    number = F.row_number().over(Window.partitionBy("hashtag").orderBy("day"))
    runs = top.select("day", "hashtag", F.date_sub("day", number).alias("run"))
    running = runs.select("day", "hashtag", F.row_number().over(Window.partitionBy("hashtag", "run").orderBy("day")).alias("days_running"))
    accounts = posts.join(top.select("day", "hashtag"), ["day", "hashtag"]).groupBy("day", "hashtag").agg(F.count_distinct("user_id").alias("accounts"))
    joined = top.join(places, ["day", "hashtag"], "left").join(running, ["day", "hashtag"]).join(accounts, ["day", "hashtag"])
    return joined.select(
        "day", "rank", "hashtag", "posts", "prev_rank", "days_running", "accounts", F.col("best.post_id").alias("top_post_id"), F.col("best.text").alias("top_text")
    )


def write_reports(report: DataFrame, output: str) -> None:
    """One file for each day, in rank order, in place of all earlier reports."""
    report.repartition("day").sortWithinPartitions("day", "rank").write.mode("overwrite").partitionBy("day").parquet(output)


def daily_trend_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The written reports of all days."""
    posts = checkpoint(tagged_posts(spark, tables_dir, "created_at", "user_id", "retweet_count").withColumn("day", utc_day(F.col("created_at"))))
    report, output = trend_report(posts, n), scratch_path(spark, "daily-reports")
    write_reports(report, output)
    return spark.read.schema(report.schema).parquet(output).select(*report.columns)
