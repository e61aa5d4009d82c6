"""Queries over posts landed with a declared schema (``tweets``).

Re-captures of a post repeat its ``post_id`` with a later ``ingested_at``;
the latest capture is the post's current version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstats.functions.parsing import utc_day
from tagstats.operators import audience, cascades, counting, hashtag_sets, keywords, ranking, rhythm, versions
from tagstats.sources.scratch import checkpoint, scratch_path
from tagstats.sources.tables import TWEETS, read_table

POST_COLUMNS = [
    "post_id", "created_at", "user_id", "screen_name", "text", "lang", "entities",
    "retweet_of", "retweet_count", "source", "ingested_at",
]


def typed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TWEETS)


def latest_versions(posts: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """One row per post id with ``columns`` of the capture with the greatest ``ingested_at``.
    Aggregated per id with map-side combining, so no id's captures are gathered."""
    cols = [c for c in columns if c != "post_id"]
    latest = posts.groupBy("post_id").agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("__latest"))
    return latest.select("post_id", *[F.col(f"__latest.{c}").alias(c) for c in cols])


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent capture of every post."""
    return latest_versions(typed_posts(spark, tables_dir))


def latest_columns(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``post_id`` and ``columns`` of every post's most recent capture; no others are read."""
    return latest_versions(typed_posts(spark, tables_dir), columns)


def first_tag(entities: Column | None = None) -> Column:
    """First hashtag text of a typed post, lower-cased (null when absent)."""
    entities = entities if entities is not None else F.col("entities")
    return F.lower(F.get(entities.getField("hashtags"), 0).getField("text"))


def qualifying(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Typed posts with hashtags, a non-empty text and the language (any case)."""
    return posts.where(
        (F.size(F.col("entities.hashtags")) > 0)
        & (F.col("text") != F.lit(""))
        & (F.lower("lang") == F.lit(lang))
    )


def tagged_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``post_id, hashtag, text`` and ``columns`` of the qualifying posts with a leading hashtag."""
    read = dict.fromkeys(["text", "lang", "entities", *columns])
    posts = qualifying(latest_columns(spark, tables_dir, *read))
    return posts.select("post_id", first_tag().alias("hashtag"), "text", *columns).where(F.col("hashtag").isNotNull())


def trending_typed_posts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Trending over the current version of every typed post."""
    posts = qualifying(latest_columns(spark, tables_dir, "text", "lang", "entities"))
    tags = posts.select(first_tag().alias("hashtag")).where(F.col("hashtag").isNotNull())
    return ranking.top_n(counting.count_by_hashtag(tags), n)


def trending_top_posts(spark: SparkSession, tables_dir: str, n: int = 10, m: int = 3) -> DataFrame:
    """The m most reposted posts of each of the n trending hashtags."""
    tagged = checkpoint(tagged_posts(spark, tables_dir, "user_id", "retweet_count"))
    top = ranking.top_n(counting.count_by_hashtag(tagged), n)
    order = F.row_number().over(Window.orderBy(*ranking.rank_order()))  # over n rows
    ranked = top.select("hashtag", order.alias("hashtag_rank"))
    most = [F.desc("retweet_count"), F.desc("post_id")]
    best = ranking.top_k_per_group(tagged.join(ranked, "hashtag"), ["hashtag"], most, m, rank="post_rank", tie_key="post_id")
    return best.select("hashtag", "hashtag_rank", "post_rank", "post_id", "user_id", "text", "retweet_count")


def account_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each account leads a post with each hashtag, and when."""
    posts = latest_columns(spark, tables_dir, "user_id", "entities", "created_at").select("user_id", first_tag().alias("hashtag"), "created_at")
    return posts.where(F.col("hashtag").isNotNull()).groupBy("user_id", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far, how deep and through how many accounts each reposted post spread."""
    return cascades.cascades(latest_columns(spark, tables_dir, "retweet_of", "user_id", "created_at"))


def hashtag_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that set each hashtag's posts apart, to tell what a trend is about."""
    return keywords.hashtag_words(tagged_posts(spark, tables_dir), k)


def post_state_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each reposted post said, and how far it had spread, when it was reposted."""
    reposts = latest_columns(spark, tables_dir, "retweet_of", "created_at").where(F.col("retweet_of").isNotNull())
    requests = reposts.select(F.col("post_id").alias("repost_id"), F.col("retweet_of").alias("post_id"), F.col("created_at").alias("at"))
    captures = typed_posts(spark, tables_dir).select("post_id", F.col("ingested_at").alias("captured_at"), "text", "retweet_count")
    return versions.as_of(requests, captures, "post_id", "at", "captured_at")


def hashtag_reach_for_days(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The estimated number of accounts behind each hashtag in every span of ``days`` days,
    answered from stored daily summaries."""
    posts = tagged_posts(spark, tables_dir, "user_id", "created_at")
    path = scratch_path(spark, "daily-accounts")
    audience.daily_account_sketches(posts.withColumn("day", utc_day(F.col("created_at")))).write.parquet(path)
    return audience.reach_in_spans(spark.read.parquet(path), days)


def frequent_hashtag_sets(spark: SparkSession, tables_dir: str, one_in: int = 5000) -> DataFrame:
    """The groups of three or more hashtags that at least two posts, and one in ``one_in``,
    have in common, such as the fixed hashtag lists of campaigns."""
    posts = qualifying(latest_columns(spark, tables_dir, "text", "lang", "entities"))
    texts = F.transform("entities.hashtags", lambda tag: F.lower(tag.getField("text")))
    posts = checkpoint(posts.select(F.filter(texts, lambda tag: tag.isNotNull()).alias("hashtags")))
    return hashtag_sets.complete_sets(posts, max(2, -(-posts.count() // one_in)))


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rhythm and habits of every account, by which automated ones stand out."""
    posts = checkpoint(latest_columns(spark, tables_dir, "created_at", "user_id", "screen_name", "retweet_of", "entities", "ingested_at"))
    name = F.when(F.col("screen_name").isNotNull(), F.struct("ingested_at", "post_id", "screen_name"))
    hour = F.pmod(F.floor(F.unix_seconds("created_at") / 3600), F.lit(24))
    habits = posts.groupBy("user_id").agg(
        F.max(name).alias("name"),
        F.count(F.lit(1)).alias("posts"),
        F.count("retweet_of").alias("reposts"),
        F.count_distinct(utc_day(F.col("created_at"))).alias("days"),
        F.size(F.collect_set(hour)).cast("long").alias("day_hours"),
    )
    gaps = rhythm.median_and_greatest(rhythm.neighbour_gaps(posts, "user_id", "created_at"), "user_id", "gap")
    tags = counting.count_by(posts.select("user_id", first_tag().alias("hashtag")).where(F.col("hashtag").isNotNull()), "user_id", "hashtag")
    top = tags.groupBy("user_id").agg(F.max(F.struct("cnt", "hashtag")).alias("top"))
    return habits.join(gaps, "user_id", "left").join(top, "user_id", "left").select(
        "user_id", F.col("name.screen_name").alias("screen_name"), "posts", "reposts", "days", "day_hours",
        (F.col("median") / 1e6).alias("median_gap_s"), (F.col("greatest") / 1e6).alias("longest_gap_s"),
        F.col("top.hashtag").alias("top_hashtag"), F.coalesce("top.cnt", F.lit(0).cast("long")).alias("top_hashtag_posts"),
    )


# DuckDB SQL stating the latest capture of every post, used as a test oracle.
LATEST_POST_VERSIONS_SQL = """
SELECT post_id, created_at, user_id, screen_name, text, lang, entities,
       retweet_of, retweet_count, source, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) AS r FROM tweets
) WHERE r = 1
"""
