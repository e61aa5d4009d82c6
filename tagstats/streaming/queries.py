"""Streaming jobs run over the stored tables read as file streams.

Each function runs its stream until the available input is consumed
(``availableNow``), in a fresh folder under the session's checkpoint folder,
and returns the job's resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.operators import ranking
from tagstats.schemas import TWEET_LINES_SCHEMA, TWEETS_SCHEMA
from tagstats.sources.committed import CommittedTable
from tagstats.sources.scratch import scratch_path
from tagstats.sources.tables import TWEET_LINES, TWEETS, table_path
from tagstats.streaming import jobs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.file_stream(spark, table_path(tables_dir, TWEET_LINES), TWEET_LINES_SCHEMA)


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(scratch_path(spark, name))


def stream_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running leading-hashtag counts after the stream has caught up."""
    paths = _paths(spark, "stream-hashtag-counts")
    jobs.hashtag_counts_stream(_lines(spark, tables_dir), paths)
    return ranking.sort_by_key(CommittedTable(spark, paths.table("counts"), jobs.COUNTS).current())


def stream_trending_top(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The published top n after the stream has caught up."""
    paths = _paths(spark, "stream-trending-top")
    jobs.hashtag_counts_stream(_lines(spark, tables_dir), paths, publish_top=n)
    published = CommittedTable(spark, paths.table("top"), jobs.TOP).current()
    return ranking.sort_by_count(published)


def stream_quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine folder's content after the stream has caught up."""
    paths = _paths(spark, "stream-quarantine")
    jobs.quarantine_stream(_lines(spark, tables_dir), paths)
    schema = "file_name string, line_no bigint, value string, received_at timestamp, error string"
    return spark.read.schema(schema).parquet(paths.quarantine)


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time counts, late lines included."""
    paths = _paths(spark, "stream-hourly")
    jobs.hourly_counts_stream(_lines(spark, tables_dir), paths)
    return CommittedTable(spark, paths.table("hourly"), jobs.HOURLY).current()


def stream_hourly_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of the windows closed by the two-hour watermark."""
    paths = _paths(spark, "stream-hourly-watermarked")
    jobs.watermarked_hourly_stream(_lines(spark, tables_dir), paths)
    return spark.read.schema(jobs.HOURLY_SCHEMA).parquet(paths.table("hourly"))


def stream_distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post id once, as emitted by the stream."""
    paths = _paths(spark, "stream-distinct-posts")
    jobs.distinct_posts_stream(_lines(spark, tables_dir), paths)
    posts = CommittedTable(spark, paths.table("posts"), jobs.FIRST_SEEN).current()
    return posts.select("post_id", "file_name", "line_no")


def stream_clean_posts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct cleaned posts table maintained by the stream."""
    paths = _paths(spark, "stream-clean-posts")
    jobs.clean_posts_upsert_stream(_lines(spark, tables_dir), paths)
    return CommittedTable(spark, paths.table("posts"), jobs.CLEANED).current()


def stream_typed_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-hashtag counts over the typed posts stream, each post once."""
    paths = _paths(spark, "stream-typed-counts")
    posts = jobs.file_stream(spark, table_path(tables_dir, TWEETS), TWEETS_SCHEMA)
    jobs.typed_counts_stream(posts, paths)
    counts = CommittedTable(spark, paths.table("counts"), jobs.COUNTS).current()
    return counts.where(F.col("cnt") > 0)


def stream_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lateness report per day of posting, maintained over the capture stream."""
    paths = _paths(spark, "stream-late-arrivals")
    jobs.late_arrival_stream(_lines(spark, tables_dir), paths)
    return CommittedTable(spark, paths.table("late"), jobs.LATE).current()
