"""Jobs that add input files to a stored table which survives the job.

Files that an earlier run added are left out before anything is decoded. All new
files are reduced in one grouped pass, and only their changes are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.operators import cleaning
from tagstats.operators.decode import decode_lines
from tagstats.sources import text
from tagstats.sources.committed import CommittedTable, Layout
from tagstats.sources.scratch import checkpoint, scratch_path
from tagstats.sources.tables import TAG_COUNTS, TWEET_LINES, read_table

CLEANED_POSTS = Layout("hashtags array<string>, text string, lang string, cnt long, first_file string", {"cnt": "sum", "first_file": "min"})
RUNNING_COUNTS = Layout("hashtag string, cnt long, batches long, last_file string", {"cnt": "sum", "batches": "sum", "last_file": "max"})
QUARANTINED = Layout("file_name string, line_no long, value string, received_at timestamp, error string")


def upsert_cleaned_posts_into(spark: SparkSession, tables_dir: str, table_root: str) -> DataFrame:
    """Add the distinct cleaned posts of new capture files to the table at ``table_root``.
    Invalid lines are skipped and added to the table at ``table_root/quarantine``."""
    table = CommittedTable(spark, table_root, CLEANED_POSTS)
    held = CommittedTable(spark, f"{table_root.rstrip('/')}/quarantine", QUARANTINED)
    # The quarantine grows first, so a file that the posts have is in both.
    new = table.not_applied(read_table(spark, tables_dir, TWEET_LINES), "file_name")
    decoded = checkpoint(decode_lines(new).withColumn("value", F.when(F.col("error").isNotNull(), F.col("value"))))
    unchecked = held.not_applied(decoded, "file_name")
    held.add(unchecked.where(F.col("error").isNotNull()), unchecked.select("file_name").distinct())
    lines = table.not_applied(decoded, "file_name")
    posts = cleaning.clean_posts(lines.where(F.col("error").isNull())).groupBy("hashtags", "text", "lang")
    table.add(posts.agg(F.count(F.lit(1)).alias("cnt"), F.min("file_name").alias("first_file")), lines.select("file_name").distinct())
    return table.current()


def upsert_cleaned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned posts with counts and first file."""
    return upsert_cleaned_posts_into(spark, tables_dir, scratch_path(spark, "cleaned-posts"))


def upsert_running_counts_into(spark: SparkSession, tables_dir: str, table_root: str) -> DataFrame:
    """Add the accepted counts of new count files to the running totals at ``table_root``."""
    table = CommittedTable(spark, table_root, RUNNING_COUNTS)
    lines = table.not_applied(read_table(spark, tables_dir, TAG_COUNTS), "file_name")
    per_file = text.parse_count_lines(lines).where("NOT rejected").groupBy("hashtag", "file_name").agg(F.sum("cnt").alias("cnt"))
    totals = per_file.groupBy("hashtag").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("batches"), F.max("file_name").alias("last_file")
    )
    table.add(totals, lines.select("file_name").distinct())
    return table.current()


def upsert_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per hashtag over all count files."""
    return upsert_running_counts_into(spark, tables_dir, scratch_path(spark, "running-counts"))
