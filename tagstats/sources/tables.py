"""The project's input tables, stored as Parquet under one folder.

``tweet_lines``: raw capture, one row per line (file_name, line_no,
received_at, value). ``tweets``: posts landed with a declared schema.
``cleaned_lines``: earlier cleaning output, ``JSON<TAB>count`` per row.
``tag_counts``: earlier counting output, ``hashtag<TAB>count`` per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEET_LINES = "tweet_lines"
TWEETS = "tweets"
CLEANED_LINES = "cleaned_lines"
TAG_COUNTS = "tag_counts"

READ_PARTITIONS = "spark.tagstats.readPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, split as its files are.

    A table of few, large row groups is read by as few tasks. A session can ask for
    more with :data:`READ_PARTITIONS`, at the price of a shuffle of the rows as read.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
