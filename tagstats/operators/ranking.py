"""Ordering, top-k and full rankings.

The ranking order is count descending, then key descending by code points
(Spark compares strings by UTF-8 bytes, which is code-point order). It is a
total order whenever the key is unique, so results do not depend on arrival
order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstats.sources.scratch import checkpoint

# Buckets a group is split into before its per-group top-k.
TOP_K_SALT_BUCKETS = 32


def rank_order(value: str = "cnt", key: str = "hashtag", ascending: bool = False) -> list[Column]:
    if ascending:
        return [F.col(value).asc(), F.col(key).asc()]
    return [F.col(value).desc(), F.col(key).desc()]


def sort_by_key(counts: DataFrame, key: str = "hashtag") -> DataFrame:
    """Order rows by key, ascending by code points."""
    return counts.orderBy(F.col(key).asc())


def sort_by_count(counts: DataFrame, ascending: bool = False, value: str = "cnt", key: str = "hashtag") -> DataFrame:
    """Order all rows by count (highest first by default), ties by key."""
    return counts.orderBy(*rank_order(value, key, ascending))


def distinct_count_pairs(counts: DataFrame, key: str = "hashtag", value: str = "cnt") -> DataFrame:
    """Drop repeated (key, count) rows; different counts of one key stay apart."""
    return counts.select(key, value).dropDuplicates([key, value])


def _check_n(n: int) -> None:
    if not isinstance(n, int) or isinstance(n, bool):
        raise TypeError("n must be an int")
    if n < 0:
        raise ValueError("n must not be negative")


def full_ranking(counts: DataFrame, value: str = "cnt", key: str = "hashtag", position: str = "position",
                 order: Sequence[Column] | None = None) -> DataFrame:
    """Every row with its 1-based position in rank order, computed in parallel.

    Rows are range-partitioned on the rank order (a hot count value is split
    across partitions by the key) and sorted within partitions, then pinned by
    a checkpoint. A position is the row's index in its partition plus the sizes
    of all earlier partitions; the table of partition sizes has one row per
    partition, so broadcasting it is bounded.
    """
    order = list(order) if order is not None else rank_order(value, key)
    sorted_rows = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    pinned = checkpoint(sorted_rows)
    pid, rid = "__pid", "__rid"
    tagged = pinned.withColumns({pid: F.spark_partition_id(), rid: F.monotonically_increasing_id()})
    sizes = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("__size"), F.min(rid).alias("__first"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        pid, "__first", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    return (
        tagged.join(F.broadcast(offsets), pid)
        .select(*counts.columns, (F.col("__offset") + F.col(rid) - F.col("__first") + 1).alias(position))
    )


def top_n(counts: DataFrame, n: int, value: str = "cnt", key: str = "hashtag") -> DataFrame:
    """The min(n, M) highest rows, ordered count descending then key descending.

    ``n = 0`` gives no rows; a negative ``n`` is an error.
    """
    _check_n(n)
    return counts.orderBy(*rank_order(value, key)).limit(n)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank", tie_key: str = "hashtag") -> DataFrame:
    """The k first rows of every group in the given order, numbered 1..k.

    Each group is first split into salt buckets by a hash of ``tie_key`` and
    cut to k rows per bucket, so a group holding most rows is cut in parallel;
    the final cut then sees at most k rows per bucket.
    """
    _check_n(k)
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(TOP_K_SALT_BUCKETS))
    per_bucket = Window.partitionBy(*groups, salt).orderBy(*order)
    stage1 = df.withColumn("__r", F.row_number().over(per_bucket)).where(F.col("__r") <= k).drop("__r")
    per_group = Window.partitionBy(*groups).orderBy(*order)
    return stage1.withColumn(rank, F.row_number().over(per_group)).where(F.col(rank) <= k)
