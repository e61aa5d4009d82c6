"""Rows as they stood at a given time, from a history of their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(requests: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Each request with the columns of the last version of its ``key`` that is not later than ``at``.

    A version holds from its time ``since`` until the next one's, so a request meets one
    at most; it gets nulls if there is none. Versions equal in key and time are copies.
    A much requested key is an ordinary skewed join, which adaptive execution splits.
    """
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since)).alias("__until")
    spans = versions.dropDuplicates([key, since]).select("*", until).withColumnRenamed(key, "__key")
    holds = (F.col(key) == F.col("__key")) & (F.col(since) <= F.col(at)) & (F.col("__until").isNull() | (F.col(at) < F.col("__until")))
    return requests.join(spans, holds, "left").drop("__key", "__until")
