"""The times between neighbouring events of a group, and their exact median.

One account may write a third of all posts, so no group is sorted by itself: all rows are
sorted together over all tasks, and neighbours and medians are found by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.operators.ranking import full_ranking


def neighbour_gaps(events: DataFrame, group: str, at: str) -> DataFrame:
    """``group, gap``: the microseconds from each event to the next one of its group.
    ``group`` and ``at`` are not null. Events at the same instant have a gap of 0."""
    ordered = full_ranking(events.select(F.col(group), F.unix_micros(at).alias("__at")), order=[F.col(group), F.col("__at")])
    following = ordered.select((F.col("position") - 1).alias("position"), F.col(group).alias("__next_group"), F.col("__at").alias("__next"))
    return ordered.join(following, "position").where(F.col(group) == F.col("__next_group")).select(group, (F.col("__next") - F.col("__at")).alias("gap"))


def median_and_greatest(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median, greatest`` of each group's values, none of them null. The median of
    an even number of values is the mean of the middle two."""
    ordered = full_ranking(values.select(group, value), order=[F.col(group), F.col(value)])
    spans = ordered.groupBy(group).agg(F.min("position").alias("first"), F.max("position").alias("last"), F.max(value).alias("greatest"))
    total = F.col("first") + F.col("last")
    middle = F.explode(F.array(F.floor(total / 2), F.ceil(total / 2))).alias("position")
    met = spans.select(F.col(group).alias("__group"), "greatest", middle).join(ordered.select("position", value), "position")
    return met.groupBy(F.col("__group").alias(group)).agg(F.avg(value).alias("median"), F.first("greatest").alias("greatest"))
