"""Landing a raw capture as a typed posts table, split by day.

Every line is decoded once and stored with what became of it. From that come the bad
lines, the ids of deleted posts, and the posts themselves, one row for each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.functions import parsing
from tagstats.functions import postjson as pj
from tagstats.operators.decode import validate_lines
from tagstats.operators.redelivery import ARRIVAL
from tagstats.sources.paths import refuse_overlap
from tagstats.sources.scratch import scratch_path
from tagstats.sources.tables import TWEET_LINES, read_table

POST_FIELDS = ["created_at", "user_id", "text", "lang", "hashtags", "retweet_count"]
POSTS, BAD_LINES = "posts", "bad_lines"


def _members(value: Column) -> Column:
    """Names and values of a JSON object; null for anything else."""
    return F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))


def _member(members: Column, name: str) -> Column:
    """The value whose name is ``name`` in any letter case."""
    return F.get(F.filter(members, lambda member: F.lower(member["key"]) == name), 0)["value"]


def decode_as_received(lines: DataFrame) -> DataFrame:
    """Every line with its ``error``, the id of the post that it ``withdraws``, its own
    ``post_id``, and the post's fields with their letters as received.

    ``value`` is kept only for lines in error. A field that is missing, unreadable or of
    another JSON type is null.
    """
    carried = [name for name in lines.columns if name != "value"]
    parsed = validate_lines(lines).select(*carried, "value", "error", F.inline(F.array(F.struct(_members(pj.field(pj.parse_wrapped(F.col("value")), "")).alias("post")))))
    post = F.col("post")
    # A byte-order mark or a second value makes a line bad, although its first value may be readable.
    status = _member(_members(_member(post, "delete")), "status")
    withdrawn = F.when(~F.col("error").eqNullSafe(pj.BAD_JSON), pj.as_long(_member(_members(status), "id")))
    hashtags = F.try_variant_get(_member(_members(_member(post, "entities")), "hashtags"), "$", "array<variant>")
    return parsed.select(
        *carried,
        "error",
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
        withdrawn.alias("withdraws"),
        pj.as_long(_member(post, "id")).alias("post_id"),
        parsing.parse_created_at(pj.as_string(_member(post, "created_at"))).alias("created_at"),
        pj.as_long(_member(_members(_member(post, "user")), "id")).alias("user_id"),
        pj.as_string(_member(post, "text")).alias("text"),
        pj.as_string(_member(post, "lang")).alias("lang"),
        F.transform(hashtags, lambda tag: pj.as_string(_member(_members(tag), "text"))).alias("hashtags"),
        pj.as_long(_member(post, "retweet_count")).alias("retweet_count"),
    )


def land_posts(lines: DataFrame, output: str, inputs: list[str] | tuple[str, ...] = ()) -> None:
    """Write ``output/posts``, split by the UTC ``day`` of posting, and ``output/bad_lines``.

    A post that arrived more than once is taken from its last arrival. Posts that a delete
    notice names are left out, whether the notice came before or after them. Posts
    without a readable time are kept, with a null day. Lines in error are set aside as
    received unless they are delete notices. Both tables replace those of an earlier run.
    ``lines`` has file_name, line_no, received_at and value.
    """
    refuse_overlap(output, list(inputs))
    spark, base = lines.sparkSession, output.rstrip("/")
    decoded_path = scratch_path(spark, "decoded-lines")
    decode_as_received(lines).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    bad = decoded.where(F.col("error").isNotNull() & F.col("withdraws").isNull())
    bad.select("file_name", "line_no", "received_at", "value", "error").write.mode("overwrite").parquet(f"{base}/{BAD_LINES}")
    withdrawn = decoded.where(F.col("withdraws").isNotNull()).select(F.col("withdraws").alias("post_id")).distinct()
    valid = decoded.where(F.col("error").isNull() & F.col("post_id").isNotNull())
    last = F.max_by(F.struct(*POST_FIELDS, "received_at"), F.struct(*ARRIVAL)).alias("last")
    posts = valid.groupBy("post_id").agg(last).select("post_id", "last.*").join(withdrawn, "post_id", "left_anti")
    # Ranges of day and id give each day few files, and a busy day several.
    by_day = posts.withColumn("day", parsing.utc_day(F.col("created_at"))).repartitionByRange("day", "post_id")
    by_day.write.mode("overwrite").partitionBy("day").parquet(f"{base}/{POSTS}")


def landed_posts(spark: SparkSession, output: str) -> DataFrame:
    """The posts that :func:`land_posts` wrote, with their ``day``."""
    return spark.read.parquet(f"{output.rstrip('/')}/{POSTS}")


def land_live_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts of the capture that were not deleted, one row for each, as landed by day."""
    output = scratch_path(spark, "landed")
    land_posts(read_table(spark, tables_dir, TWEET_LINES), output)
    return landed_posts(spark, output).select("post_id", *POST_FIELDS, "received_at")
