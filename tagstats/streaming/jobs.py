"""Streaming jobs: running counts, rankings, quarantine, hourly windows,
first-seen posts and cleaned-post upserts, kept exactly once across restarts.

Sources are file streams read with a declared schema, so new capture files
landing in a folder are picked up in arrival order. Progress lives in each
query's checkpoint folder; every batch adds its changes to a
:class:`~tagstats.sources.committed.CommittedTable` under the query's id and the
batch's number, so a batch replayed after a failure counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstats.functions.parsing import utc_day, utc_hour_start
from tagstats.operators import cleaning, counting, ranking
from tagstats.operators.decode import decode_lines
from tagstats.plans.typed import first_tag, qualifying
from tagstats.sources.committed import CommittedTable, Layout, without_keys_of

HOURLY_SCHEMA = "window_start timestamp, hashtag string, cnt long"

COUNTS = Layout("hashtag string, cnt long", {"cnt": "sum"})
TOP = Layout("hashtag string, cnt long", latest=True)
HOURLY = Layout(HOURLY_SCHEMA, {"cnt": "sum"})
CLEANED = Layout("hashtags array<string>, text string, lang string, cnt long", {"cnt": "sum"})
FIRST_SEEN = Layout("post_id long, file_name string, line_no long, received_at timestamp")
SEEN_IDS = Layout("post_id long")
QUARANTINED = Layout("file_name string, line_no long, value string, received_at timestamp, error string")


@dataclass
class StreamPaths:
    """Folders of one streaming job: its checkpoint, its table(s) and quarantine."""

    root: str

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream. A single file (such as a
    table stored as one file) is addressed through a one-file glob, because the
    file source takes folders or globs."""
    source = path.rstrip("/")
    if source.endswith(".parquet"):
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_id(batch: DataFrame, epoch: int) -> str:
    """Epochs start anew with a new checkpoint folder; the query's id does not recur."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{epoch}"


def _quarantine_batch(decoded: DataFrame, paths: StreamPaths, batch_id: str) -> None:
    CommittedTable(decoded.sparkSession, paths.quarantine, QUARANTINED).add(decoded.where(F.col("error").isNotNull()), batch_id)


def _decoded(batch: DataFrame) -> DataFrame:
    return decode_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)


def _cleaned(decoded: DataFrame) -> DataFrame:
    valid = decoded.where(F.col("error").isNull())
    return cleaning.clean_posts(valid)


def hashtag_counts_stream(lines: DataFrame, paths: StreamPaths, publish_top: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Running leading-hashtag counts of Spanish posts, merged into table
    ``counts`` after each batch; invalid lines go to the quarantine folder.
    With ``publish_top``, the top n of the counts so far replaces table ``top``
    after each batch."""
    spark = lines.sparkSession
    counts_table = CommittedTable(spark, paths.table("counts"), COUNTS)
    top_table = CommittedTable(spark, paths.table("top"), TOP)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        decoded = _decoded(batch)
        try:
            _quarantine_batch(decoded, paths, _batch_id(batch, epoch))
            counts = counting.count_by_hashtag(counting.leading_hashtags(_cleaned(decoded)))
            counts_table.add(counts, _batch_id(batch, epoch))
        finally:
            decoded.unpersist()
        if publish_top is not None:
            top_table.add(ranking.top_n(counts_table.current(), publish_top), _batch_id(batch, epoch))

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def quarantine_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append invalid lines, as received and with their code, to the quarantine
    folder through the exactly-once file sink."""
    bad = decode_lines(lines).where(F.col("error").isNotNull()).select(
        "file_name", "line_no", "value", "received_at", "error"
    )
    writer = (
        bad.writeStream.format("parquet").outputMode("append")
        .option("path", paths.quarantine).option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now)


def hourly_counts_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Hourly event-time counts of leading hashtags; late lines update their old
    hour, and changed windows are upserted into table ``hourly`` after each batch."""
    spark = lines.sparkSession
    table = CommittedTable(spark, paths.table("hourly"), HOURLY)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        cleaned = _cleaned(decode_lines(batch)).where(F.col("created_at").isNotNull())
        tags = cleaned.select(utc_hour_start(F.col("created_at")).alias("window_start"), cleaning.first_hashtag().alias("hashtag"))
        hourly = counting.count_by(tags, "window_start", "hashtag")
        table.add(hourly, _batch_id(batch, epoch))

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def watermarked_hourly_stream(lines: DataFrame, paths: StreamPaths, delay: str = "2 hours",
                              available_now: bool = True) -> StreamingQuery:
    """Hourly leading-hashtag counts whose windows close ``delay`` after event
    time passes them; later lines are dropped and closed windows are appended
    once to the ``hourly`` folder. State stays bounded by the open windows."""
    cleaned = _cleaned(decode_lines(lines)).where(F.col("created_at").isNotNull())
    windowed = (
        cleaned.select("created_at", cleaning.first_hashtag().alias("hashtag"))
        .withWatermark("created_at", delay)
        .groupBy(F.window("created_at", "1 hour"), "hashtag")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("window.start").alias("window_start"), "hashtag", "cnt")
    )
    writer = (
        windowed.writeStream.format("parquet").outputMode("append")
        .option("path", paths.table("hourly")).option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now)


# The state store hands out running totals, which only grow: the greatest is the last.
LATE = Layout("day date, lines long, late_lines long, max_delay_s long", {"lines": "max", "late_lines": "max", "max_delay_s": "max"})


def late_arrival_stream(lines: DataFrame, paths: StreamPaths, late_after_s: int = 3600,
                        available_now: bool = True) -> StreamingQuery:
    """Per UTC day of posting: lines, lines later than ``late_after_s`` and the
    greatest delay, kept by Spark's state store (one small row per day) and
    written in update mode: each batch adds its changed days to table ``late``."""
    spark = lines.sparkSession
    table = CommittedTable(spark, paths.table("late"), LATE)
    valid = decode_lines(lines).where(F.col("error").isNull() & F.col("created_at").isNotNull())
    delays = valid.select(
        utc_day(F.col("created_at")).alias("day"),
        (F.unix_seconds("received_at") - F.unix_seconds("created_at")).alias("delay"),
    )
    per_day = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > late_after_s).alias("late_lines"),
        F.max("delay").alias("max_delay_s"),
    )

    def each_batch(updates: DataFrame, epoch: int) -> None:
        table.add(updates, _batch_id(updates, epoch))

    writer = (
        per_day.writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(writer, available_now)


def distinct_posts_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Pass each post id once: per batch the earliest arrival of each id not
    seen before is appended to table ``posts``, whose ids are the seen set."""
    spark = lines.sparkSession
    table = CommittedTable(spark, paths.table("posts"), FIRST_SEEN)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        valid = decode_lines(batch).where(F.col("error").isNull() & F.col("post_id").isNotNull())
        first = F.min(F.struct("received_at", "file_name", "line_no")).alias("a")
        earliest = valid.groupBy("post_id").agg(first).select("post_id", "a.file_name", "a.line_no", "a.received_at")
        table.add(without_keys_of(earliest, table.current(), ["post_id"]), _batch_id(batch, epoch))

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def clean_posts_upsert_stream(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Distinct cleaned posts with counts, merged into table ``posts`` after
    each batch; invalid lines go to the quarantine folder."""
    spark = lines.sparkSession
    table = CommittedTable(spark, paths.table("posts"), CLEANED)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        decoded = _decoded(batch)
        try:
            _quarantine_batch(decoded, paths, _batch_id(batch, epoch))
            counted = counting.dedup_with_count(cleaning.project_cleaned(_cleaned(decoded)))
            table.add(counted, _batch_id(batch, epoch))
        finally:
            decoded.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


def typed_counts_stream(posts: DataFrame, paths: StreamPaths, lang: str = "es",
                        available_now: bool = True) -> StreamingQuery:
    """Leading-hashtag counts over typed posts, each post id counted once at its
    first capture to arrive. Table ``seen`` holds the ids already counted and
    table ``counts`` the totals; counts commit before ids, so a replay after a
    crash between the two recomputes the same new ids."""
    spark = posts.sparkSession
    counts_table = CommittedTable(spark, paths.table("counts"), COUNTS)
    seen_table = CommittedTable(spark, paths.table("seen"), SEEN_IDS)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        first = batch.groupBy("post_id").agg(
            F.min_by(F.struct("text", "lang", "entities"), F.col("ingested_at")).alias("p")
        ).select("post_id", "p.text", "p.lang", "p.entities")
        fresh = without_keys_of(first, seen_table.current(), ["post_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tags = qualifying(fresh, lang).select(first_tag().alias("hashtag")).where(F.col("hashtag").isNotNull())
            counts = counting.count_by_hashtag(tags)
            counts_table.add(counts, _batch_id(batch, epoch))
            seen_table.add(fresh.select("post_id"), _batch_id(batch, epoch))
        finally:
            fresh.unpersist()

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now)


__all__ = [
    "StreamPaths", "clean_posts_upsert_stream", "distinct_posts_stream", "file_stream",
    "hashtag_counts_stream", "hourly_counts_stream", "late_arrival_stream", "quarantine_stream",
    "typed_counts_stream", "watermarked_hourly_stream",
]
