"""Streaming jobs: final tables equal the batch queries, whatever the batch
boundaries, across a restart, and with replayed batches applied once."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagstats.operators import ranking
from tagstats.plans import analysis, capture
from tagstats.schemas import TWEET_LINES_SCHEMA, TWEETS_SCHEMA
from tagstats.sources.committed import CommittedTable, Layout
from tagstats.streaming import jobs
from tests.conftest import read_rows
from tests.test_cascades_landing_keywords import line
from tests.test_sets_and_profiles import tags_of

PARTS = 4


def _landing(spark, tables, name, order, workdir):
    """Split a stored table into arrival-ordered files; a stream reads the
    first half, stops, and resumes over the rest."""
    rows = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    bucket = F.ntile(PARTS).over(Window.orderBy(order, "__id"))
    tagged = rows.withColumn("__id", F.monotonically_increasing_id()).withColumn("__part", bucket).drop("__id")
    folders = []
    for part in range(1, PARTS + 1):
        folder = os.path.join(workdir, f"{name}-part-{part}")
        tagged.where(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _stream_in_two_runs(spark, folders, landing, schema, start):
    os.makedirs(landing, exist_ok=True)
    for i, folder in enumerate(folders):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i in (PARTS // 2 - 1, PARTS - 1):
            start(jobs.file_stream(spark, landing, schema, max_files_per_trigger=1))


@pytest.fixture()
def lines_landing(spark, tables_small, workdir):
    folders = _landing(spark, tables_small, "tweet_lines", "received_at", workdir)
    return folders, os.path.join(workdir, "landing")


def _paths(workdir, name):
    return jobs.StreamPaths(os.path.join(workdir, name))


def test_counts_and_top(spark, tables_small, workdir, lines_landing):
    folders, landing = lines_landing
    paths = _paths(workdir, "counts")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA,
                        lambda s: jobs.hashtag_counts_stream(s, paths, publish_top=10))
    got = CommittedTable(spark, paths.table("counts"), jobs.COUNTS).current()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, capture.trending_full_counts(spark, tables_small).collect()))
    top = ranking.sort_by_count(CommittedTable(spark, paths.table("top"), jobs.TOP).current())
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in capture.trending_hashtags(spark, tables_small).collect()]
    quarantined = CommittedTable(spark, paths.quarantine, jobs.QUARANTINED).current().select("file_name", "line_no", "error")
    expected = capture.quarantine_bad_lines(spark, tables_small).select("file_name", "line_no", "error")
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, expected.collect()))


def test_quarantine_sink(spark, tables_small, workdir, lines_landing):
    folders, landing = lines_landing
    paths = _paths(workdir, "quarantine")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA, lambda s: jobs.quarantine_stream(s, paths))
    got = spark.read.parquet(paths.quarantine).select("file_name", "line_no", "value", "error")
    expected = capture.quarantine_bad_lines(spark, tables_small).select("file_name", "line_no", "value", "error")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_hourly_counts(spark, tables_small, workdir, lines_landing):
    folders, landing = lines_landing
    paths = _paths(workdir, "hourly")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA, lambda s: jobs.hourly_counts_stream(s, paths))
    got = CommittedTable(spark, paths.table("hourly"), jobs.HOURLY).current()
    expected = analysis.hourly_hashtag_counts(spark, tables_small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_watermarked_hourly_drops_only_late_lines(spark, workdir):
    """Made-up lines in four files: some out of order but in time, one too late."""
    files = [
        [("10:05", "sol"), ("14:00", "mar"), ("10:20", "sol")],
        [("13:30", "sol"), ("12:40", "sol"), ("14:59", "mar"), ("18:00", "luz")],
        [("17:10", "sol"), ("16:30", "luz"), ("18:10", "luz")],
        [("10:30", "sol"), ("22:00", "luz")],
    ]
    landing, paths = os.path.join(workdir, "landing"), _paths(workdir, "watermarked")
    for number, posts in enumerate(files):
        values = [line(10 * number + i, created_at=f"Sun Mar 01 {at}:00 +0000 2026", entities={"hashtags": [{"text": tag}]})
                  for i, (at, tag) in enumerate(posts)]
        rows = spark.createDataFrame([(f"f{number}", i, value) for i, value in enumerate(values)], "file_name string, line_no long, value string")
        rows = rows.select("file_name", "line_no", F.lit("2026-03-02").cast("timestamp").alias("received_at"), "value")
        rows.coalesce(1).write.mode("append").parquet(landing)
        jobs.watermarked_hourly_stream(jobs.file_stream(spark, landing, TWEET_LINES_SCHEMA), paths)
    hour = F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "HH")
    got = spark.read.schema(jobs.HOURLY_SCHEMA).parquet(paths.table("hourly")).select(hour, "hashtag", "cnt").collect()
    assert sorted(map(tuple, got)) == [
        ("10", "sol", 2), ("12", "sol", 1), ("13", "sol", 1), ("14", "mar", 2), ("16", "luz", 1), ("17", "sol", 1), ("18", "luz", 2),
    ]


def test_late_arrival_report(spark, tables_small, workdir, lines_landing):
    folders, landing = lines_landing
    paths = _paths(workdir, "late")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA, lambda s: jobs.late_arrival_stream(s, paths))
    got = CommittedTable(spark, paths.table("late"), jobs.LATE).current()
    expected = analysis.late_arrival_report(spark, tables_small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_distinct_posts(spark, tables_small, workdir, lines_landing):
    folders, landing = lines_landing
    paths = _paths(workdir, "distinct")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA, lambda s: jobs.distinct_posts_stream(s, paths))
    got = CommittedTable(spark, paths.table("posts"), jobs.FIRST_SEEN).current().select("post_id", "file_name", "line_no")
    expected = analysis.distinct_posts_by_id(spark, tables_small).select("post_id", "file_name", "line_no")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_clean_posts_upsert(spark, tables_small, workdir, lines_landing):
    folders, landing = lines_landing
    paths = _paths(workdir, "clean")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA, lambda s: jobs.clean_posts_upsert_stream(s, paths))
    got = CommittedTable(spark, paths.table("posts"), jobs.CLEANED).current()
    expected = capture.clean_posts(spark, tables_small)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_typed_counts_each_post_once(spark, tables_small, workdir):
    folders = _landing(spark, tables_small, "tweets", "ingested_at", workdir)
    paths = _paths(workdir, "typed")
    _stream_in_two_runs(spark, folders, os.path.join(workdir, "typed-landing"), TWEETS_SCHEMA,
                        lambda s: jobs.typed_counts_stream(s, paths))
    got = {r.hashtag: r.cnt for r in CommittedTable(spark, paths.table("counts"), jobs.COUNTS).current().collect()}
    first = {}
    for row in sorted(read_rows(tables_small, "tweets"), key=lambda row: row["ingested_at"]):
        first.setdefault(row["post_id"], row)
    leading = [tags_of(row)[0] for row in first.values() if row["text"] and (row["lang"] or "").lower() == "es" and tags_of(row)]
    assert got == Counter(tag for tag in leading if tag is not None)


COUNTS = Layout("hashtag string, cnt long", {"cnt": "sum"})


def test_replayed_batch_applies_once(spark, workdir):
    table = CommittedTable(spark, os.path.join(workdir, "t"), COUNTS)
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "hashtag string, cnt long")
    assert table.current().collect() == []
    assert table.add(batch, "7")
    assert not table.add(batch, "7")
    assert table.add(batch, "8")
    assert sorted(map(tuple, table.current().collect())) == [("a", 4), ("b", 2)]


def test_batches_write_only_their_changes(spark, workdir):
    root = os.path.join(workdir, "t1")
    table = CommittedTable(spark, root, COUNTS)
    table.add(spark.range(1000).selectExpr("cast(id AS string) AS hashtag", "id AS cnt"), "large")
    table.add(spark.createDataFrame([("5", 1)], "hashtag string, cnt long"), "small")
    written = spark.read.parquet(os.path.join(root, "changes")).groupBy("change").count().collect()
    assert sorted(row["count"] for row in written) == [1, 1000]
    assert table.current().where("hashtag = '5'").collect()[0].cnt == 6


def test_failed_batch_leaves_table_unchanged(spark, workdir):
    table = CommittedTable(spark, os.path.join(workdir, "t2"), COUNTS)
    first = spark.createDataFrame([("a", 1)], "hashtag string, cnt long")
    assert table.add(first, "1")
    # A made-up batch that fails while it is written.
    broken = first.select("hashtag", F.when(F.lit(True), F.raise_error(F.lit("lost"))).cast("long").alias("cnt"))
    with pytest.raises(Exception):
        table.add(broken, "2")
    assert [tuple(r) for r in table.current().collect()] == [("a", 1)]
    assert [r.batch_id for r in table.applied().collect()] == ["1"]
    assert table.add(first, "2")
    assert [tuple(r) for r in table.current().collect()] == [("a", 2)]


def test_new_checkpoint_adds_to_a_kept_table(spark, tables_small, workdir):
    source = os.path.join(tables_small, "tweet_lines.parquet")
    paths = _paths(workdir, "kept")
    for name in ("first", "second"):
        query = jobs.StreamPaths(os.path.join(workdir, name))
        query.table = paths.table
        jobs.hourly_counts_stream(jobs.file_stream(spark, source, TWEET_LINES_SCHEMA), query)
    got = CommittedTable(spark, paths.table("hourly"), jobs.HOURLY).current()
    expected = analysis.hourly_hashtag_counts(spark, tables_small).withColumn("cnt", 2 * F.col("cnt"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_odd_tables_counts_and_clean_upsert(spark, tables_odd, workdir):
    folders = _landing(spark, tables_odd, "tweet_lines", "received_at", workdir)
    landing = os.path.join(workdir, "odd-landing")
    counts_paths, clean_paths = _paths(workdir, "odd-counts"), _paths(workdir, "odd-clean")
    _stream_in_two_runs(spark, folders, landing, TWEET_LINES_SCHEMA, lambda s: jobs.hashtag_counts_stream(s, counts_paths))
    got = CommittedTable(spark, counts_paths.table("counts"), jobs.COUNTS).current()
    expected = capture.trending_full_counts(spark, tables_odd)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    _stream_in_two_runs(spark, folders, os.path.join(workdir, "odd-landing-2"), TWEET_LINES_SCHEMA,
                        lambda s: jobs.clean_posts_upsert_stream(s, clean_paths))
    got_clean = CommittedTable(spark, clean_paths.table("posts"), jobs.CLEANED).current()
    assert sorted(map(repr, got_clean.collect())) == sorted(map(repr, capture.clean_posts(spark, tables_odd).collect()))
