"""Queries over the raw capture (``tweet_lines``): quality checks, cleaning,
counting and ranking.

Every function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.operators import cleaning, counting, ranking
from tagstats.operators.cleaned_lines import cleaned_lines_text
from tagstats.operators.decode import quarantine, valid_posts, validate_lines
from tagstats.plans import jobs
from tagstats.sources import scratch, text
from tagstats.sources.tables import TWEET_LINES, read_table

LINE_KEYS = ["file_name", "line_no"]


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TWEET_LINES)


def validate_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture line with its first validation error code, or null."""
    lines = capture_lines(spark, tables_dir).select(*LINE_KEYS, "value")
    return validate_lines(lines).select(*LINE_KEYS, "error")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail validation, exactly as received, with their code."""
    return quarantine(capture_lines(spark, tables_dir)).select(
        *LINE_KEYS, "value", "received_at", "error"
    )


def split_and_quarantine(lines: DataFrame, quarantine_path: str, inputs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write invalid lines to ``quarantine_path`` (Parquet, replacing earlier
    output; refused if it overlaps an input) and return the decoded valid
    lines for the rest of a job."""
    text.refuse_overlap(quarantine_path, list(inputs))
    quarantine(lines).write.mode("overwrite").parquet(quarantine_path)
    return valid_posts(lines, on_error="drop")


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per validation outcome (``ok`` for valid lines)."""
    checked = validate_lines(capture_lines(spark, tables_dir).select("value"))
    outcome = F.coalesce(F.col("error"), F.lit("ok")).alias("error")
    return counting.count_by(checked.select(outcome), "error", name="lines")


def validation_summary_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: lines, failing lines and the arrival time span."""
    checked = validate_lines(capture_lines(spark, tables_dir).select("file_name", "received_at", "value"))
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("error").alias("bad_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines decoded into the fields the jobs read."""
    posts = valid_posts(capture_lines(spark, tables_dir).select(*LINE_KEYS, "value"))
    return posts.select(*LINE_KEYS, "text", "lang", "hashtags")


def cleaned_rows(spark: SparkSession, tables_dir: str, lang: str = cleaning.DEFAULT_LANG,
                 fold_decoded: bool = False) -> DataFrame:
    lines = capture_lines(spark, tables_dir).select(*LINE_KEYS, "value")
    return jobs.cleaned_posts(lines, lang, fold_decoded, keys=LINE_KEYS)


def clean_post_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned Spanish posts, one per line, before any collapse."""
    return cleaned_rows(spark, tables_dir)


def first_hashtag_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading hashtag of every cleaned post."""
    return counting.leading_hashtags(cleaned_rows(spark, tables_dir), keys=LINE_KEYS)


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_lines(spark, tables_dir).select("value")


def trending_hashtags(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent leading hashtags of Spanish posts."""
    return jobs.trending(_values(spark, tables_dir), n)


def trending_full_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every leading hashtag of Spanish posts, in key order."""
    return ranking.sort_by_key(jobs.hashtag_counts(_values(spark, tables_dir)))


def trending_all_tags(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Trending over every hashtag occurrence, not only the first."""
    return jobs.trending(_values(spark, tables_dir), n, tags=jobs.TAGS_ALL)


def trending_folded_case(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Trending with decoded fields lower-cased too, merging escaped capitals."""
    return jobs.trending(_values(spark, tables_dir), n, fold_decoded=True)


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned Spanish posts with how many times each occurred."""
    return jobs.clean(_values(spark, tables_dir))


def clean_posts_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with decoded fields lower-cased before the language test and grouping."""
    return jobs.clean(_values(spark, tables_dir), fold_decoded=True)


def clean_then_count_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning job written to files, read back by the weighted counting job.

    The cleaned lines go to a fresh folder of their own under the session's
    checkpoint folder; the counts are also written as ``hashtag<TAB>cnt`` text
    next to them.
    """
    work = scratch.scratch_path(spark, "clean-then-count")
    cleaned_dir, counts_dir = f"{work}/cleaned", f"{work}/counts"
    encoded = cleaned_lines_text(jobs.clean(_values(spark, tables_dir)))
    text.write_lines(encoded.orderBy("json"), cleaned_dir)
    counts = jobs.count_cleaned(text.scan_text_lines(spark, cleaned_dir), weighted=True, on_error="fail")
    return ranking.sort_by_key(text.sink_kv_text(counts, counts_dir))


def export_hashtag_counts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each leading-hashtag count with its text line; keys that cannot
    round-trip get a null line (and are not written by :func:`write_count_lines`)."""
    counts = jobs.hashtag_counts(_values(spark, tables_dir))
    return ranking.sort_by_key(text.count_lines(counts).select("hashtag", "line"))


def write_count_lines(lines: DataFrame, path: str, inputs: list[str] | tuple[str, ...] = ()) -> None:
    """Write the non-null ``line`` column of :func:`export_hashtag_counts_text`."""
    text.write_lines(lines.where(F.col("line").isNotNull()).orderBy("hashtag"), path, inputs, column="line")


def most_repeated_posts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n distinct cleaned posts that occur most often."""
    counted = clean_posts(spark, tables_dir)
    order = [F.col("cnt").desc(), F.col("text").desc(), F.array_join("hashtags", " ").desc()]
    return counted.orderBy(*order).limit(n)


def posts_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded language: valid lines, tagged posts, distinct first hashtags."""
    posts = valid_posts(_values(spark, tables_dir))
    tagged = (F.size("hashtags") > 0) & (F.col("text") != F.lit(""))
    first = F.when(tagged, cleaning.first_hashtag())
    return posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(tagged).alias("tagged"),
        F.count_distinct(first).alias("distinct_first_tags"),
    )


def trending_by_language(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k leading hashtags within every decoded language (null forms one group)."""
    posts = cleaning.tagged_posts(valid_posts(_values(spark, tables_dir)))
    counts = counting.count_by(posts.select("lang", cleaning.first_hashtag().alias("hashtag")), "lang", "hashtag")
    top = ranking.top_k_per_group(counts, ["lang"], ranking.rank_order(), k)
    return top.select("lang", "hashtag", "cnt", "rank")
