"""Analyses of the capture (``tweet_lines``) beyond the core jobs: time series,
audiences, sketches, the co-occurrence graph, spelling variants, lateness and
re-deliveries. Each takes a Spark session and the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.functions import postjson as pj
from tagstats.operators import anomalies, audience, cleaning, communities, counting, graph, ranking, redelivery, sketches, timeseries
from tagstats.operators.decode import valid_posts
from tagstats.plans.capture import capture_lines

# Share of capture lines read by the sampled trending estimate.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def cleaned_with(spark: SparkSession, tables_dir: str, *extra: str, lang: str | None = cleaning.DEFAULT_LANG) -> DataFrame:
    """Cleaned posts with extra decoded or carried columns (``created_at``,
    ``user_id``, ``post_id``, ``received_at``...). ``lang=None`` keeps all languages."""
    posts = valid_posts(capture_lines(spark, tables_dir))
    cleaned = cleaning.tagged_posts(posts) if lang is None else cleaning.clean_posts(posts, lang)
    return cleaned.select(*extra, "hashtags", "text", "lang")


def _timed(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return timeseries.with_event_time(cleaned_with(spark, tables_dir, "created_at", *extra))


def daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-hashtag counts of Spanish posts per UTC day of posting."""
    return timeseries.daily_counts(_timed(spark, tables_dir))


def hourly_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-hashtag counts per UTC hour of event time."""
    return timeseries.hourly_counts(_timed(spark, tables_dir))


def hashtag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a hashtag is used far more than is usual for it at that time of day."""
    return anomalies.unusual_hours(hourly_hashtag_counts(spark, tables_dir))


def daily_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k leading hashtags of each UTC day, ranked."""
    return timeseries.top_per_day(daily_hashtag_counts(spark, tables_dir), k)


def rising_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k hashtags whose count grew most over the previous day."""
    return timeseries.rising(daily_hashtag_counts(spark, tables_dir), k)


def trending_rolling_24h(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n leading hashtags of the last 24 hours, renewed every hour."""
    counts = timeseries.rolling_counts(hourly_hashtag_counts(spark, tables_dir), 24)
    top = ranking.top_k_per_group(counts, ["window_end"], ranking.rank_order(), n)
    return top.select("window_end", "hashtag", "cnt", "rank")


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time of each leading hashtag, with its post count."""
    return timeseries.first_last_seen(_timed(spark, tables_dir))


def _tagged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_with(spark, tables_dir, "user_id")
    return cleaned.select(cleaning.first_hashtag().alias("hashtag"), "user_id")


def hashtag_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leading hashtag: posts, distinct accounts and the busiest account's posts."""
    return audience.distinct_users(_tagged_users(spark, tables_dir))


def approx_hashtag_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leading hashtag: exact posts and estimated distinct accounts."""
    return audience.estimated_users(_tagged_users(spark, tables_dir))


def approx_distinct_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct leading hashtags per UTC day."""
    timed = _timed(spark, tables_dir).select(
        timeseries.utc_day(F.col("created_at")).alias("day"), cleaning.first_hashtag().alias("hashtag")
    )
    return audience.estimated_distinct(timed, "day", "hashtag", "distinct_tags")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags above 1% of all hashtag occurrences in Spanish posts, in bounded memory."""
    occurrences = counting.all_hashtags(cleaned_with(spark, tables_dir))
    return sketches.heavy_hitters(occurrences, support=0.01)


def hashtag_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per unordered pair of different hashtags (tag_a < tag_b)."""
    return graph.cooccurrence(cleaned_with(spark, tables_dir))


def _strong_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_cooccurrence_pairs(spark, tables_dir).where(F.col("posts") >= 2)


def hashtag_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of hashtags linked by at least two shared posts."""
    return graph.clusters(_strong_edges(spark, tables_dir))


def hashtag_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics: groups of hashtags used with each other more than with the rest."""
    return communities.communities(_strong_edges(spark, tables_dir)).withColumnRenamed("node", "hashtag")


def hashtag_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of hashtags in the weighted co-occurrence graph."""
    return graph.pagerank(hashtag_cooccurrence_pairs(spark, tables_dir))


def _raw_member(obj, name: str):
    """Member of a raw JSON object whose key equals ``name`` ignoring case."""
    members = F.try_variant_get(obj, "$", "map<string,variant>")
    matched = F.map_filter(members, lambda k, v: F.lower(k) == F.lit(name))
    return F.get(F.map_values(matched), 0)


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each hashtag: distinct exact forms and uses, for tags
    written in at least two forms. The line is decoded without lower-casing;
    field names match ignoring case."""
    valid = valid_posts(capture_lines(spark, tables_dir).select("value"))
    raw = valid.select(F.inline(F.array(F.struct(F.try_parse_json("value").alias("raw")))))
    tags = F.try_variant_get(_raw_member(_raw_member(F.col("raw"), "entities"), "hashtags"), "$", "array<variant>")
    texts = F.transform(tags, lambda h: pj.as_string(_raw_member(h, "text")))
    spelled = raw.select(F.explode(texts).alias("tag")).where(F.col("tag").isNotNull())
    per_form = counting.count_by(spelled, "tag", name="uses")
    folded = per_form.groupBy(F.lower("tag").alias("folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("uses").alias("uses")
    )
    return folded.where(F.col("variants") >= 2)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of posting: lines, lines over an hour late, greatest delay."""
    posts = valid_posts(capture_lines(spark, tables_dir).select("received_at", "value"))
    timed = posts.where(F.col("created_at").isNotNull()).select(
        timeseries.utc_day(F.col("created_at")).alias("day"),
        (F.unix_seconds("received_at") - F.unix_seconds("created_at")).alias("delay"),
    )
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > 3600).alias("late_lines"),
        F.max("delay").alias("max_delay_s"),
    )


def distinct_posts_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post id once: its earliest arrival and how many lines carry it."""
    posts = valid_posts(capture_lines(spark, tables_dir))
    return redelivery.first_arrivals(posts).select("post_id", "file_name", "line_no", "copies")


def trending_distinct_posts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Trending where each post id counts once, at its earliest arrival."""
    cleaned = cleaned_with(spark, tables_dir, "post_id", *redelivery.ARRIVAL)
    tagged = cleaned.select("post_id", *redelivery.ARRIVAL, cleaning.first_hashtag().alias("hashtag"))
    return ranking.top_n(redelivery.hashtags_once_per_post(tagged), n)


def sampled_trending(spark: SparkSession, tables_dir: str, n: int = 10,
                     fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Quick trending estimate from a Bernoulli sample of capture lines.

    Counts are scaled by 1 / fraction; ``sample_cnt`` is the raw sample count,
    and ``rel_error`` its approximate relative standard error 1 / sqrt(sample_cnt).
    """
    sample = capture_lines(spark, tables_dir).select("value").sample(fraction=fraction, seed=seed)
    cleaned = cleaning.clean_posts(valid_posts(sample))
    counts = counting.count_by_hashtag(counting.leading_hashtags(cleaned)).withColumnRenamed("cnt", "sample_cnt")
    top = ranking.top_n(counts, n, value="sample_cnt")
    return top.select(
        "hashtag",
        F.round(F.col("sample_cnt") / F.lit(fraction)).cast("bigint").alias("est_cnt"),
        "sample_cnt",
        (F.lit(1.0) / F.sqrt("sample_cnt")).alias("rel_error"),
    )


def hashtag_bursts(spark: SparkSession, tables_dir: str, gap_hours: int = 6) -> DataFrame:
    """Bursts of each leading hashtag's use in Spanish posts: active hours
    separated by more than ``gap_hours`` quiet hours, with size and peak."""
    return timeseries.bursts(hourly_hashtag_counts(spark, tables_dir), gap_hours)


def account_campaign_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and leading hashtag, the share of posts written by its
    busiest account, to flag automated campaigns as they start."""
    timed = _timed(spark, tables_dir, "user_id").select(
        timeseries.utc_day(F.col("created_at")).alias("day"), cleaning.first_hashtag().alias("hashtag"), "user_id"
    )
    return audience.busiest_account_share(timed)
