"""The three batch jobs: trending hashtags, post cleaning and hashtag counting.

Each job has a pure part (DataFrame in, DataFrame out) and a runner that reads
its input files, writes its outputs with overwrite, and refuses an output that
overlaps an input. In the trending plan the raw lines are scanned once, parsed
once, filtered, partially aggregated before the single shuffle on the hashtag,
and cut by a per-partition top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.operators import cleaning, counting, ranking
from tagstats.operators.cleaned_lines import cleaned_first_tags, cleaned_lines_text
from tagstats.operators.decode import valid_posts
from tagstats.sources import text

TAGS_FIRST = "first"
TAGS_ALL = "all"


def cleaned_posts(lines: DataFrame, lang: str = cleaning.DEFAULT_LANG, fold_decoded: bool = False,
                  on_error: str = "drop", keys: list[str] | None = None) -> DataFrame:
    """Raw lines to cleaned posts (hashtags, text, lang), one per line."""
    posts = valid_posts(lines, on_error=on_error)
    return cleaning.project_cleaned(cleaning.clean_posts(posts, lang, fold_decoded), keys)


def hashtag_counts(lines: DataFrame, lang: str = cleaning.DEFAULT_LANG, tags: str = TAGS_FIRST,
                   fold_decoded: bool = False, on_error: str = "drop") -> DataFrame:
    """Count per hashtag over the cleaned posts of one language.

    ``tags="first"`` counts each post's first hashtag; ``tags="all"`` counts
    every occurrence.
    """
    cleaned = cleaned_posts(lines, lang, fold_decoded, on_error)
    if tags == TAGS_FIRST:
        occurrences = counting.leading_hashtags(cleaned)
    elif tags == TAGS_ALL:
        occurrences = counting.all_hashtags(cleaned)
    else:
        raise ValueError("tags must be 'first' or 'all'")
    return counting.count_by_hashtag(occurrences)


def trending(lines: DataFrame, n: int = 10, lang: str = cleaning.DEFAULT_LANG, tags: str = TAGS_FIRST,
             fold_decoded: bool = False, on_error: str = "drop") -> DataFrame:
    """The n most frequent hashtags, count descending then hashtag descending."""
    return ranking.top_n(hashtag_counts(lines, lang, tags, fold_decoded, on_error), n)


def clean(lines: DataFrame, lang: str = cleaning.DEFAULT_LANG, fold_decoded: bool = False,
          on_error: str = "drop") -> DataFrame:
    """Distinct cleaned posts with how many times each occurred."""
    return counting.dedup_with_count(cleaned_posts(lines, lang, fold_decoded, on_error))


def count_cleaned(lines: DataFrame, weighted: bool = False, on_error: str = "drop") -> DataFrame:
    """Cleaned-post lines to counts per leading hashtag (sum of weights if weighted)."""
    tags = cleaned_first_tags(lines, weighted=weighted, on_error=on_error)
    return tags.groupBy("hashtag").agg(F.sum("weight").alias("cnt"))


def run_trending(spark: SparkSession, input_path: str, output_path: str, n: int,
                 lang: str = cleaning.DEFAULT_LANG, tags: str = TAGS_FIRST, fold_decoded: bool = False,
                 on_error: str = "fail") -> None:
    """Write ``output/counts`` (every hashtag, ascending by key) and
    ``output/top`` (one file, the ranking in rank order)."""
    text.refuse_overlap(output_path, [input_path])
    lines = text.read_lines(spark, input_path)
    base = output_path.rstrip("/")
    counts = text.sink_kv_text(hashtag_counts(lines, lang, tags, fold_decoded, on_error), f"{base}/counts", [input_path])
    text.sink_ranked_text(ranking.top_n(counts, n), f"{base}/top", [input_path])


def run_clean(spark: SparkSession, input_path: str, output_path: str, lang: str = cleaning.DEFAULT_LANG,
              fold_decoded: bool = False, on_error: str = "fail") -> None:
    """Write ``JSON<TAB>cnt`` lines of distinct cleaned posts, ordered by the JSON text."""
    lines = text.read_lines(spark, input_path)
    encoded = cleaned_lines_text(clean(lines, lang, fold_decoded, on_error))
    text.write_lines(encoded.orderBy("json"), output_path, [input_path])


def run_count(spark: SparkSession, input_path: str, output_path: str, weighted: bool = False,
              on_error: str = "fail") -> None:
    """Write ``hashtag<TAB>cnt`` lines ascending by hashtag."""
    lines = text.read_lines(spark, input_path)
    text.sink_kv_text(count_cleaned(lines, weighted, on_error), output_path, [input_path])
