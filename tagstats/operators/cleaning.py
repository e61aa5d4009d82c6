"""Cleaning of decoded posts: the filters and projections shared by all jobs.

A cleaned post has a non-empty hashtag list, a text other than ``''`` (no
trimming, so ``' '`` stays) and, where a language is required, a ``lang``
exactly equal to it (so ``'es-mx'`` or null do not match ``'es'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LANG = "es"


def has_hashtags(df: DataFrame) -> DataFrame:
    return df.where(F.size("hashtags") > 0)


def has_text(df: DataFrame) -> DataFrame:
    return df.where(F.col("text") != F.lit(""))


def in_language(df: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    return df.where(F.col("lang") == F.lit(lang))


def fold_case(df: DataFrame) -> DataFrame:
    """Lower-case the decoded text, language and hashtags (full Unicode mapping,
    no locale), merging spellings that differ only by escaped capitals."""
    return df.withColumns(
        {
            "text": F.lower("text"),
            "lang": F.lower("lang"),
            "hashtags": F.transform("hashtags", lambda t: F.lower(t)),
        }
    )


def tagged_posts(posts: DataFrame, fold_decoded: bool = False) -> DataFrame:
    """Posts with hashtags and text, in any language."""
    if fold_decoded:
        posts = fold_case(posts)
    return has_text(has_hashtags(posts))


def clean_posts(posts: DataFrame, lang: str = DEFAULT_LANG, fold_decoded: bool = False) -> DataFrame:
    """Cleaned posts in one language, one row per input row, repeats kept."""
    return in_language(tagged_posts(posts, fold_decoded), lang)


def first_hashtag(hashtags: Column | str = "hashtags") -> Column:
    """First element of a hashtag list (null for an empty list)."""
    col = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.get(col, 0)


def project_cleaned(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep only hashtags, text and lang (plus any key columns asked for)."""
    return df.select(*(keys or []), "hashtags", "text", "lang")
