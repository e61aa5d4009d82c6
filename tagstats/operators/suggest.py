"""Hashtag suggestion by word votes.

Every word of the tagged posts votes for the leading hashtag that it goes with most
often (ties to the greater one). Its weight is the share of its posts with that
hashtag, smoothed for rare words, times log(1 + N / df), so common words count little
but count. A post's suggestion is the hashtag with the highest sum of votes (ties to
the greater one). A word has one vote, so scoring makes one row per word of a post.
A post none of whose words is known gets the most frequent hashtag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.operators import counting, ranking

WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words_of(text: str = "text"):
    cleaned = F.regexp_replace(F.regexp_replace(F.col(text), r"https?://\S+", " "), r"@\w+", " ")
    return F.array_distinct(F.regexp_extract_all(F.lower(cleaned), F.lit(WORD_PATTERN), 0))


def train_votes(tagged: DataFrame) -> DataFrame:
    """(word, tag, vote), one row per word, from posts with a ``tag`` and ``text``."""
    posts = tagged.select("tag", words_of().alias("words"))
    total = posts.agg(F.count(F.lit(1))).scalar()
    pairs = posts.select("tag", F.explode("words").alias("word"))
    per_word = counting.count_by(pairs, "word", "tag", name="n").groupBy("word").agg(
        F.max(F.struct("n", "tag")).alias("best"), F.sum("n").alias("df")
    )
    weight = F.col("best.n") / (F.col("df") + 1) * F.log(1 + total / F.col("df"))
    return per_word.select("word", "best.tag", weight.alias("vote"))


def suggest(votes: DataFrame, posts: DataFrame, fallback_tags: DataFrame, key: str = "post_id") -> DataFrame:
    """Best tag per post of ``posts`` (key, text); ``fallback_tags`` holds
    (tag, cnt) and its most frequent tag serves posts without votes."""
    words = posts.select(key, F.explode(words_of()).alias("word"))
    scored = words.join(votes, "word").groupBy(key, "tag").agg(F.sum("vote").alias("score"))
    best = scored.groupBy(key).agg(F.max_by(F.struct("score", "tag"), F.struct("score", "tag")).alias("b"))
    best = best.select(key, F.col("b.tag").alias("suggested_hashtag"), F.col("b.score").alias("score"))
    top = ranking.top_n(fallback_tags.withColumnRenamed("tag", "hashtag"), 1).select(
        F.col("hashtag").alias("fallback")
    )
    with_best = posts.select(key).join(best, key, "left").join(F.broadcast(top), how="left")
    return with_best.select(
        key,
        F.coalesce("suggested_hashtag", "fallback").alias("suggested_hashtag"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
