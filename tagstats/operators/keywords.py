"""Words that set the posts of one hashtag apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstats.operators.ranking import top_k_per_group
from tagstats.sources.scratch import checkpoint

WEB_ADDRESS = r"https?://[^\p{IsWhite_Space}]*"
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"
# A whole run of word characters that does not follow the sign of a hashtag or mention.
WORD = rf"(?<![#@{WORD_CHARACTERS}])[{WORD_CHARACTERS}]+"
EVERY_POST = ""  # stands for a word that all posts have


def text_words(text: Column) -> Column:
    """The different words of a text, in lower case, without web addresses."""
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(F.lower(text), WEB_ADDRESS, ""), F.lit(WORD), F.lit(0)))


def _surprise(seen: Column, row: Column, column: Column, total: Column) -> Column:
    """A cell's part of the log-likelihood ratio; an empty cell has none."""
    return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)


def hashtag_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most bound to each hashtag by log-likelihood ratio, of those that its
    posts have more often than others: ``hashtag, word, posts, score``.

    ``posts`` has a row for each post with its one ``hashtag`` and ``text``. They are read
    once: word, hashtag and post totals all come from the counts of their pairs.
    """
    words = F.concat(F.array(F.lit(EVERY_POST)), text_words(F.col("text")))
    pairs = checkpoint(posts.select("hashtag", F.explode(words).alias("word")).groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("posts")))
    by_word = pairs.groupBy("word").agg(F.sum("posts").alias("with_word"))
    by_hashtag = pairs.where(F.col("word") == EVERY_POST).select("hashtag", F.col("posts").alias("with_hashtag"))
    total = by_hashtag.agg(F.coalesce(F.sum("with_hashtag"), F.lit(0))).first()[0]
    n, both, tag, word = F.lit(float(total)), F.col("posts").cast("double"), F.col("with_hashtag").cast("double"), F.col("with_word").cast("double")
    score = 2 * (
        _surprise(both, tag, word, n) + _surprise(tag - both, tag, n - word, n)
        + _surprise(word - both, n - tag, word, n) + _surprise(n - tag - word + both, n - tag, n - word, n)
    )
    counted = pairs.where(F.col("word") != EVERY_POST).join(by_word, "word").join(by_hashtag, "hashtag")
    bound = counted.where(both * n > tag * word).select("hashtag", "word", "posts", score.alias("score"))
    return top_k_per_group(bound, ["hashtag"], [F.desc("score"), F.desc("word")], k, tie_key="word").select("hashtag", "word", "posts", "score")
