"""Learned jobs over the typed posts: language prediction and hashtags for posts and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.operators import affinity, counting, language, suggest
from tagstats.plans.typed import first_tag, latest_columns
from tagstats.sources.scratch import checkpoint

# The languages the model is trained to recognise.
KNOWN_LANGUAGES = ("en", "es", "pt", "fr", "ca", "it", "de")
# Posts whose id ends in this digit are held out of training and scored.
HOLD_OUT_DIGIT = 7


def predict_post_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language for held-out labelled posts and for posts whose
    language is missing or undetermined (``und``)."""
    posts = latest_columns(spark, tables_dir, "text", "lang").where(F.col("text").isNotNull() & (F.col("text") != F.lit("")))
    posts = checkpoint(posts.select("post_id", "text", "lang"))
    lang = F.lower("lang")
    held = F.abs(F.col("post_id")) % F.lit(10) == F.lit(HOLD_OUT_DIGIT)
    labelled = posts.where(lang.isin(*KNOWN_LANGUAGES)).withColumn("label_lang", lang)
    model = language.train(labelled.where(~held).select("text", "label_lang"))
    unknown = posts.where(lang.isNull() | (F.col("lang") == F.lit("und"))).select("post_id", "text", F.lit(False).alias("held_out"))
    scored_rows = labelled.where(held).select("post_id", "text", F.lit(True).alias("held_out")).unionByName(unknown)
    return language.predict(model, scored_rows).select("post_id", "predicted_lang", "held_out")


def suggest_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested leading hashtag for every post without hashtags, and for
    held-out tagged posts (id ending in 7) so suggestions can be scored.

    Columns: post_id, suggested_hashtag, score (the winning vote, 0 for the
    fallback), held_out, actual_hashtag (the held-out post's own leading tag).
    """
    posts = latest_columns(spark, tables_dir, "text", "entities").where(F.col("text").isNotNull() & (F.col("text") != F.lit("")))
    posts = posts.select("post_id", "text", first_tag().alias("tag"), F.size("entities.hashtags").alias("n_tags"))
    held = F.abs(F.col("post_id")) % F.lit(10) == F.lit(HOLD_OUT_DIGIT)
    tagged = posts.where(F.col("tag").isNotNull())
    training = tagged.where(~held)
    votes = suggest.train_votes(training)
    frequency = counting.count_by(training.select("tag"), "tag")
    untagged = posts.where(F.coalesce(F.col("n_tags"), F.lit(0)) == 0).select("post_id", "text", F.lit(False).alias("held_out"), F.lit(None).cast("string").alias("actual_hashtag"))
    held_rows = tagged.where(held).select("post_id", "text", F.lit(True).alias("held_out"), F.col("tag").alias("actual_hashtag"))
    targets = untagged.unionByName(held_rows)
    suggested = suggest.suggest(votes, targets.select("post_id", "text"), frequency)
    return suggested.join(targets.select("post_id", "held_out", "actual_hashtag"), "post_id")


def hashtag_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``account, hashtag, at``: when each account first used each hashtag, in any place of a post."""
    posts = latest_columns(spark, tables_dir, "user_id", "created_at", "entities")
    tags = posts.select(F.col("user_id").alias("account"), "created_at", F.explode("entities.hashtags.text").alias("tag"))
    tags = tags.select("account", F.lower("tag").alias("hashtag"), "created_at").dropna()
    return tags.groupBy("account", "hashtag").agg(F.min("created_at").alias("at"))


def account_hashtag_affinity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The hashtags that each account is most likely to take up next."""
    return affinity.likely_next(hashtag_uses(spark, tables_dir), k).withColumnRenamed("account", "user_id")
