"""Hashtags that an account is likely to take up next.

Accounts with a common interest take up the same hashtags around the same time. The model
counts how often two hashtags were taken up within a few steps of each other. What an
account took up last then speaks for its neighbours, and the less is known about a
hashtag, the more weight is left to those that most accounts use.

One account may use nearly every hashtag, so accounts are never paired out: all uses are
sorted together over all tasks and each meets only the next few by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.operators import counting
from tagstats.operators.ranking import full_ranking, top_k_per_group
from tagstats.sources.scratch import checkpoint


def _close_pairs(ordered: DataFrame, steps: int) -> DataFrame:
    """``hashtag, near, cnt``: how often two hashtags were taken up within ``steps`` of each other."""
    ahead = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("ahead")
    earlier = ordered.select(F.col("account").alias("__account"), F.col("hashtag").alias("near"), "position", ahead)
    earlier = earlier.select("__account", "near", (F.col("position") + F.col("ahead")).alias("position"))
    met = earlier.join(ordered, "position").where(F.col("account") == F.col("__account"))
    both_ways = F.inline(F.array(F.struct("hashtag", "near"), F.struct(F.col("near").alias("hashtag"), F.col("hashtag").alias("near"))))
    return counting.count_by(met.select(both_ways), "hashtag", "near")


def likely_next(uses: DataFrame, k: int = 10, steps: int = 5, width: int = 100, doubt: float = 100.0) -> DataFrame:
    """``account, rank, hashtag, score``: the ``k`` likeliest hashtags for each account among
    those that it has not used, fewer only if there are no more.

    ``uses`` has one row for each ``account`` and ``hashtag``, with the time ``at`` of its
    first use; none is null. A hashtag speaks for the ``width`` others most often taken up
    within ``steps`` of it. Its word counts as much as general use once it has been seen
    close to others ``doubt`` times. Scores are estimated probabilities; ties go to the
    greater hashtag.
    """
    ordered = full_ranking(uses.select("account", "hashtag", "at"), order=[F.col("account"), F.col("at"), F.col("hashtag")])
    general = full_ranking(counting.count_by_hashtag(ordered))
    share = F.col("cnt") / F.lit(float(max(1, ordered.count())))

    pairs = checkpoint(_close_pairs(ordered, steps))
    seen = pairs.groupBy("hashtag").agg(F.sum("cnt").alias("seen"))
    most = top_k_per_group(pairs, ["hashtag"], [F.desc("cnt"), F.desc("near")], width, tie_key="near")
    near = most.groupBy("hashtag").agg(F.collect_list(F.struct("near", "cnt")).alias("near"))
    model = general.select("hashtag").join(seen, "hashtag", "left").join(near, "hashtag", "left").na.fill(0, ["seen"])

    accounts = ordered.groupBy("account").agg(F.count(F.lit(1)).alias("used"), F.max("position").alias("last"))
    recent = ordered.join(accounts, "account").where(F.col("position") > F.col("last") - steps)
    recent = checkpoint(recent.join(model, "hashtag").select("account", "near", "seen", F.least("used", F.lit(steps)).alias("voices")))
    spoken_for = recent.select("account", "seen", "voices", F.inline("near")).select(
        "account", F.col("near").alias("hashtag"), (F.col("cnt") / (F.col("seen") + doubt) / F.col("voices")).alias("part")
    )
    # Of the used + k most used hashtags, at least k are new to the account.
    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("used") + k)).alias("position")
    in_general = accounts.select("account", places).join(general, "position").select("account", "hashtag", F.lit(0.0).alias("part"))

    parts = spoken_for.unionByName(in_general).groupBy("account", "hashtag").agg(F.sum("part").alias("part"))
    left = recent.groupBy("account").agg(F.avg(doubt / (F.col("seen") + doubt)).alias("left"))
    scored = parts.join(ordered, ["account", "hashtag"], "left_anti").join(left, "account").join(general.select("hashtag", share.alias("share")), "hashtag")
    # Rounded, so that the order in which parts are added does not decide between equals.
    scored = scored.select("account", "hashtag", F.round(F.col("part") + F.col("left") * F.col("share"), 12).alias("score"))
    best = top_k_per_group(scored, ["account"], [F.desc("score"), F.desc("hashtag")], k)
    return best.select("account", "rank", "hashtag", "score")
