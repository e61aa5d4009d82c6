"""Quality rules whose cutoffs keep the risk of rejecting good texts below a limit.

Each rule rejects texts whose measure exceeds a cutoff. Cutoffs are not set by
hand: on labelled documents, every candidate is tested for rejecting more than
its share of good texts, by the exact binomial distribution. Within each stratum
the lowest cutoff that passes is taken. A lower cutoff never rejects fewer texts, so
if any cutoff passes wrongly, the highest of the wrong ones does too: the candidates of
a rule count as one test. The tests of all rules and strata together are wrong with a
probability below ``doubt`` (Bonferroni), so with at least ``1 - doubt`` confidence no
stratum loses more than ``risk`` of its good texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RISK = 0.05
DOUBT = 0.05
CANDIDATES = 40


def rule_measures() -> dict[str, Column]:
    """What the rules judge, from the columns of ``text_measures``: higher is worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "long_words": F.col("word_chars") / words,
        "short_words": -F.col("word_chars") / words,
    }


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """The exact probability that at most ``k`` of ``n`` independent events of probability ``p`` occur."""
    if k >= n:
        return 1.0
    if k >= n * p:  # not below the mean: of no use as evidence, and the sum below would be long
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(1.0, total)


def _exceeded(name: str) -> Column:
    """For each candidate cutoff of a rule, 1 if the row exceeds it."""
    return F.transform(f"cuts_{name}", lambda cut: (F.col(name) > cut).cast("long")).alias(f"above_{name}")


def calibrate(labelled: DataFrame, measures: dict[str, Column], stratum: Column, good: Column,
              risk: float = RISK, doubt: float = DOUBT) -> dict[tuple[str | None, str], float]:
    """The cutoff of each (stratum, rule); rules that pass no test are left out.

    Only good rows count. A stratum with few of them gets no cutoff, as nothing can
    be shown for it. The result has one entry for each stratum and rule.
    """
    rows = labelled.where(good).select(stratum.cast("string").alias("stratum"), *[x.alias(name) for name, x in measures.items()])
    steps = [1 - risk / len(measures) * i / CANDIDATES for i in range(1, CANDIDATES + 1)]
    cuts = rows.groupBy(F.col("stratum").alias("of")).agg(*[F.percentile_approx(name, steps, 10_000).alias(f"cuts_{name}") for name in measures])
    above = [_exceeded(name) for name in measures]
    counted = rows.join(cuts, F.col("stratum").eqNullSafe(F.col("of"))).select("stratum", *[f"cuts_{name}" for name in measures], *above)
    totals = counted.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(f"cuts_{name}").alias(f"cuts_{name}") for name in measures],
        *[F.array(*[F.sum(F.col(f"above_{name}")[i]) for i in range(CANDIDATES)]).alias(f"above_{name}") for name in measures],
    ).collect()
    tests = max(1, len(totals)) * len(measures)
    return {
        (row["stratum"], name): min(passed)
        for row in totals
        for name in measures
        if (passed := [
            cut for cut, above in zip(row[f"cuts_{name}"], row[f"above_{name}"])
            if chance_of_at_most(above, row["n"], risk / len(measures)) <= doubt / tests
        ])
    }


def passes(cutoffs: dict[tuple[str | None, str], float], measures: dict[str, Column], stratum: Column) -> Column:
    """Whether a row exceeds none of its stratum's cutoffs. Unknown strata have none."""
    verdict = F.lit(True)
    for (name, rule), cutoff in sorted(cutoffs.items(), key=str):
        fails = stratum.cast("string").eqNullSafe(F.lit(name)) & (measures[rule] > F.lit(cutoff))
        verdict = verdict & ~F.coalesce(fails, F.lit(False))
    return verdict
