"""Hashtags that accounts are likely to take up, against plain Python and made-up interests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tagstats.operators import affinity
from tagstats.plans import learning
from tests.conftest import read_rows
from tests.test_cascades_landing_keywords import latest

START = dt.datetime(2026, 3, 1)
SCHEMA = "account long, hashtag string, at timestamp"


def expected_next(uses, k=10, steps=5, width=100, doubt=100.0):
    """Every unused hashtag of every account is scored. ``uses``: (account, hashtag, at)."""
    taken = defaultdict(list)
    for account, tag, at in sorted(uses, key=lambda use: (use[0], use[2], use[1].encode())):
        taken[account].append(tag)
    general, pairs = Counter(tag for _, tag, _ in uses), defaultdict(Counter)
    for tags in taken.values():
        for i, tag in enumerate(tags):
            for other in tags[i + 1:i + 1 + steps]:
                pairs[tag][other] += 1
                pairs[other][tag] += 1
    found = {}
    for account, tags in taken.items():
        recent, scores = tags[-steps:], Counter()
        left = sum(doubt / (pairs[tag].total() + doubt) for tag in recent) / len(recent)
        for tag in recent:
            for other, n in sorted(pairs[tag].items(), key=lambda item: (item[1], item[0].encode()))[-width:]:
                scores[other] += n / (pairs[tag].total() + doubt) / len(recent)
        scored = [(round(scores[tag] + left * n / len(uses), 12), tag.encode()) for tag, n in general.items() if tag not in tags]
        for rank, (score, tag) in enumerate(sorted(scored, reverse=True)[:k], 1):
            found[account, rank] = tag.decode(), score
    return found


def assert_equal(got, expected, account="account"):
    """Scores that differ by rounding alone may swap places, so places are compared by score."""
    got = {(row[account], row["rank"]): (row.hashtag, row.score) for row in got}
    assert got.keys() == expected.keys()
    assert all(abs(got[key][1] - expected[key][1]) < 1e-9 for key in got)
    assert sum(got[key][0] != expected[key][0] for key in got) <= len(got) // 100


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_account_hashtag_affinity(spark, tables, request):
    folder = request.getfixturevalue(tables)
    first = {}
    for row in latest(read_rows(folder, "tweets")).values():
        for tag in (row["entities"] or {}).get("hashtags") or []:
            if tag is not None and tag["text"] is not None and row["user_id"] is not None:
                key = row["user_id"], tag["text"].lower()
                first[key] = min(first.get(key, row["created_at"]), row["created_at"])
    got = learning.account_hashtag_affinity(spark, folder)
    assert got.columns == ["user_id", "rank", "hashtag", "score"]
    assert_equal(got.collect(), expected_next([(*key, at) for key, at in first.items()]), "user_id")


def test_one_account_with_every_hashtag(spark):
    """Made-up uses: ties, an account that has used everything, one with a single hashtag."""
    rng = random.Random(3)
    tags = [f"t{i:02d}" for i in range(40)] + [""]
    uses = [(1, tag, START + dt.timedelta(minutes=rng.randint(0, 9))) for tag in tags] + [(2, "t05", START)]
    uses += [(account, tag, START + dt.timedelta(minutes=rng.randint(0, 9))) for account in range(3, 30) for tag in rng.sample(tags, 6)]
    table = spark.createDataFrame(uses, SCHEMA)
    got = affinity.likely_next(table, k=4, steps=2, width=3, doubt=5.0).collect()
    assert_equal(got, expected_next(uses, 4, 2, 3, 5.0))
    assert {row.account for row in got} == set(range(2, 30))
    assert affinity.likely_next(table.limit(0)).count() == 0


def test_finds_interests_that_general_use_hides(spark):
    """Made-up accounts with one of eight interests: of its twelve hashtags an account has eight,
    so the one kept back belongs to the ten likeliest. The most used ones seldom hold it."""
    rng = random.Random(7)
    uses, kept_back = [], {}
    for account in range(400):
        tags = rng.sample([f"i{account % 8}-{i}" for i in range(12)], 9) + rng.sample([f"all-{i}" for i in range(5)], 2)
        kept_back[account] = tags[0]
        rng.shuffle(tags)
        uses += [(account, tag, START + dt.timedelta(hours=i)) for i, tag in enumerate(tags) if tag != kept_back[account]]
    got = affinity.likely_next(spark.createDataFrame(uses, SCHEMA)).collect()
    found = sum(row.hashtag == kept_back[row.account] for row in got)
    used, most = defaultdict(set), [tag for tag, _ in Counter(tag for _, tag, _ in uses).most_common()]
    for account, tag, _ in uses:
        used[account].add(tag)
    by_use = sum(tag in [t for t in most if t not in used[account]][:10] for account, tag in kept_back.items())
    assert found > 0.95 * len(kept_back) > 4 * by_use
