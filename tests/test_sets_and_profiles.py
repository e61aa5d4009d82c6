"""Hashtag sets and account profiles against plain-Python statements."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tagstats.operators import hashtag_sets, rhythm
from tagstats.plans import typed
from tests.conftest import read_rows
from tests.test_cascades_landing_keywords import latest

START = dt.datetime(2026, 3, 1)


def expected_sets(posts, least_posts):
    """Complete sets are the intersections of posts' sets."""
    found = set()
    for tags in set(posts):
        found |= {tags} | {tags & other for other in found}
    held = {tags: sum(tags <= post for post in posts) for tags in found if len(tags) >= 3}
    return {(tuple(sorted(tags, key=str.encode)), n) for tags, n in held.items() if n >= least_posts}


def tags_of(row):
    return [tag["text"].lower() if tag["text"] is not None else None for tag in (row["entities"] or {}).get("hashtags") or []]


@pytest.mark.parametrize("tables", ["tables_small", "tables_mid", "tables_odd"])
def test_frequent_hashtag_sets(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = [row for row in latest(read_rows(folder, "tweets")).values() if row["text"] and (row["lang"] or "").lower() == "es" and tags_of(row)]
    expected = expected_sets([frozenset(tags_of(row)) - {None} for row in rows], 2)
    got = typed.frequent_hashtag_sets(spark, folder).collect()
    assert {(tuple(row.hashtags), row.posts) for row in got} == expected and len(got) == len(expected)
    assert got or tables == "tables_small"


def test_complete_sets_of_made_up_posts(spark):
    """Random sets, a list of thirty hashtags pasted into many posts, an empty text, repeats."""
    rng = random.Random(5)
    pasted = [f"t{i:02d}" for i in range(30)]
    posts = [rng.choices("abcdefgh", k=rng.randint(0, 7)) for _ in range(150)]
    posts += [pasted] * 20 + [pasted[:20] + ["a"]] * 3 + [pasted[::-1] + ["", "z"]] * 4
    table = spark.createDataFrame([(post,) for post in posts], "hashtags array<string>")
    for least in (1, 2, 5):
        got = [(tuple(row.hashtags), row.posts) for row in hashtag_sets.complete_sets(table, least).collect()]
        assert set(got) == expected_sets([frozenset(post) for post in posts], least) and len(set(got)) == len(got)
    assert (tuple(pasted), 24) in got
    assert hashtag_sets.complete_sets(table.limit(0), 2).count() == 0


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_account_profiles(spark, tables, request):
    folder = request.getfixturevalue(tables)
    accounts = defaultdict(list)
    for row in latest(read_rows(folder, "tweets")).values():
        accounts[row["user_id"]].append(row)
    expected = {}
    for user, rows in accounts.items():
        times = sorted(row["created_at"] for row in rows)
        gaps = [(b - a) / dt.timedelta(microseconds=1) for a, b in zip(times, times[1:])]
        names = [(row["ingested_at"], row["post_id"], row["screen_name"]) for row in rows if row["screen_name"] is not None]
        tags = Counter(tags_of(row)[0] for row in rows if tags_of(row) and tags_of(row)[0] is not None)
        top = max(((n, tag.encode(), tag) for tag, n in tags.items()), default=(0, b"", None))
        expected[user] = (
            max(names)[2] if names else None, len(rows), sum(row["retweet_of"] is not None for row in rows),
            len({at.date() for at in times}), len({at.hour for at in times}),
            statistics.median(gaps) / 1e6 if gaps else None, max(gaps) / 1e6 if gaps else None, top[2], top[0],
        )
    got = typed.account_profiles(spark, folder).collect()
    assert {row.user_id: tuple(row)[1:] for row in got} == expected and len(got) == len(expected)


def test_gaps_and_medians_of_one_large_group(spark):
    """Made-up times: nearly all rows belong to one account, many at the same instant."""
    rng = random.Random(1)
    times = {1: [rng.randint(0, 4000) for _ in range(6000)], 2: [5], 3: [7, 7], 4: [0, 10, 40]}
    events = spark.createDataFrame([(user, START + dt.timedelta(seconds=at)) for user, ats in times.items() for at in ats], "user int, at timestamp")
    got = {row.user: (row.median, row.greatest) for row in rhythm.median_and_greatest(rhythm.neighbour_gaps(events, "user", "at"), "user", "gap").collect()}
    gaps = {user: [(b - a) * 1_000_000 for a, b in zip(sorted(ats), sorted(ats)[1:])] for user, ats in times.items() if len(ats) > 1}
    assert got == {user: (statistics.median(values), max(values)) for user, values in gaps.items()}
    assert rhythm.median_and_greatest(rhythm.neighbour_gaps(events.limit(0), "user", "at"), "user", "gap").count() == 0
