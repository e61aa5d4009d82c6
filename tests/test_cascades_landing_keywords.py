"""Repost cascades, landed posts, keywords and stored versions against plain-Python statements."""

import datetime as dt
import json
import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagstats.operators import audience, cascades, keywords, versions
from tagstats.plans import landing, typed
from tests import bruteforce as bf
from tests.conftest import read_rows

START = dt.datetime(2026, 3, 1)


def latest(rows):
    newest = {}
    for row in rows:
        if row["post_id"] not in newest or row["ingested_at"] > newest[row["post_id"]]["ingested_at"]:
            newest[row["post_id"]] = row
    return newest


def expected_cascades(posts):
    found = defaultdict(list)
    for post, row in posts.items():
        at, steps = post, 0
        while posts.get(at, {}).get("retweet_of") is not None and steps <= len(posts):
            at, steps = posts[at]["retweet_of"], steps + 1
        if 0 < steps <= len(posts):
            found[at].append((steps, row["user_id"], row["created_at"]))
    return {
        (post, len(rows), sum(steps == 1 for steps, _, _ in rows), max(rows)[0], len({user for _, user, _ in rows}), max(at for _, _, at in rows))
        for post, rows in found.items()
    }


def test_chains_loops_and_missing_originals(spark):
    """Made-up reposts: a long chain, a fan, loops with tails, and an original not in the table."""
    parents = {i: i - 1 for i in range(1, 300)} | {0: None}
    parents |= {i: 400 for i in range(401, 450)} | {450: 420, 400: None}
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 501, 505: 504, 600: 999, 601: 600}
    posts = {i: {"retweet_of": parent, "user_id": i % 7, "created_at": START + dt.timedelta(seconds=i)} for i, parent in parents.items()}
    table = spark.createDataFrame(
        [(i, p["retweet_of"], p["user_id"], p["created_at"]) for i, p in posts.items()], "post_id long, retweet_of long, user_id long, created_at timestamp"
    )
    found = {tuple(row) for row in cascades.cascades(table).collect()}
    assert found == expected_cascades(posts)
    assert {row[0]: row[3] for row in found} == {0: 299, 400: 2, 999: 2}
    assert cascades.cascades(table.where("post_id = 0")).count() == 0
    assert cascades.cascades(table.where("post_id between 500 and 505")).count() == 0


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_repost_cascades(spark, tables, request):
    folder = request.getfixturevalue(tables)
    posts = latest(read_rows(folder, "tweets"))
    got = {tuple(row) for row in typed.repost_cascades(spark, folder).collect()}
    assert {(*row[:5], row[5].replace(tzinfo=None)) for row in got} == {(*row[:5], row[5].replace(tzinfo=None)) for row in expected_cascades(posts)}
    assert got


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_post_state_at(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = read_rows(folder, "tweets")
    captures = defaultdict(dict)
    for row in rows:
        captures[row["post_id"]][row["ingested_at"]] = row
    expected = set()
    for post, row in latest(rows).items():
        if row["retweet_of"] is not None:
            known = [at for at in captures.get(row["retweet_of"], {}) if at <= row["created_at"]]
            answer = captures[row["retweet_of"]][max(known)] if known else {}
            expected.add((post, row["retweet_of"], answer.get("text"), answer.get("retweet_count"), bool(known)))
    got = typed.post_state_at(spark, folder).collect()
    assert {(r.repost_id, r.post_id, r.text, r.retweet_count, r.captured_at is not None) for r in got} == expected
    assert len(got) == len(expected) and any(known for *_, known in expected)


def test_versions_hold_until_the_next(spark):
    at = [START + dt.timedelta(hours=h) for h in range(6)]
    history = spark.createDataFrame([(1, at[1], "a"), (1, at[3], "b"), (1, at[3], "b"), (2, at[0], None)], "id int, since timestamp, state string")
    asked = spark.createDataFrame([(i, key, at[hour]) for i, (key, hour) in enumerate([(1, 0), (1, 1), (1, 2), (1, 3), (1, 5), (2, 1), (3, 1)])], "n int, id int, at timestamp")
    answers = {row.n: (row.state, row.since) for row in versions.as_of(asked, history, "id", "at", "since").collect()}
    assert {n: state for n, (state, _) in answers.items()} == {0: None, 1: "a", 2: "a", 3: "b", 4: "b", 5: None, 6: None}
    assert answers[5][1] is not None and answers[6][1] is None


def words_of(text):
    text = re.sub(r"https?://\S*", "", text.lower())
    kinds = "".join("w" if char == "_" or unicodedata.category(char)[0] in "LMN" else " " for char in text)
    runs = [run.span() for run in re.finditer("w+", kinds)]
    return {text[begin:end] for begin, end in runs if text[:begin][-1:] not in ("#", "@")}


def expected_keywords(posts, k=10):
    """``posts``: (hashtag, text) pairs."""
    with_tag, with_word, both = Counter(), Counter(), Counter()
    for tag, text in posts:
        with_tag[tag] += 1
        for word in words_of(text):
            with_word[word] += 1
            both[tag, word] += 1
    n, found = len(posts), defaultdict(list)
    for (tag, word), b in both.items():
        h, w = with_tag[tag], with_word[word]
        if b * n > h * w:
            cells = [(b, h, w), (h - b, h, n - w), (w - b, n - h, w), (n - h - w + b, n - h, n - w)]
            found[tag].append((2 * sum(o * math.log(o * n / (row * column)) for o, row, column in cells if o), word.encode(), b))
    return {(tag, word.decode(), b): score for tag, rows in found.items() for score, word, b in sorted(rows, key=lambda r: (round(r[0], 9), r[1]), reverse=True)[:k]}


def qualifying(folder):
    found = []
    for row in latest(read_rows(folder, "tweets")).values():
        tags = (row["entities"] or {}).get("hashtags")
        if tags and row["text"] and (row["lang"] or "").lower() == "es" and tags[0] and tags[0]["text"] is not None:
            found.append((tags[0]["text"].lower(), row))
    return found


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_hashtag_keywords(spark, tables, request):
    folder = request.getfixturevalue(tables)
    expected = expected_keywords([(tag, row["text"]) for tag, row in qualifying(folder)])
    got = {(row.hashtag, row.word, row.posts): row.score for row in typed.hashtag_keywords(spark, folder).collect()}
    assert set(got) == set(expected) and len(got) > 10
    assert all(math.isclose(got[key], expected[key], rel_tol=1e-9, abs_tol=1e-9) for key in got)


def test_words_of_a_text(spark):
    text = "Ñandú_1 #tag @name mail@host x#y https://a.b/c?d=é next HTTP://Z étude 日本 a-b, a"
    found = spark.createDataFrame([(text,), ("",), (None,)], "text string").select(keywords.text_words(F.col("text"))).collect()
    assert sorted(found[0][0]) == sorted(["ñandú_1", "mail", "x", "next", "étude", "日本", "a", "b"])
    assert [row[0] for row in found[1:]] == [[], None]


def test_reach_for_days(spark, tables_mid):
    accounts = defaultdict(set)
    for tag, row in qualifying(tables_mid):
        day = row["created_at"].date()
        for i in range(7):
            accounts[day + dt.timedelta(days=i), tag].add(row["user_id"])
    got = typed.hashtag_reach_for_days(spark, tables_mid).collect()
    assert {(row.last_day, row.hashtag) for row in got} == set(accounts) and len(got) == len(accounts)
    for row in got:
        exact = len(accounts[row.last_day, row.hashtag])
        assert abs(row.est_accounts - exact) <= max(1 if exact < 20 else 0, 0.05 * exact)
        assert row.last_day - row.first_day == dt.timedelta(days=6)


def test_reach_merges_accounts_of_several_days(spark):
    posts = spark.range(60_000).selectExpr("date_add(date'2026-03-01', int(id % 3)) AS day", "'sol' AS hashtag", "id div 6 AS user_id")
    [row] = audience.reach(audience.daily_account_sketches(posts), "hashtag").collect()
    assert abs(row.est_accounts - 10_000) < 500


def member(value, *names):
    for name in names:
        value = next((v for k, v in value.items() if k.lower() == name), None) if isinstance(value, dict) else None
    return value


def whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63 else None


def string(value):
    return value if isinstance(value, str) else None


def expected_posts(lines):
    last, deleted, bad = {}, set(), set()
    for row in sorted(lines, key=lambda r: (r["received_at"], r["file_name"].encode(), r["line_no"])):
        error, _ = bf.decode(row["value"])
        post = None if error == "bad_json" else json.loads(row["value"])
        withdraws = whole(member(post, "delete", "status", "id"))
        if withdraws is not None:
            deleted.add(withdraws)
        elif error:
            bad.add((row["file_name"], row["line_no"], row["value"], error))
        if error is None and whole(member(post, "id")) is not None:
            tags = [string(member(tag, "text")) for tag in member(post, "entities", "hashtags")]
            last[member(post, "id")] = (
                bf.created_at({"created_at": member(post, "created_at")}), whole(member(post, "user", "id")), string(member(post, "text")),
                string(member(post, "lang")), tuple(tags), whole(member(post, "retweet_count")), row["received_at"],
            )
    return {(post, *fields) for post, fields in last.items() if post not in deleted}, bad


def plain(post, created, *fields):
    return (post, created and created.replace(tzinfo=None), *fields[:-1], fields[-1].replace(tzinfo=None))


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_land_live_posts(spark, tables, request):
    folder = request.getfixturevalue(tables)
    expected, _ = expected_posts(read_rows(folder, "tweet_lines"))
    got = [plain(r.post_id, r.created_at, r.user_id, r.text, r.lang, tuple(r.hashtags), r.retweet_count, r.received_at) for r in landing.land_live_posts(spark, folder).collect()]
    assert set(got) == {plain(*row) for row in expected} and len(got) == len(expected) > 100


def line(post, **more):
    """A made-up capture line."""
    fields = {"id": post, "text": "Hola", "Lang": "es", "entities": {"hashtags": [{"text": "Sol"}]}, "created_at": "Sun Mar 01 00:04:02 +0000 2026"}
    return json.dumps({k: v for k, v in (fields | more).items() if v is not ...})


def test_landed_tables(spark, workdir):
    """Deletions before and after a post, a post without a time, bad lines, and a second run."""
    values = [
        line(1), '{"delete": {"status": {"id": 1}}}', '{"Delete": {"Status": {"ID": 2}}}', line(2), line(3, created_at="never"), line(3, created_at=...),
        line(4, text="old"), line(4, text="new", Retweet_Count=3), "not json", line("5"), '{"delete": {"status": {"id": "4"}}}', line(6, created_at="Mon Mar 02 23:30:00 -0100 2026"),
    ]
    schema = "file_name string, line_no long, received_at timestamp, value string"
    table = spark.createDataFrame([("f", i, START + dt.timedelta(minutes=i), value) for i, value in enumerate(values)], schema)
    landing.land_posts(table, workdir)
    posts = {row.post_id: row for row in landing.landed_posts(spark, workdir).collect()}
    assert set(posts) == {3, 4, 6}
    assert posts[3].created_at is None and posts[3].day is None
    assert (posts[4].text, posts[4].retweet_count, posts[4].lang, posts[4].hashtags) == ("new", 3, "es", ["Sol"])
    assert posts[6].day == dt.date(2026, 3, 3)
    assert {name for name in os.listdir(f"{workdir}/posts") if name.startswith("day=")} == {"day=2026-03-01", "day=2026-03-03", "day=__HIVE_DEFAULT_PARTITION__"}
    bad = spark.read.parquet(f"{workdir}/bad_lines").collect()
    assert {(row.line_no, row.value, row.error) for row in bad} == {(8, "not json", "bad_json"), (10, values[10], "bad_hashtags")}
    landing.land_posts(table.where("line_no = 6"), workdir)
    assert [row.text for row in landing.landed_posts(spark, workdir).collect()] == ["old"]
    assert spark.read.parquet(f"{workdir}/bad_lines").count() == 0
    with pytest.raises(ValueError):
        landing.land_posts(table, workdir, [workdir])
