"""Unusual hours and the daily report against plain-Python statements."""

import datetime as dt
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

from tagstats.operators.anomalies import unusual_hours
from tagstats.plans import analysis, reports
from tests.test_cascades_landing_keywords import qualifying

START = dt.datetime(2026, 3, 1)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def expected_hours(counts):
    first, found = min(at for at, _ in counts), {}
    for (at, tag), cnt in counts.items():
        before = [counts.get((at - i * DAY, tag), 0) for i in range(1, 8)]
        usual = statistics.median(before)
        spread = max(1.4826 * statistics.median(abs(b - usual) for b in before), math.sqrt(usual), 1)
        if at - first >= 7 * DAY and (cnt - usual) / spread >= 3:
            found[at, tag] = (cnt, usual, round((cnt - usual) / spread, 9))
    return found


def rows_of(table):
    return {(row.window_start.replace(tzinfo=None), row.hashtag): (row.cnt, row.expected, round(row.score, 9)) for row in table.collect()}


def test_spikes_are_found_and_steady_use_is_not(spark):
    """Made-up counts: one steady tag, one with two spikes, one that is new."""
    counts = {}
    for hour in range(24 * 12):
        counts[START + hour * HOUR, "steady"] = 50 + hour % 24
        counts[START + hour * HOUR, "spiky"] = 90 if hour in (24 * 5 + 3, 24 * 9 + 3) else 4 + hour % 3
    counts[START + 10 * DAY, "new"], counts[START + 11 * DAY, "rare"] = 3, 2
    table = spark.createDataFrame([(at, tag, cnt) for (at, tag), cnt in counts.items()], "window_start timestamp, hashtag string, cnt long")
    found = rows_of(unusual_hours(table))
    assert found == expected_hours(counts)
    assert set(found) == {(START + 9 * DAY + 3 * HOUR, "spiky"), (START + 10 * DAY, "new")}
    assert unusual_hours(table.limit(0)).count() == 0


def test_hashtag_anomalies(spark, tables_mid):
    counts = {(row.window_start.replace(tzinfo=None), row.hashtag): row.cnt for row in analysis.hourly_hashtag_counts(spark, tables_mid).collect()}
    assert rows_of(analysis.hashtag_anomalies(spark, tables_mid)) == expected_hours(counts)


def expected_report(posts, n=10):
    """``posts``: (day, hashtag, row) of each post."""
    counts, own = defaultdict(Counter), defaultdict(list)
    for day, tag, row in posts:
        counts[day][tag] += 1
        own[day, tag].append(row)
    ranks = {day: {tag: i for i, (tag, _) in enumerate(sorted(c.items(), key=lambda x: (x[1], x[0].encode()), reverse=True), 1)} for day, c in counts.items()}
    found = set()
    for day, places in ranks.items():
        for tag, rank in places.items():
            if rank <= n:
                run = 1
                while ranks.get(day - run * DAY, {}).get(tag, n + 1) <= n:
                    run += 1
                best = max(own[day, tag], key=lambda row: (row["retweet_count"], row["post_id"]))
                accounts = len({row["user_id"] for row in own[day, tag]})
                found.add((day, rank, tag, counts[day][tag], ranks.get(day - DAY, {}).get(tag), run, accounts, best["post_id"], best["text"]))
    return found


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_daily_trend_report(spark, tables, request):
    folder = request.getfixturevalue(tables)
    expected = expected_report([(row["created_at"].date(), tag, row) for tag, row in qualifying(folder)])
    got = [tuple(row) for row in reports.daily_trend_report(spark, folder).collect()]
    assert set(got) == expected and len(got) == len(expected) > 20
    assert any(row[5] > 2 for row in got) and any(row[4] is None or row[4] > 10 for row in got)


def test_reports_are_replaced_and_in_order(spark, workdir):
    rows = [(START.date(), tag, i, i % 2, "made up", i) for i, tag in enumerate("aabbbc")] + [((START + DAY).date(), "a", 9, 1, None, 0)]
    posts = spark.createDataFrame(rows, "day date, hashtag string, post_id long, user_id long, text string, retweet_count int")
    reports.write_reports(reports.trend_report(posts), workdir)
    [name] = [name for name in os.listdir(f"{workdir}/day=2026-03-01") if name.endswith(".parquet")]
    assert [row.hashtag for row in spark.read.parquet(f"{workdir}/day=2026-03-01/{name}").collect()] == ["b", "a", "c"]
    reports.write_reports(reports.trend_report(posts.where("hashtag = 'a'")), workdir)
    assert {(row.day, row.hashtag, row.rank, row.days_running) for row in spark.read.parquet(workdir).collect()} == {(START.date(), "a", 1, 1), ((START + DAY).date(), "a", 1, 2)}
