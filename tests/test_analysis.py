"""Time series, audiences, sketches, lateness and re-deliveries against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tagstats.plans import analysis, capture
from tests import bruteforce as bf
from tests.conftest import read_rows


@pytest.fixture(scope="module", params=["tables_small", "tables_odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    rows = bf.decoded_rows(read_rows(tables, "tweet_lines"))
    return tables, rows


def _timed(rows):
    return [r for r in bf.cleaned(rows) if r["created_at"] is not None]


def _daily(rows):
    return Counter((r["created_at"].date(), r["hashtags"][0]) for r in _timed(rows))


def test_daily_and_hourly_counts(spark, case):
    tables, rows = case
    got = {(r.day, r.hashtag): r.cnt for r in analysis.daily_hashtag_counts(spark, tables).collect()}
    assert got == dict(_daily(rows))
    hourly = Counter((r["created_at"].replace(minute=0, second=0, tzinfo=None), r["hashtags"][0]) for r in _timed(rows))
    got_h = {(r.window_start, r.hashtag): r.cnt for r in analysis.hourly_hashtag_counts(spark, tables).collect()}
    assert got_h == dict(hourly)


def test_daily_top_and_rising(spark, case):
    tables, rows = case
    daily = _daily(rows)
    per_day = defaultdict(Counter)
    for (day, tag), cnt in daily.items():
        per_day[day][tag] = cnt
    expected = {(d, t): (c, i + 1) for d, cc in per_day.items() for i, (t, c) in enumerate(bf.top(cc, 10))}
    got = {(r.day, r.hashtag): (r.cnt, r.rank) for r in analysis.daily_top_hashtags(spark, tables).collect()}
    assert got == expected
    first = min(per_day)
    rising = {}
    for day, cc in per_day.items():
        if day == first:
            continue
        prev = per_day.get(day - dt.timedelta(days=1), Counter())
        growth = Counter({t: c - prev.get(t, 0) for t, c in cc.items() if c - prev.get(t, 0) > 0})
        for i, (t, g) in enumerate(bf.top(growth, 10)):
            rising[(day, t)] = (cc[t], prev.get(t, 0), g, i + 1)
    got_r = {(r.day, r.hashtag): (r.cnt, r.prev_cnt, r.growth, r.rank) for r in analysis.rising_hashtags(spark, tables).collect()}
    assert got_r == rising


def test_trending_rolling_24h(spark, case):
    tables, rows = case
    windows = defaultdict(Counter)
    for r in _timed(rows):
        hour = r["created_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for later in range(1, 25):
            windows[hour + dt.timedelta(hours=later)][r["hashtags"][0]] += 1
    expected = {(end, tag): (cnt, i + 1) for end, c in windows.items() for i, (tag, cnt) in enumerate(bf.top(c, 10))}
    got = {(r.window_end, r.hashtag): (r.cnt, r.rank) for r in analysis.trending_rolling_24h(spark, tables).collect()}
    assert got == expected


def test_first_seen(spark, case):
    tables, rows = case
    seen = {}
    for r in _timed(rows):
        t = r["hashtags"][0]
        a, b, n = seen.get(t, (r["created_at"], r["created_at"], 0))
        seen[t] = (min(a, r["created_at"]), max(b, r["created_at"]), n + 1)
    got = {r.hashtag: (r.first_seen, r.last_seen, r.posts) for r in analysis.hashtag_first_seen(spark, tables).collect()}
    assert got == {t: (a.replace(tzinfo=None), b.replace(tzinfo=None), n) for t, (a, b, n) in seen.items()}


def test_users_exact_and_estimated(spark, case):
    tables, rows = case
    per_tag = defaultdict(list)
    for r in bf.cleaned(rows):
        per_tag[r["hashtags"][0]].append(r["user_id"])
    expected = {}
    for t, users in per_tag.items():
        known = Counter(u for u in users if u is not None)
        expected[t] = (len(users), len(known), max(known.values()) if known else None)
    got = {r.hashtag: (r.posts, r.users, r.top_user_posts) for r in analysis.hashtag_distinct_users(spark, tables).collect()}
    assert got == expected
    for r in analysis.approx_hashtag_users(spark, tables).collect():
        posts, users, _ = expected[r.hashtag]
        assert r.posts == posts
        assert abs(r.est_users - users) <= (1 if users < 20 else 0.05 * users)


def test_approx_distinct_per_day(spark, case):
    tables, rows = case
    exact = defaultdict(set)
    for (day, tag) in _daily(rows):
        exact[day].add(tag)
    got = {r.day: r.distinct_tags for r in analysis.approx_distinct_hashtags(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, tags in exact.items():
        assert abs(got[day] - len(tags)) <= 0.05 * len(tags)


def test_heavy_hitters(spark, case):
    tables, rows = case
    counts = Counter(t for r in bf.cleaned(rows) for t in r["hashtags"])
    n = sum(counts.values())
    got = {r.hashtag: r.est_cnt for r in analysis.approx_heavy_hitters(spark, tables).collect()}
    for tag, c in counts.items():
        if c > 0.01 * n:
            assert tag in got
        if c < 0.005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.001 * n


def test_late_arrival(spark, case):
    tables, rows = case
    stats = defaultdict(lambda: [0, 0, None])
    for r in rows:
        if r["error"] is None and r["created_at"] is not None:
            delay = math.floor(r["received_at"].timestamp()) - int(r["created_at"].timestamp())
            s = stats[r["created_at"].date()]
            s[0] += 1
            s[1] += delay > 3600
            s[2] = delay if s[2] is None else max(s[2], delay)
    got = {r.day: (r.lines, r.late_lines, r.max_delay_s) for r in analysis.late_arrival_report(spark, tables).collect()}
    assert got == {k: tuple(v) for k, v in stats.items()}


def _arrival(r):
    return (r["received_at"], r["file_name"].encode(), r["line_no"])


def test_distinct_posts_and_trending_once(spark, case):
    tables, rows = case
    best, copies = {}, Counter()
    for r in rows:
        if r["error"] is None and r["post_id"] is not None:
            copies[r["post_id"]] += 1
            if r["post_id"] not in best or _arrival(r) < _arrival(best[r["post_id"]]):
                best[r["post_id"]] = r
    got = {r.post_id: (r.file_name, r.line_no, r.copies) for r in analysis.distinct_posts_by_id(spark, tables).collect()}
    assert got == {k: (v["file_name"], v["line_no"], copies[k]) for k, v in best.items()}
    first = {}
    counts = Counter()
    for r in bf.cleaned(rows):
        if r["post_id"] is None:
            counts[r["hashtags"][0]] += 1
        elif r["post_id"] not in first or _arrival(r) < _arrival(first[r["post_id"]]):
            first[r["post_id"]] = r
    counts.update(r["hashtags"][0] for r in first.values())
    got_t = [(r.hashtag, r.cnt) for r in analysis.trending_distinct_posts(spark, tables).collect()]
    assert got_t == bf.top(counts, 10)


def _raw_tags(value):
    def member(obj, name):
        if not isinstance(obj, dict):
            return None
        for k, v in obj.items():
            if k.lower() == name:
                return v
        return None
    doc = bf.loads_strict(value)
    tags = member(member(doc, "entities"), "hashtags")
    if not isinstance(tags, list):
        return []
    return [t for t in (member(h, "text") for h in tags) if isinstance(t, str)]


def test_case_variants(spark, case):
    tables, _ = case
    forms = Counter()
    for raw in read_rows(tables, "tweet_lines"):
        if bf.decode(raw["value"])[0] is None:
            forms.update(_raw_tags(raw["value"]))
    folded = defaultdict(lambda: [0, 0])
    for form, uses in forms.items():
        folded[form.lower()][0] += 1
        folded[form.lower()][1] += uses
    expected = {k: tuple(v) for k, v in folded.items() if v[0] >= 2}
    got = {r.folded: (r.variants, r.uses) for r in analysis.hashtag_case_variants(spark, tables).collect()}
    assert got == expected


def test_sampled_trending_estimates(spark, tables_mid):
    exact = {r.hashtag: r.cnt for r in capture.trending_full_counts(spark, tables_mid).collect()}
    rows = analysis.sampled_trending(spark, tables_mid).collect()
    assert len(rows) == 10
    assert [r.sample_cnt for r in rows] == sorted((r.sample_cnt for r in rows), reverse=True)
    for r in rows:
        assert r.est_cnt == 10 * r.sample_cnt
        assert math.isclose(r.rel_error, r.sample_cnt**-0.5)
        # five standard deviations of a count sampled at one in ten
        assert abs(r.est_cnt - exact[r.hashtag]) <= 5 * math.sqrt(9 * exact[r.hashtag])


def test_each_day_and_post_is_decoded_once(spark, tables_small):
    for query in (analysis.approx_heavy_hitters, analysis.trending_distinct_posts):
        plan = query(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == 1
    # The daily counts are stored before they are compared, so no file is read again.
    assert "parquet" not in analysis.rising_hashtags(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
