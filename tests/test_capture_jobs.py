"""Capture queries against the plain-Python statement of the same rules."""

from collections import Counter, defaultdict

import pytest

from tagstats.plans import capture
from tests import bruteforce as bf
from tests.conftest import read_rows


@pytest.fixture(scope="module", params=["tables_small", "tables_odd"])
def case(request):
    tables = request.getfixturevalue(request.param)
    rows = bf.decoded_rows(read_rows(tables, "tweet_lines"))
    return tables, rows


def _key(r):
    return (r["file_name"], r["line_no"])


def test_parse_posts(spark, case):
    tables, rows = case
    expected = {_key(r): (r["text"], r["lang"], r["hashtags"]) for r in rows if r["error"] is None}
    got = {(r.file_name, r.line_no): (r.text, r.lang, r.hashtags) for r in capture.parse_posts(spark, tables).collect()}
    assert got == expected


def test_clean_rows_and_first_tags(spark, case):
    tables, rows = case
    cleaned = bf.cleaned(rows)
    expected = {_key(r): (r["hashtags"], r["text"], r["lang"]) for r in cleaned}
    got = {(r.file_name, r.line_no): (r.hashtags, r.text, r.lang) for r in capture.clean_post_rows(spark, tables).collect()}
    assert got == expected
    firsts = {(r.file_name, r.line_no): r.hashtag for r in capture.first_hashtag_per_post(spark, tables).collect()}
    assert firsts == {k: v[0][0] for k, v in expected.items()}


def test_trending_and_full_counts(spark, case):
    tables, rows = case
    counts = bf.count_first(bf.cleaned(rows))
    full = capture.trending_full_counts(spark, tables).collect()
    assert [(r.hashtag, r.cnt) for r in full] == sorted(counts.items(), key=lambda kv: kv[0].encode())
    top = [(r.hashtag, r.cnt) for r in capture.trending_hashtags(spark, tables).collect()]
    assert top == bf.top(counts, 10)
    assert sum(counts.values()) == len(bf.cleaned(rows))


def test_trending_all_tags(spark, case):
    tables, rows = case
    counts = Counter(t for r in bf.cleaned(rows) for t in r["hashtags"])
    got = [(r.hashtag, r.cnt) for r in capture.trending_all_tags(spark, tables).collect()]
    assert got == bf.top(counts, 10)


def test_trending_folded_case(spark, case):
    tables, rows = case
    counts = bf.count_first(bf.cleaned(rows, fold=True))
    got = [(r.hashtag, r.cnt) for r in capture.trending_folded_case(spark, tables).collect()]
    assert got == bf.top(counts, 10)


@pytest.mark.parametrize("fold", [False, True])
def test_clean_posts(spark, case, fold):
    tables, rows = case
    expected = Counter((tuple(r["hashtags"]), r["text"], r["lang"]) for r in bf.cleaned(rows, fold=fold))
    query = capture.clean_posts_folded if fold else capture.clean_posts
    got = {(tuple(r.hashtags), r.text, r.lang): r.cnt for r in query(spark, tables).collect()}
    assert got == dict(expected)
    if fold:
        assert all(t == t.lower() for key in got for t in key[0])


def test_most_repeated_posts(spark, case):
    tables, rows = case
    counted = Counter((tuple(r["hashtags"]), r["text"], r["lang"]) for r in bf.cleaned(rows))
    got = capture.most_repeated_posts(spark, tables).collect()
    order = sorted(counted.items(), key=lambda kv: (kv[1], kv[0][1].encode(), " ".join(kv[0][0]).encode()), reverse=True)
    assert [((tuple(r.hashtags), r.text, r.lang), r.cnt) for r in got] == order[:10]


def test_posts_per_language(spark, case):
    tables, rows = case
    valid = [r for r in rows if r["error"] is None]
    stats = defaultdict(lambda: [0, 0, set()])
    for r in valid:
        s = stats[r["lang"]]
        s[0] += 1
        if r["hashtags"] and r["text"] != "":
            s[1] += 1
            s[2].add(r["hashtags"][0])
    expected = {k: (v[0], v[1], len(v[2])) for k, v in stats.items()}
    got = {r.lang: (r.posts, r.tagged, r.distinct_first_tags) for r in capture.posts_per_language(spark, tables).collect()}
    assert got == expected


def test_trending_by_language(spark, case):
    tables, rows = case
    per_lang = defaultdict(Counter)
    for r in bf.cleaned(rows, lang=None):
        per_lang[r["lang"]][r["hashtags"][0]] += 1
    expected = {(lang, tag): (cnt, i + 1) for lang, c in per_lang.items() for i, (tag, cnt) in enumerate(bf.top(c, 5))}
    got = {(r.lang, r.hashtag): (r.cnt, r.rank) for r in capture.trending_by_language(spark, tables).collect()}
    assert got == expected


def test_validation_by_file_and_quarantine(spark, case):
    tables, rows = case
    per_file = defaultdict(lambda: [0, 0, None, None])
    for r in rows:
        s = per_file[r["file_name"]]
        s[0] += 1
        s[1] += r["error"] is not None
        s[2] = r["received_at"] if s[2] is None else min(s[2], r["received_at"])
        s[3] = r["received_at"] if s[3] is None else max(s[3], r["received_at"])
    got = {r[0]: list(r[1:]) for r in capture.validation_summary_by_file(spark, tables).select("file_name", "lines", "bad_lines", "first_received", "last_received").collect()}
    assert got == {k: [v[0], v[1], *(t and t.replace(tzinfo=None) for t in v[2:])] for k, v in per_file.items()}
    bad = {(r.file_name, r.line_no): (r.value, r.error) for r in capture.quarantine_bad_lines(spark, tables).collect()}
    assert bad == {_key(r): (r["value"], r["error"]) for r in rows if r["error"] is not None}


def test_clean_then_count_equals_full_counts(spark, case):
    tables, _ = case
    chained = [(r.hashtag, r.cnt) for r in capture.clean_then_count_hashtags(spark, tables).collect()]
    direct = [(r.hashtag, r.cnt) for r in capture.trending_full_counts(spark, tables).collect()]
    assert chained == direct


def test_export_lines_round_trip(spark, case):
    tables, _ = case
    exported = capture.export_hashtag_counts_text(spark, tables).collect()
    counts = {r.hashtag: r.cnt for r in capture.trending_full_counts(spark, tables).collect()}
    for r in exported:
        if any(c in r.hashtag for c in "\t\r\n"):
            assert r.line is None
        else:
            assert bf.parse_count_line(r.line) == (r.hashtag, counts[r.hashtag])
    assert [r.hashtag for r in exported] == sorted(counts, key=lambda k: k.encode())
