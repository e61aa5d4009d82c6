"""Properties of ranking and counting on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagstats.operators import counting, ranking

# Generated keys mix cases, accents and a few non-Latin capitals.
KEYS = st.text(alphabet="aAbBíÍİΣσς_1", min_size=0, max_size=4)
PAIRS = st.lists(st.tuples(KEYS, st.integers(min_value=0, max_value=5)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, pairs, parts):
    return spark.createDataFrame(pairs or [], "hashtag string, cnt long").repartition(parts)


@SETTINGS
@given(PAIRS, st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=12))
def test_top_n_is_a_prefix_and_matches_full_ranking(spark, pairs, parts, n):
    counts = counting.sum_by_key(_frame(spark, pairs, parts))
    top_n = [tuple(r) for r in ranking.top_n(counts, n).collect()]
    top_n1 = [tuple(r) for r in ranking.top_n(counts, n + 1).collect()]
    assert top_n == top_n1[: len(top_n)]
    ranked = sorted(ranking.full_ranking(counts).collect(), key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert [(r.hashtag, r.cnt) for r in ranked][: len(top_n)] == top_n
    expected = Counter()
    for k, c in pairs:
        expected[k] += c
    assert len(top_n) == min(n, len(expected))
    assert sorted((r.hashtag, r.cnt) for r in ranked) == sorted(expected.items())


@SETTINGS
@given(PAIRS, st.integers(min_value=1, max_value=6))
def test_counts_do_not_depend_on_partitioning(spark, pairs, parts):
    one = sorted(map(tuple, counting.sum_by_key(_frame(spark, pairs, 1)).collect()))
    many = sorted(map(tuple, counting.sum_by_key(_frame(spark, pairs, parts)).collect()))
    assert one == many
    distinct_one = sorted(map(tuple, ranking.distinct_count_pairs(_frame(spark, pairs, 1)).collect()))
    assert distinct_one == sorted(set(pairs))


@SETTINGS
@given(PAIRS)
def test_top_k_per_group_matches_sorting(spark, pairs):
    rows = [(k[:1], k, c) for k, c in pairs]
    df = spark.createDataFrame(rows or [], "grp string, hashtag string, cnt long")
    df = df.dropDuplicates(["grp", "hashtag"])
    got = {(r.grp, r.hashtag): r.rank for r in ranking.top_k_per_group(df, ["grp"], ranking.rank_order(), 2).collect()}
    groups = {}
    for r in df.collect():
        groups.setdefault(r.grp, []).append((r.cnt, r.hashtag.encode(), r.hashtag))
    expected = {}
    for g, items in groups.items():
        for i, (_, _, h) in enumerate(sorted(items, reverse=True)[:2]):
            expected[(g, h)] = i + 1
    assert got == expected
