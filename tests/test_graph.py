"""Co-occurrence pairs, clusters and PageRank against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tagstats.operators import graph
from tagstats.plans import analysis
from tests import bruteforce as bf
from tests.conftest import read_rows


@pytest.fixture(scope="module")
def pairs(tables_small):
    rows = bf.decoded_rows(read_rows(tables_small, "tweet_lines"))
    c = Counter()
    for r in bf.cleaned(rows):
        tags = sorted({t for t in r["hashtags"] if t is not None}, key=lambda t: t.encode())
        c.update(combinations(tags, 2))
    return c


def test_cooccurrence(spark, tables_small, pairs):
    got = {(r.tag_a, r.tag_b): r.posts for r in analysis.hashtag_cooccurrence_pairs(spark, tables_small).collect()}
    assert got == dict(pairs)


def test_clusters(spark, tables_small, pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb, key=lambda t: t.encode())] = min(ra, rb, key=lambda t: t.encode())
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        smallest = min(group, key=lambda t: t.encode())
        for node in group:
            expected[node] = (smallest, len(group))
    got = {r.hashtag: (r.cluster, r.size) for r in analysis.hashtag_clusters(spark, tables_small).collect()}
    assert got == expected


def test_clusters_on_made_up_chain(spark):
    edges = spark.createDataFrame([("b", "c", 2), ("a", "b", 2), ("x", "y", 3), ("c", "d", 5)], "tag_a string, tag_b string, posts long")
    got = {r.hashtag: (r.cluster, r.size) for r in graph.clusters(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2)}


def _pagerank(edges, d=0.85):
    nodes = sorted({n for e in edges for n in e[:2]})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, n in edges:
        w[index[a], index[b]] += n
        w[index[b], index[a]] += n
    transition = w / w.sum(axis=1, keepdims=True)
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        x = (1 - d) / len(nodes) + d * transition.T @ x
    return dict(zip(nodes, x))


def test_pagerank(spark, tables_small, pairs):
    expected = _pagerank([(a, b, n) for (a, b), n in pairs.items()])
    got = {r.hashtag: r.score for r in analysis.hashtag_pagerank(spark, tables_small).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    floor = 1 / (10 * len(expected))
    for node, score in expected.items():
        if score > floor:
            assert abs(got[node] - score) <= 1e-4 * score


def test_clusters_on_long_made_up_chain(spark):
    # A path of 60 made-up tags listed in reverse, so labels must travel the whole chain.
    names = [f"t{i:03d}" for i in range(60)]
    rows = [(names[i + 1], names[i], 2) for i in reversed(range(59))]
    edges = spark.createDataFrame(rows, "tag_a string, tag_b string, posts long")
    got = {r.hashtag: (r.cluster, r.size) for r in graph.clusters(edges).collect()}
    assert got == {n: ("t000", 60) for n in names}


def test_pagerank_keeps_scores_off_the_driver(spark, monkeypatch):
    """No round broadcasts the scores, however few they are."""
    plans, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(graph, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df))
    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("a", "c", 3)], "tag_a string, tag_b string, posts long")
    assert sum(row.score for row in graph.pagerank(edges).collect()) == pytest.approx(1)
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
