"""Communities of hashtags against a plain-Python Louvain method."""

import random
from collections import Counter, defaultdict

from tagstats.operators import communities
from tagstats.plans import analysis


def quality(edges, community):
    total, inside, degree = sum(edges.values()), 0, Counter()
    for (a, b), weight in edges.items():
        degree[community[a]] += weight
        degree[community[b]] += weight
        inside += weight * (community[a] == community[b])
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


def louvain(edges, rng):
    """Every node's community, by the method of moving one node after the other."""
    total, where, graph = 2 * sum(edges.values()), {node: node for edge in edges for node in edge}, defaultdict(Counter)
    for (a, b), weight in edges.items():
        graph[a][b] += weight
        graph[b][a] += weight
    while True:
        label, degree = {node: node for node in graph}, {node: sum(near.values()) for node, near in graph.items()}
        size, changed, moved = Counter(degree), False, True
        while moved:
            moved = False
            for node in rng.sample(sorted(graph), len(graph)):
                own, links = label[node], Counter()
                for other, weight in graph[node].items():
                    links[label[other]] += weight * (other != node)
                size[own] -= degree[node]
                gain = {c: w * total - degree[node] * size[c] for c, w in links.items()} | {own: links[own] * total - degree[node] * size[own]}
                best = max(gain, key=gain.get)
                if gain[best] <= gain[own]:
                    best = own
                size[best] += degree[node]
                label[node] = best
                moved, changed = moved or best != own, changed or best != own
        if not changed:
            return where
        where = {node: label[c] for node, c in where.items()}
        joined = defaultdict(Counter)
        for node, near in graph.items():
            for other, weight in near.items():
                joined[label[node]][label[other]] += weight
        graph = joined


def check_communities(edges, rows):
    found = {row.node: row.community for row in rows}
    members = defaultdict(set)
    for node, community in found.items():
        members[community].add(node)
    assert len(found) == len(rows) and set(found) == {node for edge in edges for node in edge}
    assert all(row.size == len(members[row.community]) and row.community == min(members[row.community], key=str.encode) for row in rows)
    near = defaultdict(set)
    for a, b in edges:
        if found[a] == found[b]:
            near[a].add(b)
            near[b].add(a)
    for community, nodes in members.items():
        reached, todo = {community}, [community]
        while todo:
            fresh = near[todo.pop()] - reached
            reached |= fresh
            todo += fresh
        assert reached == nodes
    lowest = min(quality(edges, louvain(edges, random.Random(seed))) for seed in range(10))
    assert quality(edges, found) >= 0.9 * lowest
    return found, lowest


def test_hashtag_communities(spark, tables_mid):
    edges = {(r.tag_a, r.tag_b): r.posts for r in analysis.hashtag_cooccurrence_pairs(spark, tables_mid).collect() if r.posts >= 2}
    rows = analysis.hashtag_communities(spark, tables_mid).withColumnRenamed("hashtag", "node").collect()
    found, _ = check_communities(edges, rows)
    clusters = {row.hashtag: row.cluster for row in analysis.hashtag_clusters(spark, tables_mid).collect()}
    assert quality(edges, found) >= quality(edges, clusters)


def test_communities_of_made_up_graphs(spark):
    """Planted groups with a hub that all nodes know, a star, and a pair; rows in two orders."""
    rng = random.Random(3)
    edges = {(f"s{i:02d}", "star"): 1 for i in range(40)} | {("x", "y"): 9}
    for a in range(60):
        edges[f"n{a:02d}", "the hub"] = 1
        for b in range(a + 1, 60):
            if rng.random() < (0.6 if a // 15 == b // 15 else 0.03):
                edges[f"n{a:02d}", f"n{b:02d}"] = rng.randint(2, 5)
    rows = [(a, b, weight) for (a, b), weight in edges.items()]
    schema = "tag_a string, tag_b string, posts long"
    got = communities.communities(spark.createDataFrame(rows, schema)).collect()
    found, _ = check_communities(edges, got)
    assert all(found[f"n{a:02d}"] == f"n{a // 15 * 15:02d}" for a in range(60))
    again = communities.communities(spark.createDataFrame(rows[::-1], schema).repartition(5)).collect()
    assert set(got) == set(again)
    assert communities.communities(spark.createDataFrame([], schema)).count() == 0
