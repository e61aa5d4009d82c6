"""Communities of a weighted graph: groups of nodes with more weight among them than
chance would give.

The Louvain method, with all nodes moving at once. In each round about half of the nodes,
chosen by a hash, may join the neighbouring community that raises modularity most; if all
could, two neighbours might trade places for ever. When few still move, each community
becomes one node and the rounds begin again, until that brings no gain. At the end single
nodes may move once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.operators.graph import connected_components
from tagstats.sources.scratch import scratch_path

ROUNDS = 6  # before communities become nodes
FEW_MOVES = 0.01  # of all nodes: then they do at once
LEAST_GAIN = 1e-3


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written and read again. A checkpoint would keep what the planner knows about
    equal columns, which grows with every round until planning takes longer than the work."""
    path = scratch_path(rows.sparkSession, "communities")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def modularity(arcs: DataFrame, labels: DataFrame) -> float:
    """The share of weight inside communities, less what chance would give. ``arcs`` has
    ``src, dst, weight`` for both directions; ``labels`` has ``node, community``."""
    source = labels.select(F.col("node").alias("src"), F.col("community").alias("from"))
    target = labels.select(F.col("node").alias("dst"), F.col("community").alias("to"))
    sums = arcs.join(source, "src").join(target, "dst").groupBy("from").agg(
        F.sum("weight").alias("all"), F.sum(F.when(F.col("from") == F.col("to"), F.col("weight")).otherwise(0)).alias("inside")
    )
    inside, total, squares = sums.agg(F.sum("inside"), F.sum("all"), F.sum(F.col("all").cast("double") * F.col("all"))).first()
    return inside / total - squares / total**2 if total else 0.0


def _moved(arcs: DataFrame, labels: DataFrame, total: int, turn: int) -> DataFrame:
    """``labels`` (``node, degree, community``) after one round, with ``moved``."""
    near = arcs.where("src != dst").join(labels.select(F.col("node").alias("dst"), "community"), "dst")
    own_links = labels.select("node", "community", F.lit(0).cast("long").alias("weight"))
    links = near.select(F.col("src").alias("node"), "community", "weight").unionByName(own_links)
    links = links.groupBy("node", "community").agg(F.sum("weight").alias("weight"))
    sizes = labels.groupBy("community").agg(F.sum("degree").alias("all"))
    own = labels.select("node", "degree", F.col("community").alias("own"))
    stays = F.col("community") == F.col("own")
    others = F.col("all") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight").cast("double") * total - F.col("degree").cast("double") * others
    # The greatest gain; among equals the present community, then the smallest.
    best = F.min(F.struct((-gain).alias("loss"), (~stays).alias("leaves"), "community")).alias("best")
    options = links.join(sizes, "community").join(own, "node").groupBy("node", "degree", "own").agg(best)
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    chosen = F.when(may_move, F.col("best.community")).otherwise(F.col("own"))
    return options.select("node", "degree", chosen.alias("community"), (chosen != F.col("own")).alias("moved"))


def _settled(arcs: DataFrame, start: DataFrame, total: int) -> DataFrame:
    """``node, community`` after rounds from the communities in ``start``."""
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    labels = _stored(degrees.join(start, "node"))
    few, quiet = FEW_MOVES * labels.count(), 0
    for turn in range(ROUNDS):
        after = _stored(_moved(arcs, labels, total, turn))
        labels = after.drop("moved")
        quiet = quiet + 1 if after.where("moved").count() <= few else 0
        if quiet == 2:  # in one round alone, the nodes that want to move may lack their turn
            break
    return labels.select("node", "community")


def communities(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b", weight: str = "posts") -> DataFrame:
    """``node, community, size``: every node of an undirected graph with its community,
    named after its smallest node. The same edges give the same result in any order.

    A round joins arcs with one row a node, and sums weights within tasks first. The edges
    within a community connect all its nodes: what falls apart is split at the end, which
    never lowers modularity.
    """
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("long").alias("weight"))
    first = _stored(forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))
    nodes = _stored(first.select(F.col("src").alias("node")).distinct().withColumn("community", F.col("node")))
    total = first.agg(F.sum("weight")).first()[0] or 0
    arcs, best = first, modularity(first, nodes)
    while total:
        alone = arcs.select(F.col("src").alias("node")).distinct().withColumn("community", F.col("node"))
        new = _settled(arcs, alone, total).toDF("community", "joined")
        joined = _stored(nodes.join(new, "community").select("node", F.col("joined").alias("community")))
        reached = modularity(first, joined)
        if reached <= best + LEAST_GAIN:
            break
        nodes, best = joined, reached
        source, target = new.toDF("src", "from"), new.toDF("dst", "to")
        arcs = _stored(arcs.join(source, "src").join(target, "dst").groupBy(F.col("from").alias("src"), F.col("to").alias("dst")).agg(F.sum("weight").alias("weight")))
    if total:  # single nodes that were carried along may now belong elsewhere
        moved = _settled(first, nodes, total)
        nodes = moved if modularity(first, moved) > best else nodes
    source, target = nodes.toDF("src", "from"), nodes.toDF("dst", "to")
    inner = first.join(source, "src").join(target, "dst").where(F.col("from") == F.col("to"))
    alone = nodes.select("node", F.col("node").alias("label"))
    parts = connected_components(inner.select("src", "dst"), "src", "dst").unionByName(alone).groupBy("node").agg(F.min("label").alias("community"))
    sizes = parts.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return parts.join(sizes, "community").select("node", "community", "size")
