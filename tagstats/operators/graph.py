"""The hashtag co-occurrence graph: pair counts, connected clusters, PageRank.

Pairs are formed inside each post from its own distinct tags (bounded by the
post), then summed with map-side combining. The iterative algorithms keep one
row per node and one per edge, join them on the node (a shuffle the adaptive
planner may turn into a broadcast when its measured size is small), and cut
lineage with reliable checkpoints so a lost executor recomputes one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstats.sources.scratch import checkpoint

LABEL_COPIES = 16
RANK_CHECK_EVERY = 6
RANK_TOLERANCE = 1e-4
DAMPING = 0.85


def post_pairs(posts: DataFrame) -> DataFrame:
    """One row per (post, unordered pair of its distinct tags), ``tag_a < tag_b``."""
    tags = F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))
    first = posts.select(tags.alias("tags")).select("tags", F.explode("tags").alias("tag_a"))
    return first.select("tag_a", F.explode(F.filter("tags", lambda tag: tag > F.col("tag_a"))).alias("tag_b"))


def cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts containing both tags, per unordered pair of different tags."""
    return post_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def _both_directions(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b", cols: tuple[str, ...] = ()) -> DataFrame:
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *cols)
    backward = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), *cols)
    return forward.unionByName(backward)


def connected_components(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b") -> DataFrame:
    """Label every node with the smallest node of its component.

    In each round a node takes the least label among itself and its neighbours;
    every other round it takes the label of its label instead, which shortens long
    chains. A label is always a node of the same component no greater than the
    node, so labels only fall, and once a round over the neighbours changes nothing
    every node holds its component's least node. Each round is checkpointed with
    the labels before it, so the test for a change reads one small table.
    """
    arcs = checkpoint(_both_directions(edges, src, dst).distinct())
    labels = checkpoint(arcs.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        offered = arcs.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        )
        own = labels.select("node", "label", F.col("label").alias("old"))
        fresh = checkpoint(offered.unionByName(own).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old")))
        if fresh.where(F.col("label") != F.col("old")).isEmpty():
            return fresh.select("node", "label")
        labels = checkpoint(_labels_of_labels(fresh.select("node", "label")))


def _labels_of_labels(labels: DataFrame) -> DataFrame:
    """Each node with the label of its label. Nodes of one component may all have the
    same label, so each label's row is repeated and its nodes are dealt over the copies."""
    used = labels.select(F.col("label").alias("node")).distinct()
    parents = labels.join(used, "node", "left_semi").select(
        F.col("node").alias("label"), F.col("label").alias("parent"), F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))).alias("copy")
    )
    dealt = labels.withColumn("copy", F.pmod(F.xxhash64("node"), F.lit(LABEL_COPIES)).cast("int"))
    return dealt.join(parents, ["label", "copy"]).select("node", F.col("parent").alias("label"))


def clusters(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("hashtag"), F.col("label").alias("cluster"), "size")


def pagerank(edges: DataFrame, weight: str = "posts", damping: float = DAMPING, tolerance: float = RANK_TOLERANCE,
             src: str = "tag_a", dst: str = "tag_b") -> DataFrame:
    """Weighted PageRank of an undirected graph with uniform teleport; no rows without edges.

    A node passes its score to neighbours in proportion to edge weight. Scores start
    from each node's share of all edge weight, which a round without teleport leaves
    as it is. So if no score changes by more than ``r`` times its node's share, later
    rounds change none by more than ``damping`` times that, and what is still to come
    is at most ``r * damping / (1 - damping)`` shares. Rounds go on until that is within
    ``tolerance`` of every score above a tenth of the mean.

    Each round joins edge shares to scores on the source node and sums inflow per
    target node with map-side combining, so a hub's inflow is pre-summed in every task.
    Joins are by sorting: a broadcast would bring all scores to the driver in each round.
    """
    arcs = _both_directions(edges, src, dst, (weight,))
    out_weight = arcs.groupBy("src").agg(F.sum(weight).alias("__out"))
    shares = checkpoint(arcs.join(out_weight.hint("merge"), "src").select("src", "dst", (F.col(weight) / F.col("__out")).alias("share"), "__out"))
    nodes = checkpoint(shares.select("src", "__out").distinct())
    count, total = nodes.agg(F.count(F.lit(1)), F.sum("__out")).first()
    scores = nodes.select("src", (F.col("__out") / F.lit(float(total or 1))).alias("score"))
    if not count:
        return scores.withColumnRenamed("src", "hashtag")
    teleport = (1.0 - damping) / count
    part = F.col("__out") / F.lit(float(total))
    while True:
        for _ in range(RANK_CHECK_EVERY):
            before = scores
            inflow = shares.join(scores.hint("merge"), "src").groupBy(F.col("dst").alias("src")).agg(F.sum(F.col("share") * F.col("score")).alias("inflow"))
            scores = inflow.select("src", (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("score"))
        last = checkpoint(scores.join(before.withColumnRenamed("score", "old").hint("merge"), "src").join(nodes.hint("merge"), "src"))
        change, most = last.agg(
            F.max(F.abs(F.col("score") - F.col("old")) / part),
            F.max(F.when(F.col("score") > F.lit(0.1 / count), part / F.col("score"))),
        ).first()
        scores = last.select("src", "score")
        if change * damping / (1 - damping) * most <= tolerance:
            return scores.withColumnRenamed("src", "hashtag")
