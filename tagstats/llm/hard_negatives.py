"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels.

Candidates are written as Parquet blocks in the order of a Hilbert curve through the
space of the vectors, so that a block holds neighbours. A zone map gives for each block
the least and greatest value of each component, and its labels. By interval arithmetic
that bounds the inner products of an anchor with all rows of the block. Only blocks
that can hold something for an anchor's window of scores are read for it.

A window's lower end is first raised to what the anchor's own neighbourhood offers.
Anchors are dealt into parts and blocks into shelves; one task sees a part and a shelf.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstats.llm.blocks import ordered_blocks
from tagstats.llm.columns import with_computed
from tagstats.llm.vectors import matrix
from tagstats.operators.ranking import full_ranking
from tagstats.sources.scratch import scratch_path

BLOCK_ROWS = 1024
SHELF_BLOCKS = 16
ZONE_SHELF_BLOCKS = 1024
PART_REQUESTS = 8192
CHUNK = 512
CELL_BITS = 4
FARTHEST = 1 << 60
BLOCK = "block long, low array<long>, high array<long>, labels array<long>, ids array<long>, row_labels array<long>, vectors array<long>"
FOUND = "anchor long, positive long, positive_score long, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """For each row of coordinates below ``2**bits``, its place on a Hilbert curve as the
    bytes of one big number. Skilling's method: undo the turns of each level, then take the Gray code."""
    axes = cells.T.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        top, below = np.uint8(1 << level), np.uint8((1 << level) - 1)
        for axis in axes:
            turned = (axis & top) != 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & below).astype(np.uint8)
            axes[0] ^= np.where(turned, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & np.uint8(1 << level), np.uint8((1 << level) - 1), np.uint8(0))
    axes ^= turn
    planes = [(axes >> np.uint8(level)) & np.uint8(1) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def score_bounds(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each point with any vector of each block."""
    plus, minus = np.maximum(points, 0).astype(float), np.minimum(points, 0).astype(float)
    low, high = low.T.astype(float), high.T.astype(float)
    return plus @ low + minus @ high, plus @ high + minus @ low


def _write_index(rows: DataFrame, width: int, spread: float) -> DataFrame:
    """Blocks of ``BLOCK_ROWS`` rows in the order of the Hilbert curve, with their zone maps."""

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        cells = np.clip(matrix(batch.column("vector"), width) / spread * 2 + (1 << CELL_BITS >> 1), 0, (1 << CELL_BITS) - 1)
        return [pa.array([key.tobytes() for key in hilbert_keys(cells, CELL_BITS)], pa.binary())]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        vectors = matrix(table["vector"], width)
        block = [table["position"][0].as_py() // BLOCK_ROWS]
        columns = [[vectors.min(0)], [vectors.max(0)], [np.unique(table["label"])], [table["id"].to_numpy()], [table["label"].to_numpy()], [vectors.ravel()]]
        names = ["block", "low", "high", "labels", "ids", "row_labels", "vectors"]
        return pa.table([pa.array(block, pa.int64()), *(pa.array(column, pa.list_(pa.int64())) for column in columns)], names)

    placed = with_computed(rows, "place binary", place) if width else rows.withColumn("place", F.lit(b""))
    ranked = full_ranking(placed, order=[F.asc("place"), F.asc("id")]).drop("place").withColumn("position", F.col("position") - 1)
    return _saved(ranked.groupBy(F.expr(f"position div {BLOCK_ROWS}")).applyInArrow(pack, BLOCK))()


def _best(found: dict[str, np.ndarray], count: int) -> dict[str, np.ndarray]:
    """Of what was found for each request, the first ``count`` by score and id."""
    order = np.lexsort((found["id"], -found["score"], found["request"]))
    requests = found["request"][order]
    first = np.flatnonzero(np.append(True, requests[1:] != requests[:-1])) if len(order) else order
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return {name: values[order[place < count]] for name, values in found.items()}


def _saved(rows: DataFrame) -> Callable[[], DataFrame]:
    """Writes the rows to the shared scratch folder; each call reads them as a table of its own."""
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "hard-negatives")
    rows.write.parquet(path)
    return lambda: spark.read.parquet(path)


@dataclass
class _Search:
    """Looks for the ``count`` best rows for each request among the blocks of an index.

    A request has an anchor with its label, vector and own block, and the window from
    ``low`` to ``high`` in which scores must lie. Rows must have the anchor's label if
    ``same``, and another one otherwise.
    """

    width: int
    count: int
    same: bool

    def run(self, index: DataFrame, blocks: int, requests: DataFrame) -> DataFrame:
        """Rows of :data:`FOUND` with ``rank``, from 1 for the best."""
        parts = requests.count() // PART_REQUESTS + 1
        dealt = _saved(ordered_blocks(requests, "home", parts).withColumnRenamed("__block", "part"))
        # The blocks around each anchor say how good a row must be at least.
        around = dealt().select("part", F.expr(f"home div {SHELF_BLOCKS}").alias("shelf")).distinct()
        near = index.withColumn("shelf", F.expr(f"block div {SHELF_BLOCKS}")).join(around, "shelf")
        known = self._ranked(self._read(dealt().withColumn("shelf", F.expr(f"home div {SHELF_BLOCKS}")), near))
        known = known.where(F.col("rank") == self.count).select("anchor", "positive", F.col("score").alias("least"))
        raised = _saved(dealt().join(known, ["anchor", "positive"], "left").withColumn("low", F.greatest("low", "least")).drop("least"))
        wanted = _saved(self._wanted(index, blocks, raised(), parts).withColumn("shelf", F.expr(f"block div {SHELF_BLOCKS}")))
        asked = raised().join(wanted().select("part", "shelf").distinct(), "part")
        return self._ranked(self._read(asked, index.join(wanted(), "block")))

    def _matches(self, anchor_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        return (anchor_label[:, None] == label) == self.same

    def _wanted(self, index: DataFrame, blocks: int, requests: DataFrame, parts: int) -> DataFrame:
        """(part, block) of all blocks that can hold something for a request of the part."""

        def choose(asked: pa.Table, zones: pa.Table) -> pa.Table:
            needed = np.zeros(len(zones), bool)
            if len(asked) and len(zones):
                low, high, labels = matrix(zones["low"], self.width), matrix(zones["high"], self.width), zones["labels"].to_pylist()
                alone = np.array([own[0] if len(own) == 1 else None for own in labels], object)
                for begin in range(0, len(asked), CHUNK):
                    some = asked.slice(begin, CHUNK)
                    least, most = score_bounds(matrix(some["vector"], self.width), low, high)
                    fits = (most >= some["low"].to_numpy()[:, None]) & (least <= some["high"].to_numpy()[:, None])
                    for label in np.unique(some["label"]).tolist():
                        rows = some["label"].to_numpy() == label
                        holds = np.array([label in own for own in labels]) if self.same else alone != label
                        needed |= fits[rows].any(0) & holds
            chosen = zones["block"].to_numpy()[needed]
            part = zones["part"].to_numpy()[needed]
            return pa.table([pa.array(part, pa.int32()), pa.array(chosen, pa.int64())], ["part", "block"])

        shelves = F.sequence(F.lit(0), F.lit(blocks // ZONE_SHELF_BLOCKS))
        asked = requests.select("part", "label", "vector", "low", "high", F.explode(shelves).alias("shelf"))
        zones = index.select(
            "block", "low", "high", "labels", F.expr(f"int(block div {ZONE_SHELF_BLOCKS})").alias("shelf"),
            F.explode(F.sequence(F.lit(0), F.lit(parts))).alias("part"),
        )
        return asked.groupBy("part", "shelf").cogroup(zones.groupBy("part", "shelf")).applyInArrow(choose, "part int, block long")

    def _read(self, requests: DataFrame, blocks: DataFrame) -> DataFrame:
        """What each part's requests find on each of their shelves."""

        def look(asked: pa.Table, shelf: pa.Table) -> pa.Table:
            empty = np.zeros(0, np.int64)
            found = {"request": empty, "id": empty, "score": empty}
            if len(asked) and len(shelf):
                found = self._look(asked, shelf)
            chosen = asked.select(["anchor", "positive", "positive_score"]).take(pa.array(found["request"]))
            return chosen.append_column("id", pa.array(found["id"])).append_column("score", pa.array(found["score"]))

        blocks = blocks.select("part", "shelf", "low", "high", "ids", "row_labels", "vectors")
        return requests.groupBy("part", "shelf").cogroup(blocks.groupBy("part", "shelf")).applyInArrow(look, FOUND)

    def _look(self, asked: pa.Table, shelf: pa.Table) -> dict[str, np.ndarray]:
        anchors, labels, lows, highs = (asked[name].to_numpy() for name in ("anchor", "label", "low", "high"))
        points = matrix(asked["vector"], self.width)
        least, most = score_bounds(points, matrix(shelf["low"], self.width), matrix(shelf["high"], self.width))
        found = []
        for i in range(len(shelf)):
            ids, own, vectors = (np.array(shelf[name][i].values) for name in ("ids", "row_labels", "vectors"))
            vectors = vectors.reshape(len(ids), self.width).T.astype(float)
            touched = np.flatnonzero((most[:, i] >= lows) & (least[:, i] <= highs))
            for begin in range(0, len(touched), CHUNK):
                rows = touched[begin : begin + CHUNK]
                _, first, which = np.unique(anchors[rows], return_index=True, return_inverse=True)
                scores = (points[rows[first]].astype(float) @ vectors)[which].astype(np.int64)
                fits = (scores >= lows[rows, None]) & (scores <= highs[rows, None]) & (anchors[rows, None] != ids) & self._matches(labels[rows], own)
                request, at = np.nonzero(fits)
                found.append(_best({"request": rows[request], "id": ids[at], "score": scores[request, at]}, self.count))
        return _best({name: np.concatenate([part[name] for part in found]) for name in found[0]}, self.count) if found else {
            name: np.zeros(0, np.int64) for name in ("request", "id", "score")}

    def _ranked(self, found: DataFrame) -> DataFrame:
        best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= self.count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    key: str = "vec_id", label: str = "label", vector: str = "vector",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products with the anchor; the higher comes first, and the smaller id
    among equals. An anchor's positives are its best ``positives`` other rows of the same
    label. For each, ``negatives`` rows of other labels follow whose score lies between the
    two percentages of the positive's; fewer if there are fewer.

    ``vector`` holds arrays of whole numbers below 2**22, to keep scores exact. Shorter ones count as
    if zeros followed. Rows whose id, label or vector is null take no part, and of rows
    with the same id only the one with the least label and vector does.
    """
    named = vectors.where(is_anchor.isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("asks")
    ).dropna(subset=["id", "label", "vector"])
    rows = named.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    rows = _saved(rows)()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = rows.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("n"), (F.sum(square) / F.sum(F.size("vector"))).alias("square")).first()
    width, spread = facts["width"] or 0, max(facts["square"] or 0.0, 1.0) ** 0.5
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    index = _write_index(rows.drop("asks"), width, spread)
    blocks = facts["n"] // BLOCK_ROWS + 1
    homes = index.select(F.explode("ids").alias("id"), F.col("block").alias("home"))
    none = F.lit(None).cast("long")
    anchors = _saved(rows.where("asks").join(homes, "id").select(F.col("id").alias("anchor"), "label", "vector", "home"))()
    asked = anchors.select("*", F.lit(-1).cast("long").alias("positive"), none.alias("positive_score"), F.lit(-FARTHEST).alias("low"), F.lit(FARTHEST).alias("high"))
    best = _Search(width, positives, True).run(index, blocks, asked)
    least, most = (F.col("score") * percent / 100 for percent in window)
    windows = best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"), F.ceil(least).alias("low"), F.floor(most).alias("high"))
    found = _Search(width, negatives, False).run(index, blocks, anchors.join(windows.where("low <= high"), "anchor").select(*asked.columns))
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
