"""Documents dealt into blocks, and blocks asking each other about keys.

Operators that compare every document with every other one send hashes, not
texts. A block is a group of whole documents of a few megabytes. It sends its
distinct hashes, packed, to buckets (ranges of the hash); a bucket sees one key
at most once from each block, however common the key is, and answers the blocks.
The block, grouped together with its answers, then looks at its texts again.
Number and size of the groups follow the size of the input, so none grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.llm.words import HashIndex, contains, pack_sorted, repeated, unpack_sorted

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
PARCEL = "__block int, __bucket int, __keys binary"


def group_count(spark: SparkSession, total_bytes: int, group_bytes: int = BLOCK_BYTES) -> int:
    """Groups of about ``group_bytes`` of text each, and one for each shuffle partition at least.

    Each block sends a row to each bucket, so there are fewer buckets than blocks: what
    a bucket holds of a text is several times smaller than the text.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), total_bytes // group_bytes + 1)


def text_bytes(documents: DataFrame, text: str) -> int:
    return documents.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def ordered_blocks(documents: DataFrame, key: str, count: int) -> DataFrame:
    """``documents`` with ``__block``: ranges of the numeric ``key`` with about as many
    rows each, numbered in its order; equal keys share a block, nulls come last."""
    fractions = [i / count for i in range(1, count)]
    cuts = documents.select(F.col(key).cast("double").alias("key")).approxQuantile("key", fractions, 0.2 / count) if fractions else []
    splits = [-np.inf, *sorted(set(cuts) or {0.0}), np.inf]
    at = "__position"
    cut = Bucketizer(splits=[float(x) for x in splits], inputCol="__as_double", outputCol=at, handleInvalid="keep")
    return cut.transform(documents.withColumn("__as_double", F.col(key).cast("double"))).select(
        F.coalesce(F.col(at), F.lit(len(splits) - 1)).cast("int").alias("__block"), *documents.columns
    )


def parcels(block: int, keys: np.ndarray, buckets: int, bits: int) -> pa.Table:
    """Ascending distinct keys below ``2**bits``, cut into one row for each bucket that has some."""
    edges = (np.arange(buckets + 1).astype(object) << bits) // buckets
    cuts = np.searchsorted(keys, np.array(edges[1:-1], dtype=np.uint64))
    parts = [(i, part) for i, part in enumerate(np.split(keys, cuts)) if len(part)]
    return pa.table(
        [
            pa.array([block] * len(parts), pa.int32()),
            pa.array([i for i, _ in parts], pa.int32()),
            pa.array([pack_sorted(part) for _, part in parts], pa.binary()),
        ],
        ["__block", "__bucket", "__keys"],
    )


def _opened(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """(block, keys) of a bucket, in the order of the blocks."""
    for i in np.argsort(table["__block"].to_numpy(), kind="stable"):
        yield table["__block"][int(i)].as_py(), unpack_sorted(table["__keys"][int(i)].as_py())


def _answers(bucket: int, found: list[tuple[int, np.ndarray]]) -> pa.Table:
    found = [(block, keys) for block, keys in found if len(keys)]
    return pa.table(
        [
            pa.array([block for block, _ in found], pa.int32()),
            pa.array([bucket] * len(found), pa.int32()),
            pa.array([pack_sorted(keys) for _, keys in found], pa.binary()),
        ],
        ["__block", "__bucket", "__keys"],
    )


def _in_several(table: pa.Table) -> pa.Table:
    blocks = list(_opened(table))
    several = repeated(np.concatenate([keys for _, keys in blocks]))
    return _answers(table["__bucket"][0].as_py(), [(block, keys[contains(several, keys)]) for block, keys in blocks])


def _in_earlier(table: pa.Table) -> pa.Table:
    blocks = list(_opened(table))
    several = repeated(np.concatenate([keys for _, keys in blocks]))
    index, seen, found = HashIndex(several), np.zeros(len(several), bool), []
    for block, keys in blocks:
        keys = keys[index.has(keys)]
        at = index.places(keys)
        found.append((block, keys[seen[at]]))
        seen[at] = True
    return _answers(table["__bucket"][0].as_py(), found)


def keys_in_several_blocks(sent: DataFrame) -> DataFrame:
    """From rows of :data:`PARCEL`: to each block, its keys that another block sent too."""
    return sent.groupBy("__bucket").applyInArrow(_in_several, PARCEL)


def keys_in_earlier_blocks(sent: DataFrame) -> DataFrame:
    """From rows of :data:`PARCEL`: to each block, its keys that a block of a smaller number sent too."""
    return sent.groupBy("__bucket").applyInArrow(_in_earlier, PARCEL)


def received(answers: pa.Table) -> np.ndarray:
    """All keys that a block got back, ascending."""
    parts = [unpack_sorted(keys.as_py()) for keys in answers["__keys"]]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
