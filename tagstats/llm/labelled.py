"""The texts that have a label, for operators that learn from a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` of at most ``size`` documents, chosen by a hash of ``key``.

    The ids are chosen among the labels before any text is looked at, so the texts of
    other documents are neither shuffled nor sorted. Labels that are null, and those
    without a document or whose text is null, give no row.

    Of many labels, only those with a low enough hash are sorted: about twice as many
    as wanted, however many there are.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("double").alias("__label"))
    labelled = picked.count()
    if labelled > 2 * size:
        picked = picked.where(F.xxhash64(key) < (2 * size << 64) // labelled - (1 << 63))
    picked = picked.orderBy(F.xxhash64(key), key, "__label").limit(size)
    texts = documents.where(F.col(text).isNotNull()).select(key, F.col(text).alias("__text"))
    return texts.join(F.broadcast(picked), key).select(F.col("__text").alias("text"), F.col("__label").alias("label"))
