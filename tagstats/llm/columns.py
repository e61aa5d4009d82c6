"""New columns computed from Arrow batches in numpy, beside the columns a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


PART_BYTES = 4 << 20


def in_parts(batch: pa.RecordBatch, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``size`` bytes."""
    rows = len(batch) * size // max(batch.nbytes, size) or 1
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def with_computed(rows: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``rows`` with the columns of the DDL string ``added``, whose arrays ``compute``
    returns for each batch. Columns that already have such a name are replaced.

    Batches are computed in parts of about ``PART_BYTES``, so that what a task holds
    besides the batch itself does not grow with it."""
    fields = StructType.fromDDL(added)
    kept = rows.drop(*[name for name in fields.names if name in rows.columns])
    # Columns to be replaced may be what is computed from, so they are sent under another name.
    sent = rows.select(*kept.columns, *[F.col(name).alias(f"__old_{name}") for name in rows.columns if name not in kept.columns])
    names, width = [*kept.columns, *fields.names], len(kept.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                given = part.rename_columns([name.removeprefix("__old_") for name in part.schema.names])
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *compute(given)], names)

    return sent.mapInArrow(run, StructType([*kept.schema.fields, *fields.fields]))


def fold(key: Column, folds: int) -> Column:
    """A number below ``folds`` that depends only on the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds
