"""A stored table that grows by batches and counts each batch once.

A batch writes only its own changes, to a new folder under ``changes``, and then one
row per batch id to ``log``. Readers combine the changes that the log names, so what a
batch writes does not depend on the size of the table, and a batch that failed halfway
stays unseen. A batch id found in the log is not applied again.

Every tenth batch also writes the last ten changes as one, every hundredth the last
hundred, and so on, and notes this in ``folds``. So a reader opens few folders however
many batches there were, and each row is written again only once for each power of ten.
Folders that were folded into others stay, so readers that still use them do not fail.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "batch_id string, change string, version long"
FOLDS_SCHEMA = "change string, first long, last long"
FOLDED = 10
COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Layout:
    """Columns of a stored table, and how changes add up to its rows.

    ``combine`` names ``sum``, ``min`` or ``max`` for columns; rows that agree in all
    others become one. Without it, rows stay as written. With ``latest``, only the
    last batch's rows count.
    """

    schema: str
    combine: dict[str, str] = field(default_factory=dict)
    latest: bool = False


class CommittedTable:
    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def applied(self) -> DataFrame:
        """``batch_id``, ``change`` and ``version`` of all batches so far."""
        return self._read("log", LOG_SCHEMA)

    def holds(self, batch_id: str) -> bool:
        return not self.applied().where(F.col("batch_id") == batch_id).isEmpty()

    def not_applied(self, rows: DataFrame, batch_column: str) -> DataFrame:
        """The rows whose batch, named in ``batch_column``, is still to be added."""
        done = self.applied().select(F.col("batch_id").alias("__done"))
        return rows.join(done, F.col(batch_column).eqNullSafe(F.col("__done")), "left_anti")

    def changes(self, after: int = 0) -> list[str]:
        """The fewest changes that hold all batches later than version ``after``."""
        folds = self._read("folds", FOLDS_SCHEMA).where(F.col("first") > after)
        wider = folds.select(F.col("first").alias("from"), F.col("last").alias("to"))
        outer = folds.join(wider, F.expr("from <= first AND last <= to AND to - from > last - first"), "left_anti")
        log = self.applied().where(F.col("version") > after).select("change", "version").distinct()
        single = log.join(wider, F.expr("version BETWEEN from AND to"), "left_anti")
        return sorted(row["change"] for row in outer.select("change").union(single.select("change")).collect())

    def current(self) -> DataFrame:
        """The table's rows; none before the first batch."""
        if self.layout.latest:
            last = self.applied().agg(F.max_by("change", "version")).first()[0]
            return self._rows([last] if last else [])
        return self._rows(self.changes())

    def _rows(self, names: list[str]) -> DataFrame:
        """What the named changes add up to."""
        if not names:
            return self.spark.createDataFrame([], self.layout.schema)
        changes = self.spark.read.schema(self.layout.schema).parquet(*[f"{self.root}/changes/change={name}" for name in names])
        combine = self.layout.combine
        if not combine:
            return changes
        keys = [name for name in changes.columns if name not in combine]
        combined = changes.groupBy(*keys).agg(*[COMBINE[how](name).alias(name) for name, how in combine.items()])
        return combined.select(*changes.columns)

    def add(self, changes: DataFrame, batch: str | DataFrame) -> bool:
        """Store the changes of a batch, or of all batches whose ids are the rows of a
        one-column DataFrame. Returns False for a batch id that was applied before."""
        if isinstance(batch, str):
            if self.holds(batch):
                return False
            batch = self.spark.createDataFrame([(batch,)], "batch_id string")
        change = uuid.uuid4().hex
        version = self.applied().agg(F.coalesce(F.max("version"), F.lit(0)) + 1).first()[0]
        columns = [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.layout.schema)]
        changes.select(*columns).write.parquet(f"{self.root}/changes/change={change}")
        entries = batch.toDF("batch_id").select("batch_id", F.lit(change).alias("change"), F.lit(version).cast("long").alias("version"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/log")  # one file, so it appears whole
        if version % FOLDED == 0 and not self.layout.latest:
            self._fold(version)
        return True

    def _fold(self, version: int) -> None:
        """Write the last ten changes, or the last hundred or more if they are full, as one."""
        span = FOLDED
        while version % (span * FOLDED) == 0:
            span *= FOLDED
        change = uuid.uuid4().hex
        self._rows(self.changes(version - span)).write.parquet(f"{self.root}/changes/change={change}")
        fold = self.spark.createDataFrame([(change, version - span + 1, version)], FOLDS_SCHEMA)
        fold.coalesce(1).write.mode("append").parquet(f"{self.root}/folds")


def without_keys_of(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key does not occur in ``other``; null key parts compare equal."""
    probe = other.select(*[F.col(k).alias(f"__key_{k}") for k in keys])
    condition = None
    for k in keys:
        term = rows[k].eqNullSafe(probe[f"__key_{k}"])
        condition = term if condition is None else condition & term
    return rows.join(probe, condition, "left_anti")
