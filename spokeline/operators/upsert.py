"""Keyed upserts: each batch is merged with the current rows into a new folder.

A batch already merged is skipped, so a restart resumes at the first one left,
and a merge that fails leaves the last complete table readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.sources import workspace


def upsert(current: DataFrame | None, batch: DataFrame, key: str, order_column: str) -> DataFrame:
    """``current`` with the rows of ``batch`` inserted, or put in the place of those with their key.

    Of several rows in the batch with one key, that with the largest
    ``order_column`` counts.  Rows without a key are left out.
    """
    rows = batch.where(F.col(key).isNotNull()).withColumn("_new", F.lit(True))
    if current is not None:
        rows = current.withColumn("_new", F.lit(False)).unionByName(rows)
    latest = F.max_by(F.struct(*batch.columns), F.struct("_new", order_column))
    return rows.groupBy(key).agg(latest.alias("row")).select("row.*")


@dataclass
class UpsertTable:
    """A table under ``path`` that takes numbered batches in ascending order."""

    spark: SparkSession
    path: str
    key: str
    order_column: str

    def _versions(self) -> list[str]:
        names = workspace.list_names(self.spark, self.path)
        return [n for n in names if n.startswith("batch=") and workspace.path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]

    def apply(self, batch_id: int, batch: DataFrame) -> bool:
        """Merge one batch; returns False when it was already applied."""
        done, name = self._versions(), f"batch={batch_id:012d}"
        if done and name <= done[-1]:
            return False
        # A failed earlier attempt may have left part files; this folder is this batch's own.
        upsert(self.merged() if done else None, batch, self.key, self.order_column).write.mode("overwrite").parquet(f"{self.path}/{name}")
        return True

    def merged(self) -> DataFrame:
        """The table after the last batch: one row per key."""
        done = self._versions()
        if not done:
            raise ValueError(f"no batch applied under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{done[-1]}")
