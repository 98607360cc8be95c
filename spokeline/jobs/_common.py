"""Shared plumbing of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.sources.csv import replace_output
from spokeline.sources.workspace import new_run_dir, require_separate


def run_dir(spark: SparkSession, out_dir: str | None, label: str, source: str | None = None) -> str:
    """The caller's destination, or a fresh folder under the shared folder.

    With ``source`` given, a destination overlapping the input is refused.
    """
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, label)
    if source is not None:
        require_separate(out, source)
    return out


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for results that are both written and returned, so the work is not
    repeated and a lost executor does not force a recomputation from the
    raw tables.
    """
    return df.checkpoint(eager=True)


def write_report(df: DataFrame, out_dir: str, name: str) -> str:
    """Write a report as headed CSV at ``<out_dir>/output/<name>_analysis.csv``."""
    path = f"{out_dir}/output/{name}_analysis.csv"
    replace_output(df, path, owner=f"spokeline report {name}")
    return path
