"""Runnable report jobs: read the raw tables under a base path, compute one
report, write it as ``output/<report>_analysis.csv`` and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs._common import run_dir, settle, write_report
from spokeline.plans import reports
from spokeline.sources import load_tables


def _run(spark: SparkSession, base_path: str, name: str, out_dir: str | None) -> DataFrame:
    report = settle(reports.build_report(name, load_tables(spark, base_path).all()))
    write_report(report, run_dir(spark, out_dir, name, base_path), name)
    return report


def category_sales(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Units, net sales and mean discount per category name."""
    return _run(spark, base_path, "category_sales", out_dir)


def category_stocks(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Stock units, store coverage and distinct products per category name."""
    return _run(spark, base_path, "category_stocks", out_dir)


def product_sales(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Units, net sales and mean discount per product."""
    return _run(spark, base_path, "product_sales", out_dir)


def product_stocks(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Stock units, store coverage and mean units per covering store for each product."""
    return _run(spark, base_path, "product_stocks", out_dir)
