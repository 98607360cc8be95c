"""Runnable cleaner jobs: clean one raw table, check it, publish it when it passes,
and return the cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs._common import run_dir
from spokeline.plans import cleaning
from spokeline.sources import load_tables


def _clean(spark: SparkSession, base_path: str, table: str, out_dir: str | None) -> DataFrame:
    cleaned, results = cleaning.clean_table(load_tables(spark, base_path).table(table), table)
    cleaning.publish_cleaned(cleaned, results, table, run_dir(spark, out_dir, f"clean_{table}", base_path))
    return cleaned


def clean_brands(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Title-case brand names; publish when ids are present and unique."""
    return _clean(spark, base_path, "brands", out_dir)


def clean_categories(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Title-case category names; publish when ids are present and unique."""
    return _clean(spark, base_path, "categories", out_dir)


def clean_staffs(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Normalise staff names and emails; publish when ids and emails are unique."""
    return _clean(spark, base_path, "staffs", out_dir)


def clean_customers(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Normalise customer names and emails; publish when no column holds a null."""
    return _clean(spark, base_path, "customers", out_dir)


def clean_shop_orders(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Parse order dates and normalise status; publish when ids are present and unique."""
    return _clean(spark, base_path, "shop_orders", out_dir)


def clean_order_items(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Parse line numbers and clamp discounts; publish when quantities and prices are positive."""
    return _clean(spark, base_path, "order_items", out_dir)


def clean_products(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Normalise product names, parse price and year; publish when prices are positive."""
    return _clean(spark, base_path, "products", out_dir)


def clean_stocks(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Parse stock quantities; publish when complete and none is negative."""
    return _clean(spark, base_path, "stocks", out_dir)


def clean_stores(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Normalise store names, addresses, contacts and ZIP codes; publish when ids are unique."""
    return _clean(spark, base_path, "stores", out_dir)


def clean_all_tables(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Run all nine cleaners; per table, whether it was published and which check failed first."""
    out = run_dir(spark, out_dir, "clean_all_tables", base_path)
    return cleaning.clean_all(load_tables(spark, base_path).all(), out)


def cleaning_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Values that cleaning would lose or change, per table and column; nothing is published."""
    return cleaning.cleaning_audit(load_tables(spark, base_path).all())
