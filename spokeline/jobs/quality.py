"""Runnable validation, gate and publishing jobs over the raw tables under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs._common import run_dir
from spokeline.plans import publish, quality
from spokeline.sources import load_tables


def _validate(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    return quality.validate_table(load_tables(spark, base_path).table(table), table)


def validate_brands(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw brands table."""
    return _validate(spark, base_path, "brands")


def validate_categories(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw categories table."""
    return _validate(spark, base_path, "categories")


def validate_customers(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw customers table."""
    return _validate(spark, base_path, "customers")


def validate_shop_orders(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw orders table."""
    return _validate(spark, base_path, "shop_orders")


def validate_order_items(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw order lines."""
    return _validate(spark, base_path, "order_items")


def validate_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw products table."""
    return _validate(spark, base_path, "products")


def validate_staffs(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw staff table."""
    return _validate(spark, base_path, "staffs")


def validate_stocks(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw stock table."""
    return _validate(spark, base_path, "stocks")


def validate_stores(spark: SparkSession, base_path: str) -> DataFrame:
    """Validator checks of the raw stores table."""
    return _validate(spark, base_path, "stores")


def data_quality_scorecard(spark: SparkSession, base_path: str) -> DataFrame:
    """Every validator check of the nine tables in one result."""
    return quality.scorecard(load_tables(spark, base_path).all())


def quality_gate(spark: SparkSession, base_path: str) -> DataFrame:
    """passed / failed / blocked for each table and report."""
    return quality.quality_gate(load_tables(spark, base_path).all())


def publish_all_reports(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Validate, gate, and write every report whose upstream tables pass."""
    out = run_dir(spark, out_dir, "publish_all_reports", base_path)
    return publish.publish_reports(load_tables(spark, base_path).all(), out).drop("row_count")


def publish_category_reports(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Validate, gate, and write the category reports whose upstream tables pass."""
    out = run_dir(spark, out_dir, "publish_category_reports", base_path)
    return publish.publish_reports(load_tables(spark, base_path).all(), out, ("category_sales", "category_stocks")).drop("row_count")


def publish_product_reports(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Validate, gate, and write the product reports whose upstream tables pass."""
    out = run_dir(spark, out_dir, "publish_product_reports", base_path)
    return publish.publish_reports(load_tables(spark, base_path).all(), out, ("product_sales", "product_stocks")).drop("row_count")


def clean_then_publish_reports(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Clean all tables, gate on the cleaners' checks, and publish reports from cleaned tables."""
    out = run_dir(spark, out_dir, "clean_then_publish_reports", base_path)
    return publish.clean_then_publish(load_tables(spark, base_path).all(), out)


def publish_reports_from_csv(
    spark: SparkSession, base_path: str, out_dir: str | None = None, single_file: bool = False, stop_at_failure: bool = False
) -> DataFrame:
    """Hand the nine tables over as headed CSV feeds, then validate, gate and publish from the feeds alone.

    For feeds that are there already, give their folder to ``publish_all_reports``.
    """
    out = run_dir(spark, out_dir, "publish_reports_from_csv", base_path)
    publish.write_feeds(load_tables(spark, base_path).all(), f"{out}/feeds")
    feeds = load_tables(spark, f"{out}/feeds", fmt="csv").all()
    return publish.publish_reports(feeds, out, single_file=single_file, stop_at_failure=stop_at_failure).select("name", "kind", "status", "row_count")
