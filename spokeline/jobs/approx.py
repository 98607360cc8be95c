"""Runnable approximate-statistics and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.plans import approx
from spokeline.sources import load_tables


def approx_product_store_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    """Estimated distinct stores stocking each product."""
    t = load_tables(spark, base_path)
    return approx.approx_product_store_coverage(t.stocks, t.products)


def approx_customers_per_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Estimated distinct customers per category name."""
    t = load_tables(spark, base_path)
    return approx.approx_customers_per_category(t.order_items, t.shop_orders, t.products, t.categories)


def discount_quantiles_by_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Approximate median and 90th percentile discount per category name."""
    t = load_tables(spark, base_path)
    return approx.discount_quantiles_by_category(t.order_items, t.products, t.categories)


def catalog_price_quartiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Approximate catalog price quartiles per category name."""
    t = load_tables(spark, base_path)
    return approx.catalog_price_quartiles(t.products, t.categories)


def approx_heavy_hitter_products(spark: SparkSession, base_path: str) -> DataFrame:
    """Products on at least 1% of all order lines."""
    return approx.heavy_hitter_products(load_tables(spark, base_path).order_items)


def sample_order_lines_for_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """A reproducible 1% sample of order lines per category name."""
    t = load_tables(spark, base_path)
    return approx.sample_order_lines(t.raw("order_items"), t.products, t.categories)
