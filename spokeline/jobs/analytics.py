"""Runnable analysis jobs over the raw tables under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs._common import run_dir
from spokeline.plans import baskets, catalog, facts, integrity, orders, sales, segments, shares, transfers
from spokeline.sources import load_tables
from spokeline.sources.csv import replace_output


def _t(spark: SparkSession, base_path: str):
    return load_tables(spark, base_path)


def sales_by_brand(spark: SparkSession, base_path: str) -> DataFrame:
    """Units, net sales and mean discount per brand."""
    t = _t(spark, base_path)
    return sales.sales_by_brand(t.order_items, t.products, t.brands)


def sales_by_model_year(spark: SparkSession, base_path: str) -> DataFrame:
    """Units, net sales and mean discount per model year."""
    t = _t(spark, base_path)
    return sales.sales_by_model_year(t.order_items, t.products)


def monthly_category_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Units and net sales per category name and order month."""
    t = _t(spark, base_path)
    return sales.monthly_category_sales(t.order_items, t.shop_orders, t.products, t.categories)


def customer_order_summary(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders, lines, units and net spend per customer."""
    t = _t(spark, base_path)
    return sales.customer_order_summary(t.order_items, t.shop_orders)


def category_product_rollup(spark: SparkSession, base_path: str) -> DataFrame:
    """Units and net sales at product, category and total level."""
    t = _t(spark, base_path)
    return sales.category_product_rollup(t.order_items, t.products, t.categories)


def top_products_per_category(spark: SparkSession, base_path: str) -> DataFrame:
    """The five best-selling products by net sales in each category name."""
    t = _t(spark, base_path)
    return sales.top_products_per_category(t.order_items, t.products, t.categories)


def rolling_category_sales_7d(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily category sales with a trailing seven-day total."""
    t = _t(spark, base_path)
    return sales.rolling_category_sales_7d(t.order_items, t.shop_orders, t.products, t.categories)


def cleaned_category_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Category sales over cleaned category names and clamped discounts."""
    t = _t(spark, base_path)
    return sales.cleaned_category_sales(t.order_items, t.products, t.categories)


def store_stock_value(spark: SparkSession, base_path: str) -> DataFrame:
    """Stock value at catalog prices, units and products per store."""
    t = _t(spark, base_path)
    return catalog.store_stock_value(t.stocks, t.products, t.stores)


def low_stock_best_sellers(spark: SparkSession, base_path: str) -> DataFrame:
    """Recently sold products holding fewer than five units of stock."""
    t = _t(spark, base_path)
    return catalog.low_stock_best_sellers(t.order_items, t.shop_orders, t.stocks, t.products)


def stock_conflicts(spark: SparkSession, base_path: str) -> DataFrame:
    """Store and product pairs counted more than once in stock."""
    return catalog.stock_conflicts(_t(spark, base_path).stocks)


def catalog_coverage_gaps(spark: SparkSession, base_path: str) -> DataFrame:
    """Catalog products without sales, without stock, or both."""
    t = _t(spark, base_path)
    return catalog.catalog_coverage_gaps(t.products, t.order_items, t.stocks)


def price_drift(spark: SparkSession, base_path: str) -> DataFrame:
    """How often and how far line prices differ from the catalog price, per product."""
    t = _t(spark, base_path)
    return catalog.price_drift(t.order_items, t.products)


def duplicate_product_names(spark: SparkSession, base_path: str) -> DataFrame:
    """Normalised product names held by more than one product id."""
    return catalog.duplicate_product_names(_t(spark, base_path).products)


def order_line_gaps(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders with missing, repeated or misnumbered lines, and lines without an order."""
    t = _t(spark, base_path)
    return orders.order_line_gaps(t.shop_orders, t.order_items)


def shipping_delay_summary(spark: SparkSession, base_path: str) -> DataFrame:
    """Shipped, late and mean days to ship per order month."""
    return orders.shipping_delay_summary(_t(spark, base_path).shop_orders)


def customer_cohort_retention(spark: SparkSession, base_path: str) -> DataFrame:
    """Customers by first-order month and their orders in later months."""
    return orders.customer_cohort_retention(_t(spark, base_path).shop_orders)


def referential_integrity(spark: SparkSession, base_path: str) -> DataFrame:
    """Null and orphan keys of every foreign-key relation."""
    return integrity.referential_integrity(_t(spark, base_path).all())


def table_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Nulls, missing tokens, distinct values, longest text and padding per column."""
    return integrity.table_profile(_t(spark, base_path).all())


def store_staff_summary(spark: SparkSession, base_path: str) -> DataFrame:
    """Headcount, active staff and clashing emails per store."""
    t = _t(spark, base_path)
    return integrity.store_staff_summary(t.stores, t.staffs)


def stock_cover_weeks(spark: SparkSession, base_path: str) -> DataFrame:
    """Weeks of stock on hand per product at its recent weekly sales rate."""
    t = _t(spark, base_path)
    return catalog.stock_cover_weeks(t.order_items, t.shop_orders, t.stocks, t.products)


def order_status_by_month(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders per normalised status and order month."""
    return orders.order_status_by_month(_t(spark, base_path).shop_orders)


def brand_stock_value(spark: SparkSession, base_path: str) -> DataFrame:
    """Stock units, products and value at catalog prices per brand."""
    t = _t(spark, base_path)
    return catalog.brand_stock_value(t.stocks, t.products, t.brands)


def category_discount_bands(spark: SparkSession, base_path: str) -> DataFrame:
    """Lines, units and net sales per category name and discount band."""
    t = _t(spark, base_path)
    return sales.category_discount_bands(t.order_items, t.products, t.categories)


def order_line_facts(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales fact table in the place of the last run's, and return it."""
    t = _t(spark, base_path)
    path = f"{run_dir(spark, out_dir, 'order_line_facts', base_path)}/order_line_facts"
    table = facts.order_line_facts(t.order_items, t.shop_orders, t.order_stores, t.products, t.brands, t.categories)
    replace_output(table, path, owner="spokeline order line facts", fmt="parquet")
    return spark.read.parquet(path)


def store_sales(spark: SparkSession, base_path: str) -> DataFrame:
    """Units and net sales per store."""
    t = _t(spark, base_path)
    return facts.store_sales(t.order_items, t.order_stores, t.stores)


def stock_transfer_plan(spark: SparkSession, base_path: str) -> DataFrame:
    """Moves of stock from stores that hold more than they sell to stores that hold less."""
    t = _t(spark, base_path)
    return transfers.stock_transfer_plan(t.stocks, t.order_items, t.shop_orders, t.order_stores, t.stores, t.products)


def products_bought_together(spark: SparkSession, base_path: str) -> DataFrame:
    """Pairs of products in the same order, how often, and how far beyond chance."""
    t = _t(spark, base_path)
    return baskets.products_bought_together(t.order_items, t.products)


def customer_rfm_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Every customer scored from 1 to 5 by recency, frequency and spend."""
    t = _t(spark, base_path)
    return segments.customer_rfm_scores(t.shop_orders, t.order_items)


def order_backlog_by_day(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders waiting to be shipped on every day, and how many of them were overdue."""
    return orders.order_backlog_by_day(_t(spark, base_path).shop_orders)


def product_abc_classes(spark: SparkSession, base_path: str) -> DataFrame:
    """Every product in class A, B or C by its share of net sales."""
    t = _t(spark, base_path)
    return shares.product_abc_classes(t.products, t.order_items)


def sales_report_reconciliation(spark: SparkSession, base_path: str) -> DataFrame:
    """Which order lines the sales reports count, and which they leave out and why."""
    t = _t(spark, base_path)
    return shares.sales_report_reconciliation(t.order_items, t.products, t.categories)
