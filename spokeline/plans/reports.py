"""The four published reports: sales and stock, by category and by product.

Each report first checks that its inputs carry the columns it reads, then
builds one lazy plan.  Category names are used exactly as stored, so two ids
sharing a name merge while case or padding differences stay apart; products
are keyed by id and name, because names alone repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import round_ratio
from spokeline.operators.checks import require_columns
from spokeline.operators.measures import (
    order_lines,
    rollup_sales,
    sales_columns,
    sales_partials,
    stock_partials,
)
from spokeline.plans import duckdb_sql as _q

# Columns each report needs, checked in this order before any work starts.
REPORT_INPUTS = {
    "category_sales": {
        "categories": ["category_id", "category_name"],
        "products": ["product_id", "category_id", "list_price"],
        "order_items": ["product_id", "quantity", "list_price", "discount"],
    },
    "category_stocks": {
        "categories": ["category_id", "category_name"],
        "products": ["product_id", "category_id"],
        "stocks": ["store_id", "product_id", "quantity"],
    },
    "product_sales": {
        "products": ["product_id", "product_name", "list_price"],
        "order_items": ["product_id", "quantity", "list_price", "discount"],
    },
    "product_stocks": {
        "products": ["product_id", "product_name"],
        "stocks": ["store_id", "product_id", "quantity"],
    },
}

REPORT_KEYS = {
    "category_sales": ["category_name"],
    "category_stocks": ["category_name"],
    "product_sales": ["product_id", "product_name"],
    "product_stocks": ["product_id", "product_name"],
}


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id -> category_name for products whose category exists (inner join)."""
    return products.select("product_id", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    ).select("product_id", "category_name")


def sales_per_product(order_items: DataFrame) -> DataFrame:
    """Partial sales sums per product_id over all order lines, unknown products included."""
    return sales_partials(order_lines(order_items, ("product_id",)), ["product_id"])


def category_sales(order_items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, net sales and mean discount per category name over all order lines."""
    require_columns(
        {"categories": categories, "products": products, "order_items": order_items},
        REPORT_INPUTS["category_sales"],
    )
    joined = sales_per_product(order_items).join(product_categories(products, categories), "product_id")
    totals = rollup_sales(joined.where(F.col("category_name").isNotNull()), ["category_name"])
    return totals.select("category_name", *sales_columns()).orderBy("category_name")


def product_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net sales and mean discount per product; products without lines or without a name are absent."""
    require_columns({"products": products, "order_items": order_items}, REPORT_INPUTS["product_sales"])
    joined = sales_per_product(order_items).join(
        products.select("product_id", "product_name").where(F.col("product_name").isNotNull()), "product_id"
    )
    totals = rollup_sales(joined, ["product_id", "product_name"])
    return totals.select("product_id", "product_name", *sales_columns()).orderBy(
        "product_id", "product_name"
    )


def category_stocks(stocks: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Stock units, store coverage and distinct stocked products per category name.

    A stock row with quantity 0 still counts as coverage.
    """
    require_columns(
        {"categories": categories, "products": products, "stocks": stocks},
        REPORT_INPUTS["category_stocks"],
    )
    joined = stock_partials(stocks).join(product_categories(products, categories), "product_id")
    totals = (
        joined.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(
            F.coalesce(F.sum("qty_sum"), F.lit(0)).cast("long").alias("total_quantity"),
            F.count_distinct("store_id").alias("store_coverage"),
            F.count_distinct("product_id").alias("unique_products"),
        )
    )
    return totals.orderBy("category_name")


def product_stocks(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Stock units, store coverage and mean units per covering store for each product."""
    require_columns({"products": products, "stocks": stocks}, REPORT_INPUTS["product_stocks"])
    joined = stock_partials(stocks).join(products.select("product_id", "product_name"), "product_id")
    totals = joined.groupBy("product_id", "product_name").agg(
        F.coalesce(F.sum("qty_sum"), F.lit(0)).cast("long").alias("total_quantity"),
        F.count_distinct("store_id").alias("store_coverage"),
    )
    return totals.select(
        "product_id",
        "product_name",
        "total_quantity",
        "store_coverage",
        round_ratio(F.col("total_quantity"), F.col("store_coverage"), 2).alias("avg_stock_per_store"),
    ).orderBy("product_id", "product_name")


def build_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Build one of the four reports from a name -> DataFrame mapping."""
    if name == "category_sales":
        return category_sales(tables["order_items"], tables["products"], tables["categories"])
    if name == "category_stocks":
        return category_stocks(tables["stocks"], tables["products"], tables["categories"])
    if name == "product_sales":
        return product_sales(tables["order_items"], tables["products"])
    if name == "product_stocks":
        return product_stocks(tables["stocks"], tables["products"])
    raise ValueError(f"unknown report {name!r}")


# Reference SQL (DuckDB) for each report, over the raw tables as views.

CATEGORY_SALES_SQL = f"""
WITH l AS ({_q.lines_cte()})
SELECT c.category_name, {_q.sales_select()}
FROM l JOIN products p ON l.product_id = p.product_id
       JOIN categories c ON p.category_id = c.category_id
WHERE c.category_name IS NOT NULL
GROUP BY c.category_name
"""

PRODUCT_SALES_SQL = f"""
WITH l AS ({_q.lines_cte()})
SELECT p.product_id, p.product_name, {_q.sales_select()}
FROM l JOIN products p ON l.product_id = p.product_id
WHERE p.product_name IS NOT NULL
GROUP BY p.product_id, p.product_name
"""

CATEGORY_STOCKS_SQL = f"""
WITH s AS (SELECT store_id, product_id, {_q.num('quantity')} AS qty FROM stocks)
SELECT c.category_name,
       CAST(trunc(coalesce(sum(s.qty), 0)) AS BIGINT) AS total_quantity,
       count(DISTINCT s.store_id) AS store_coverage,
       count(DISTINCT s.product_id) AS unique_products
FROM s JOIN products p ON s.product_id = p.product_id
       JOIN categories c ON p.category_id = c.category_id
WHERE c.category_name IS NOT NULL
GROUP BY c.category_name
"""

PRODUCT_STOCKS_SQL = f"""
WITH s AS (SELECT store_id, product_id, {_q.num('quantity')} AS qty FROM stocks),
t AS (
  SELECT p.product_id, p.product_name,
         CAST(trunc(coalesce(sum(s.qty), 0)) AS BIGINT) AS total_quantity,
         count(DISTINCT s.store_id) AS store_coverage
  FROM s JOIN products p ON s.product_id = p.product_id
  GROUP BY p.product_id, p.product_name
)
SELECT product_id, product_name, total_quantity, store_coverage,
       {_q.ratio('total_quantity', 'store_coverage')} AS avg_stock_per_store
FROM t
"""
