"""Catalog and stock analyses: stock value, low stock against recent demand,
conflicting stock counts, coverage gaps, price drift and look-alike names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import lower_text, parse_date, parse_decimal, round_decimal, round_ratio, strip_text
from spokeline.operators.lookups import deal, sum_by_key
from spokeline.operators.measures import line_amount, stock_partials, stock_rows
from spokeline.plans import duckdb_sql as _q


def stock_value(units: str) -> Column:
    """Units at the catalog ``price``, as an exact decimal."""
    return line_amount(F.col(units), F.col("price"), F.lit(0).cast("decimal(10,8)"))


def store_stock_value(stocks: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Value of stock on hand per store at catalog prices, with units and distinct products."""
    prices = products.select("product_id", parse_decimal("list_price").alias("price"))
    per_pair = stock_partials(stocks).join(prices, "product_id").join(
        stores.select("store_id", "store_name"), "store_id"
    )
    totals = per_pair.groupBy("store_id", "store_name").agg(
        F.coalesce(F.sum("qty_sum"), F.lit(0)).cast("long").alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.sum(stock_value("qty_sum")).alias("value"),
    )
    return totals.select(
        "store_id",
        "store_name",
        "units",
        "products",
        F.coalesce(round_decimal("value", 2), F.lit(0.0)).alias("stock_value"),
    )


def units_in_orders(order_items: DataFrame, orders: DataFrame, name: str) -> DataFrame:
    """(product_id, ``name``): units per product on the lines of some orders, each line counted once."""
    lines = deal(order_items.select("order_id", "product_id", "quantity").where(F.col("order_id").isNotNull()), "order_id", like=order_items)
    found = lines.join(deal(orders, "order_id", like=order_items), "order_id", "left_semi")
    return sum_by_key(found.select("product_id", parse_decimal("quantity").alias("qty")), "product_id", "qty", name, like=order_items)


def low_stock_best_sellers(
    order_items: DataFrame, shop_orders: DataFrame, stocks: DataFrame, products: DataFrame, days: int = 28, below: int = 5
) -> DataFrame:
    """Products sold in the last ``days`` days of order history that hold fewer than ``below`` units."""
    orders = shop_orders.select("order_id", parse_date("order_date").alias("day")).where(F.col("day").isNotNull())
    latest = orders.agg(F.max("day")).scalar()
    recent_orders = orders.where(F.col("day") >= F.date_sub(latest, days - 1)).select("order_id")
    recent = units_in_orders(order_items, recent_orders, "recent_units")
    stock = sum_by_key(stock_rows(stocks), "product_id", "qty", "stock_units", like=order_items)
    joined = (
        products.select("product_id", "product_name")
        .join(recent, "product_id")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.col("recent_units").cast("double").alias("recent_units"),
            F.coalesce(F.col("stock_units"), F.lit(0)).cast("double").alias("stock_units"),
        )
    )
    return joined.where((F.col("recent_units") > 0) & (F.col("stock_units") < below))


def stock_conflicts(stocks: DataFrame) -> DataFrame:
    """Store and product pairs counted more than once in stock, with their quantities."""
    rows = stocks.select("store_id", "product_id", parse_decimal("quantity").cast("double").alias("q")).where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return (
        rows.groupBy("store_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("q").alias("distinct_quantities"),
            F.min("q").alias("min_quantity"),
            F.max("q").alias("max_quantity"),
        )
        .where(F.col("row_count") >= 2)
    )


def catalog_coverage_gaps(products: DataFrame, order_items: DataFrame, stocks: DataFrame) -> DataFrame:
    """Catalog products that never sold, have no stock row, or both."""
    sold = order_items.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn("s", F.lit(True))
    held = stocks.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn("h", F.lit(True))
    flags = (
        products.select("product_id", "product_name")
        .join(sold, "product_id", "left")
        .join(held, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("s", F.lit(False)).alias("has_sales"),
            F.coalesce("h", F.lit(False)).alias("has_stock"),
        )
    )
    return flags.where(~(F.col("has_sales") & F.col("has_stock")))


def price_drift(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines compared with the catalog price, lines that differ, mean line/catalog ratio.

    Lines are first collapsed to (product, line price) counts, so a best
    seller's lines are combined on each executor; the catalog price is one
    value per product, which makes the mean ratio sum(price) / (n x catalog).
    """
    per_price = (
        order_items.select("product_id", parse_decimal("list_price").alias("price"))
        .where(F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalog = products.select("product_id", parse_decimal("list_price").alias("cat")).where(F.col("cat").isNotNull())
    joined = per_price.join(catalog, "product_id")
    nonzero = F.col("cat") != 0
    totals = joined.groupBy("product_id", "cat").agg(
        F.sum("n").alias("compared_lines"),
        F.sum(F.when(F.col("price") != F.col("cat"), F.col("n")).otherwise(0)).alias("drift_lines"),
        F.sum(F.when(nonzero, F.col("price") * F.col("n"))).alias("ratio_num"),
        F.sum(F.when(nonzero, F.col("n"))).alias("ratio_n"),
    )
    per_product = totals.select(
        "product_id",
        F.col("compared_lines").cast("long").alias("compared_lines"),
        F.col("drift_lines").cast("long").alias("drift_lines"),
        round_ratio(F.col("ratio_num"), F.col("ratio_n") * F.col("cat"), 4).alias("mean_ratio"),
    )
    return per_product


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Normalised names held by two or more product ids."""
    norm = lower_text(strip_text(F.col("product_name")))
    return (
        products.where(F.col("product_name").isNotNull())
        .select(norm.alias("normalized_name"), "product_id")
        .groupBy("normalized_name")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.min("product_id").alias("min_product_id"),
            F.max("product_id").alias("max_product_id"),
        )
        .where(F.col("product_count") >= 2)
    )


# Reference SQL (DuckDB).
STORE_STOCK_VALUE_SQL = f"""
WITH s AS (SELECT store_id, product_id, {_q.num('quantity')} AS qty FROM stocks),
j AS (SELECT s.store_id, st.store_name, s.product_id, s.qty, {_q.num('p.list_price')} AS price
      FROM s JOIN products p ON s.product_id = p.product_id JOIN stores st ON s.store_id = st.store_id)
SELECT store_id, store_name, CAST(trunc(coalesce(sum(qty), 0)) AS BIGINT) AS units,
       count(DISTINCT product_id) AS products,
       {_q.round2('coalesce(sum(qty * price), 0)')} AS stock_value
FROM j GROUP BY store_id, store_name
"""

LOW_STOCK_BEST_SELLERS_SQL = f"""
WITH o AS (SELECT order_id, {_q.date('order_date')} AS day FROM shop_orders),
w AS (SELECT DISTINCT order_id FROM o WHERE day >= (SELECT max(day) FROM o) - 27 AND day <= (SELECT max(day) FROM o)),
r AS (SELECT product_id, sum({_q.num('quantity')}) AS recent FROM order_items WHERE order_id IN (SELECT order_id FROM w) GROUP BY product_id),
s AS (SELECT product_id, sum({_q.num('quantity')}) AS units FROM stocks GROUP BY product_id)
SELECT p.product_id, p.product_name, CAST(r.recent AS DOUBLE) AS recent_units, CAST(coalesce(s.units, 0) AS DOUBLE) AS stock_units
FROM products p JOIN r ON p.product_id = r.product_id LEFT JOIN s ON p.product_id = s.product_id
WHERE r.recent > 0 AND coalesce(s.units, 0) < 5
"""

STOCK_CONFLICTS_SQL = f"""
SELECT store_id, product_id, count(*) AS row_count, count(DISTINCT {_q.dbl('quantity')}) AS distinct_quantities,
       min({_q.dbl('quantity')}) AS min_quantity, max({_q.dbl('quantity')}) AS max_quantity
FROM stocks WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id HAVING count(*) >= 2
"""

CATALOG_COVERAGE_GAPS_SQL = """
SELECT product_id, product_name,
       product_id IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL) AS has_sales,
       product_id IN (SELECT product_id FROM stocks WHERE product_id IS NOT NULL) AS has_stock
FROM products
WHERE NOT (product_id IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
           AND product_id IN (SELECT product_id FROM stocks WHERE product_id IS NOT NULL))
"""

PRICE_DRIFT_SQL = f"""
WITH j AS (SELECT l.product_id, {_q.num('l.list_price')} AS price, {_q.num('p.list_price')} AS cat
           FROM order_items l JOIN products p ON l.product_id = p.product_id),
c AS (SELECT * FROM j WHERE price IS NOT NULL AND cat IS NOT NULL),
g AS (SELECT product_id, count(*) AS compared_lines, count_if(price <> cat) AS drift_lines,
             sum(CASE WHEN cat <> 0 THEN price END) AS num, count_if(cat <> 0) AS n, max(cat) AS cat
      FROM c GROUP BY product_id)
SELECT product_id, compared_lines, drift_lines,
       {_q.ratio('num', 'CASE WHEN n > 0 THEN n * cat END', 4)} AS mean_ratio
FROM g
"""

DUPLICATE_PRODUCT_NAMES_SQL = f"""
SELECT lower({_q.strip('product_name')}) AS normalized_name, count(DISTINCT product_id) AS product_count,
       min(product_id) AS min_product_id, max(product_id) AS max_product_id
FROM products WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
"""


def stock_cover_weeks(
    order_items: DataFrame, shop_orders: DataFrame, stocks: DataFrame, products: DataFrame, weeks: int = 8
) -> DataFrame:
    """Weeks of stock on hand per product at its recent weekly sales rate.

    The rate is units sold over the last ``weeks`` weeks of order history
    (ending on the latest parsed order day), divided by ``weeks``.  Cover is
    stock units over that rate, rounded half to even; null when nothing sold.
    Every catalog product appears, with zeros where it has no stock or sales.
    """
    orders = shop_orders.select("order_id", parse_date("order_date").alias("day")).where(F.col("day").isNotNull())
    latest = orders.agg(F.max("day")).scalar()
    recent_orders = orders.where(F.col("day") > F.date_sub(latest, 7 * weeks)).select("order_id")
    sold = units_in_orders(order_items, recent_orders, "sold")
    stock = sum_by_key(stock_rows(stocks), "product_id", "qty", "units", like=order_items)
    joined = (
        products.select("product_id", "product_name")
        .join(stock, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("units", F.lit(0).cast("decimal(38,8)")).alias("units"),
            F.coalesce("sold", F.lit(0).cast("decimal(38,8)")).alias("sold"),
        )
    )
    return joined.select(
        "product_id",
        "product_name",
        F.col("units").cast("double").alias("stock_units"),
        round_ratio(F.col("sold"), F.lit(weeks), 2).alias("weekly_units"),
        F.when(F.col("sold") > 0, round_ratio(F.col("units") * F.lit(weeks), F.col("sold"), 2)).alias("weeks_of_cover"),
    )


STOCK_COVER_WEEKS_SQL = f"""
WITH o AS (SELECT order_id, {_q.date('order_date')} AS day FROM shop_orders),
w AS (SELECT DISTINCT order_id FROM o WHERE day > (SELECT max(day) FROM o) - 56),
s AS (SELECT product_id, sum({_q.num('quantity')}) AS units FROM stocks GROUP BY product_id),
r AS (SELECT product_id, sum({_q.num('quantity')}) AS sold FROM order_items
      WHERE order_id IN (SELECT order_id FROM w) GROUP BY product_id),
j AS (SELECT p.product_id, p.product_name, coalesce(s.units, 0) AS units, coalesce(r.sold, 0) AS sold
      FROM products p LEFT JOIN s ON p.product_id = s.product_id LEFT JOIN r ON p.product_id = r.product_id)
SELECT product_id, product_name, CAST(units AS DOUBLE) AS stock_units,
       {_q.ratio('sold', 'CAST(8 AS DECIMAL(18,0))')} AS weekly_units,
       CASE WHEN sold > 0 THEN {_q.ratio('units * 8', 'sold')} END AS weeks_of_cover
FROM j
"""


def brand_stock_value(stocks: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Stock units, distinct stocked products and stock value at catalog prices per brand.

    Stock rows are first summed per (product, store), then joined to the
    catalog and brands; value counts rows where quantity and price parse.
    """
    priced = products.select("product_id", "brand_id", parse_decimal("list_price").alias("price"))
    per_product = stock_partials(stocks).groupBy("product_id").agg(F.sum("qty_sum").alias("units"))
    joined = per_product.join(priced, "product_id").join(brands.select("brand_id", "brand_name"), "brand_id")
    totals = joined.groupBy("brand_id", "brand_name").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.sum(stock_value("units")).alias("value"),
    )
    return totals.select(
        "brand_id",
        "brand_name",
        "units",
        "products",
        F.coalesce(round_decimal("value", 2), F.lit(0.0)).alias("stock_value"),
    )


BRAND_STOCK_VALUE_SQL = f"""
WITH s AS (SELECT product_id, sum({_q.num('quantity')}) AS units FROM stocks GROUP BY product_id),
j AS (SELECT b.brand_id, b.brand_name, s.product_id, s.units, {_q.num('p.list_price')} AS price
      FROM s JOIN products p ON s.product_id = p.product_id JOIN brands b ON p.brand_id = b.brand_id)
SELECT brand_id, brand_name, CAST(trunc(coalesce(sum(units), 0)) AS BIGINT) AS units,
       count(DISTINCT product_id) AS products, {_q.round2('coalesce(sum(units * price), 0)')} AS stock_value
FROM j GROUP BY brand_id, brand_name
"""
