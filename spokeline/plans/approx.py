"""Approximate answers with stated error bounds, and reproducible sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summaries of ``percentile_approx``; both aggregate
partially on every executor and merge small sketches, so their cost does not
depend on how many rows one group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import parse_double
from spokeline.operators.lookups import deal, join_popular
from spokeline.plans.reports import product_categories

# Relative standard deviation of the distinct-count sketches.  The stated
# bound is 5% relative error per group; 1% keeps that beyond five sigma.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy, far inside the
# stated 0.01 n.
QUANTILE_ACCURACY = 10000


def approx_product_store_coverage(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct stores holding each product (zero quantities count)."""
    # A product is held by few enough stores to count its distinct pairs, which
    # also spreads a product that every store stocks.
    stores = stocks.select("product_id", "store_id").distinct().groupBy("product_id").agg(F.count("store_id").cast("double").alias("store_coverage_est"))
    return products.select("product_id", "product_name").distinct().join(stores, "product_id")


def approx_customers_per_category(
    order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimated distinct customers who bought in each category name.

    Lines and orders are dealt by order once; there the lines are reduced to
    distinct (order, category) pairs before they meet the orders.
    """
    bought = join_popular(order_items.select("order_id", "product_id"), product_categories(products, categories), "product_id")
    order_cats = deal(bought.select("order_id", "category_name"), "order_id", like=order_items).distinct()
    buyers = deal(shop_orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull()), "order_id", like=order_items).distinct()
    return (
        order_cats.join(buyers, "order_id")
        .groupBy("category_name")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_est"))
    )


def discount_quantiles_by_category(order_items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line discounts per category name."""
    lines = order_items.select("product_id", parse_double("discount").alias("d")).join(
        product_categories(products, categories), "product_id"
    )
    q = F.percentile_approx("d", [0.5, 0.9], QUANTILE_ACCURACY)
    return lines.groupBy("category_name").agg(q.alias("q")).select(
        "category_name", F.col("q")[0].alias("median_discount"), F.col("q")[1].alias("p90_discount")
    )


def catalog_price_quartiles(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Approximate quartiles of catalog list price per category name."""
    priced = products.select("category_id", parse_double("list_price").alias("price")).join(
        categories.select("category_id", "category_name"), "category_id"
    )
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return priced.groupBy("category_name").agg(q.alias("q")).select(
        "category_name",
        F.col("q")[0].alias("q1_price"),
        F.col("q")[1].alias("median_price"),
        F.col("q")[2].alias("q3_price"),
    )


def heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Line counts per product are combined on each executor before the
    shuffle (one row per product and task), which is cheaper and tighter
    than a sketch.  The total N is summed from the same per-product counts
    (lines without a product included), so the table is scanned once.
    """
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("product_id").isNotNull() & (F.col("n") >= F.lit(share) * total)).select(
        "product_id", F.col("n").cast("double").alias("line_count_est")
    )


def sample_order_lines(
    order_items: DataFrame, products: DataFrame, categories: DataFrame, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A reproducible ``fraction`` sample of order lines within every category name.

    A line is kept when a hash of its content, its position in its file and
    ``seed`` falls below ``fraction`` of the hash range, so the same input
    gives the same sample however it is partitioned.  Keeping a share of
    each category's lines independently samples every category at the same
    rate.  ``sample_key`` is the hash, for drawing a nested smaller sample.
    """
    lines = order_items.select("*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in order_items.columns], F.col("_f"), F.col("_r"))
    unit = (F.pmod(key, F.lit(1_000_000)).cast("double") / 1_000_000).alias("sample_key")
    joined = lines.select(*order_items.columns, unit).join(product_categories(products, categories), "product_id")
    return joined.where(F.col("sample_key") < fraction).select("category_name", *order_items.columns, "sample_key")
