"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a basket that are paired in one go; a larger basket is cut into parts, and each two parts are a piece of work.
PART = 200


def baskets(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, basket): the distinct known products of each order, in rising order."""
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    lines = order_items.select("order_id", "product_id").where(F.col("product_id").isNotNull())
    # the check against the catalog comes after equal lines have become one
    per_order = lines.distinct().join(known, "product_id", "left_semi")
    return per_order.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))


def pair_counts(carts: DataFrame) -> DataFrame:
    """(product_a, product_b, orders_together) for each two products that share a basket, product_a being the smaller id.

    Pairs are added up where they arise, before they are shuffled.  A very large
    basket is dealt over tasks in pairs of its parts.
    """
    last = F.expr(f"int((size(basket) - 1) div {PART})")
    several = carts.where(F.size("basket") > 1)
    parts = several.select("order_id", "basket", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    parts = parts.select("order_id", F.col("i"), F.slice("basket", F.col("i") * PART + 1, F.lit(PART)).alias("left"), F.explode(F.expr(f"sequence(i, int((size(basket) - 1) div {PART}))")).alias("j"), "basket")
    work = parts.select("order_id", "i", "j", "left", F.slice("basket", F.col("j") * PART + 1, F.lit(PART)).alias("right")).repartition("order_id", "i", "j")
    pairs = work.select(F.explode("left").alias("product_a"), "right").select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """How many orders hold each pair of products, and how far that is beyond chance (``lift`` above 1)."""
    carts = baskets(order_items, products).checkpoint(eager=True)
    per_product = carts.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = carts.agg(F.count(F.lit(1)).cast("double").alias("orders")).first()["orders"]
    found = pair_counts(carts)
    for side in ("a", "b"):
        found = found.join(per_product.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("product_a", "product_b", "orders_together", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
       orders_together * (SELECT count(DISTINCT order_id) FROM l)::DOUBLE / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
