"""Moving stock between stores, from those that hold more than they sell to those that hold less."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions import parse_date
from spokeline.operators.measures import measure, stock_rows
from spokeline.plans import duckdb_sql as _q

_UNITS = "decimal(37,8)"


def store_balances(
    stocks: DataFrame, order_items: DataFrame, shop_orders: DataFrame, order_stores: DataFrame, days: int
) -> DataFrame:
    """Per store and product, ``spare``: units in stock less those sold in the last ``days`` days of order history.

    An order that two stores handled counts in full for both.  Lines are added
    up per order and product before they meet the stores.
    """
    placed = shop_orders.select("order_id", parse_date("order_date").alias("day"))
    recent = placed.where(F.col("day") > F.date_sub(placed.agg(F.max("day")).scalar(), days))
    handled = order_stores.select("order_id", "store_id").distinct().join(recent, "order_id", "left_semi")
    sold = order_items.select("order_id", "product_id", measure(order_items, "quantity").alias("sold")).groupBy("order_id", "product_id").agg(F.sum("sold").alias("sold"))
    moved = sold.join(handled, "order_id").drop("order_id").unionByName(stock_rows(stocks).withColumnRenamed("qty", "held"), allowMissingColumns=True)
    units = {c: F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(0)).cast(_UNITS) for c in ("held", "sold")}
    return moved.groupBy("product_id", "store_id").agg((units["held"] - units["sold"]).alias("spare"))


def stock_transfer_plan(
    stocks: DataFrame, order_items: DataFrame, shop_orders: DataFrame, order_stores: DataFrame, stores: DataFrame, products: DataFrame, days: int = 56
) -> DataFrame:
    """Which store sends how many units of a product to which other store.

    Per product, the units to spare are laid end to end, largest surplus first,
    and so are the units that are missing.  Where a sender's stretch and a
    receiver's overlap, the first serves the second, so a product needs fewer
    moves than it has stores.  A product's window holds one row for each store.
    """
    spare = F.col("spare")
    balances = (
        store_balances(stocks, order_items, shop_orders, order_stores, days).where(spare != 0)
        .join(products, "product_id", "left_semi").join(stores, "store_id", "left_semi")
    )
    so_far = Window.partitionBy("product_id").orderBy(F.abs(spare).desc(), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.when(spare > 0, F.sum(F.when(spare > 0, spare)).over(so_far)).otherwise(F.sum(F.when(spare < 0, -spare)).over(so_far))
    ends = balances.withColumn("end", end.cast(_UNITS)).groupBy("product_id", "end").agg(
        F.max(F.when(spare > 0, F.col("store_id"))).alias("sender"), F.max(F.when(spare < 0, F.col("store_id"))).alias("receiver")
    )
    # From the far end backwards, the last end met is that of the stretch a piece lies in.
    backwards = Window.partitionBy("product_id").orderBy(F.col("end").desc())
    met = backwards.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        "product_id",
        F.last("sender", ignorenulls=True).over(met).alias("from_store_id"),
        F.last("receiver", ignorenulls=True).over(met).alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).cast("double").alias("units"),
    )
    return pieces.where(F.col("from_store_id").isNotNull() & F.col("to_store_id").isNotNull())


STOCK_TRANSFER_PLAN_SQL = f"""
WITH o AS (SELECT order_id, {_q.date('order_date')} AS day FROM shop_orders),
h AS (SELECT DISTINCT order_id, store_id FROM order_stores WHERE order_id IN (SELECT order_id FROM o WHERE day > (SELECT max(day) FROM o) - 56)),
d AS (SELECT product_id, store_id, sum({_q.num('quantity')}) AS sold FROM order_items JOIN h USING (order_id) GROUP BY ALL),
s AS (SELECT product_id, store_id, sum({_q.num('quantity')}) AS held FROM stocks GROUP BY ALL),
b AS (SELECT product_id, store_id, greatest(coalesce(held, 0), 0) - greatest(coalesce(sold, 0), 0) AS spare FROM d FULL JOIN s USING (product_id, store_id)
      WHERE product_id IN (SELECT product_id FROM products) AND store_id IN (SELECT store_id FROM stores)),
r AS (SELECT *, sum(abs(spare)) OVER (PARTITION BY product_id, spare > 0 ORDER BY abs(spare) DESC, store_id) AS upto FROM b WHERE spare <> 0)
SELECT f.product_id, f.store_id AS from_store_id, t.store_id AS to_store_id,
       CAST(least(f.upto, t.upto) - greatest(f.upto - f.spare, t.upto + t.spare) AS DOUBLE) AS units
FROM r f JOIN r t ON f.product_id = t.product_id AND f.spare > 0 AND t.spare < 0
WHERE least(f.upto, t.upto) > greatest(f.upto - f.spare, t.upto + t.spare)
"""
