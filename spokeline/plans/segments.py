"""Customer segments by recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import parse_date
from spokeline.operators.measures import amount_sums, order_lines, total_sales
from spokeline.operators.ranking import count_below
from spokeline.plans import duckdb_sql as _q


def customer_rfm(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Days since the last order, number of orders and total spend of every customer with a dated order."""
    placed = (
        shop_orders.select("order_id", "customer_id", parse_date("order_date").alias("day"))
        .where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.max("day").alias("day"))
    )
    worth = order_lines(order_items, ("order_id",)).groupBy("order_id").agg(*amount_sums())
    totals = (
        placed.join(worth, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("order_count"), *amount_sums("amount_sum", "far_sum"))
        .checkpoint(eager=True)
    )
    latest = F.lit(totals.agg(F.max("last_day").alias("latest")).first()["latest"]).cast("date")
    return totals.select("customer_id", F.date_diff(latest, "last_day").alias("recency_days"), "order_count", total_sales(name="total_spend"))


def customer_rfm_scores(shop_orders: DataFrame, order_items: DataFrame, scores: int = 5) -> DataFrame:
    """Every customer's three measures with a score from 1 to ``scores`` for each.

    A score says what share of all customers is strictly worse, so customers
    with equal values score alike.
    """
    customers = customer_rfm(shop_orders, order_items).withColumn("away", -F.col("recency_days")).checkpoint(eager=True)
    total = customers.count()
    scored = customers
    for measure, name in (("away", "recency_score"), ("order_count", "frequency_score"), ("total_spend", "spend_score")):
        score = (1 + F.floor(scores * F.col("below") / F.lit(total))).cast("int").alias(name)
        scored = scored.join(count_below(customers, [measure]).select(measure, score), measure)
    return scored.select("customer_id", "recency_days", "order_count", "total_spend", "recency_score", "frequency_score", "spend_score")


CUSTOMER_RFM_SCORES_SQL = f"""
WITH o AS (SELECT order_id, customer_id, max({_q.date('order_date')}) AS day FROM shop_orders
           WHERE customer_id IS NOT NULL AND {_q.date('order_date')} IS NOT NULL GROUP BY order_id, customer_id),
l AS (SELECT order_id, sum(amount) AS amount FROM ({_q.lines_cte()}) GROUP BY order_id),
c AS (SELECT customer_id, (SELECT max(day) FROM o) - max(day) AS recency_days, count(*) AS order_count,
             {_q.round2('coalesce(sum(amount), 0)')} AS total_spend
      FROM o LEFT JOIN l USING (order_id) GROUP BY customer_id)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, order_count, total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
