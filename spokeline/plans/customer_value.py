"""What customers will spend next, judged by customers who ordered as often before them.

History is cut into periods that end on the latest order day.  Customers are put into
bands by how many orders they placed in the four periods before a cut; what a
band spent on average in the period after an earlier cut is the prediction for
its members at a later one.  The averages are a few dozen rows, however many customers
there are, and no large account shifts those of ordinary ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import parse_date
from spokeline.operators.lookups import deal
from spokeline.operators.measures import amount_sums, order_lines

#: Periods before a cut in which a customer's orders are counted.
LOOK_BACK = 4


def _spent(during: Column) -> Column:
    exact, far = (F.sum(F.when(during, F.col(c))) for c in ("amount_sum", "far_sum"))
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(far, F.lit(0.0))


def customer_periods(shop_orders: DataFrame, order_items: DataFrame, days: int = 90) -> DataFrame:
    """For every customer the spend of the last two periods, and their history before the last three cuts.

    Cut 0 is the end of history, cut 1 lies one period earlier, and so on.  ``spent_k`` is the
    spend in the period that ends at cut k; ``known_k``, ``orders_k`` and
    ``year_k`` say whether the customer had ordered by then, and how often and for how much
    in the four periods before.
    """
    dated = shop_orders.select("order_id", "customer_id", parse_date("order_date").alias("day")).where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    dated = deal(dated, "order_id", like=order_items)
    placed = dated.groupBy("order_id").agg(F.min("day").alias("day"))
    latest = F.lit(placed.agg(F.max("day").alias("latest")).first()["latest"]).cast("date")
    worth = order_lines(deal(order_items, "order_id", like=order_items), ("order_id",)).groupBy("order_id").agg(*amount_sums())
    orders = dated.select("order_id", "customer_id").distinct().join(placed, "order_id").join(worth, "order_id", "left")
    period = F.floor(F.date_diff(latest, "day") / days)
    history = [
        measure
        for cut in range(3)
        for recent in [F.col("period").between(cut, cut + LOOK_BACK - 1)]
        for measure in (F.max(F.col("period") >= cut).alias(f"known_{cut}"), F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias(f"orders_{cut}"), _spent(recent).alias(f"year_{cut}"))
    ]
    # by period first, so that a customer with very many orders is no single task
    placed_in = deal(orders.select("customer_id", period.alias("period"), "amount_sum", "far_sum"), "customer_id", "period", like=shop_orders)
    periods = placed_in.groupBy("customer_id", "period").agg(F.count(F.lit(1)).alias("orders"), *amount_sums("amount_sum", "far_sum"))
    return deal(periods, "customer_id", like=shop_orders).groupBy("customer_id").agg(*[_spent(F.col("period") == k).alias(f"spent_{k}") for k in range(2)], *history)


def _band(cut: int) -> Column:
    """Exact for few orders, then two bands for each doubling."""
    orders = F.col(f"orders_{cut}")
    return F.when(orders > 0, F.floor(2 * F.log2(orders.cast("double")))).otherwise(-1)


def predict_spend(customers: DataFrame, cut: int, name: str) -> DataFrame:
    """``customers`` with the spend to expect in the period after ``cut``, learned from the period before it.

    Where nobody had ordered as often, a customer's own average is the prediction.  It is null for
    customers who had not ordered yet.
    """
    learned = customers.where(f"known_{cut + 1}").groupBy(_band(cut + 1).alias("band")).agg(F.avg(f"spent_{cut}").alias("usual"))
    expected = F.greatest(F.coalesce("usual", F.col(f"year_{cut}") / LOOK_BACK), F.lit(0.0))
    return customers.withColumn("band", _band(cut)).join(F.broadcast(learned), "band", "left").withColumn(name, F.when(F.col(f"known_{cut}"), expected)).drop("band", "usual")


def forecast_customer_value(customers: DataFrame) -> DataFrame:
    """(customer_id, actual_spend, backtest_spend, expected_spend) from :func:`customer_periods`."""
    both = predict_spend(predict_spend(customers, 1, "backtest_spend"), 0, "expected_spend")
    return both.select("customer_id", F.col("spent_0").alias("actual_spend"), "backtest_spend", "expected_spend")


def compare_with_one_amount(customers: DataFrame) -> DataFrame:
    """(method, customers, mean_absolute_error, root_mean_squared_error) of the backtest and of one amount for everyone.

    That amount is the average of the period from which the backtest learned.
    """
    flat = customers.where("known_2").agg(F.avg("spent_1").alias("flat")).first()["flat"]
    tested = predict_spend(customers, 1, "by order count").where("known_1").withColumn("one amount", F.lit(float(flat or 0)))

    def errors(method: str) -> DataFrame:
        miss = F.col(f"`{method}`") - F.col("spent_0")
        return tested.agg(F.lit(method).alias("method"), F.count(F.lit(1)).alias("customers"), F.avg(F.abs(miss)).alias("mean_absolute_error"), F.sqrt(F.avg(miss * miss)).alias("root_mean_squared_error"))

    return reduce(DataFrame.unionByName, map(errors, ("by order count", "one amount")))
