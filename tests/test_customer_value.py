"""Spend forecasts, product classes and the order backlog on made-up rows."""

from datetime import date, timedelta

import pytest

from spokeline.plans import customer_value, orders

END = date(2018, 12, 31)


def _shop(spark, visits):
    """One order of one line for each (customer, days before the end, price)."""
    placed = [(i, c, str(END - timedelta(days=ago))) for i, (c, ago, _) in enumerate(visits)]
    items = [(i, "1", str(price), "0") for i, (_, _, price) in enumerate(visits)]
    return spark.createDataFrame(placed, "order_id long, customer_id long, order_date string"), spark.createDataFrame(items, "order_id long, quantity string, list_price string, discount string")


def test_frequent_buyers_are_expected_to_spend_more(spark):
    regular = [(c, ago, 10) for c in range(20) for ago in range(0, 900, 30)]
    rare = [(c, ago + c, 10) for c in range(20, 60) for ago in (200, 500, 800)]
    customers = customer_value.customer_periods(*_shop(spark, regular + rare + [(99, 3, 7)])).cache()
    found = {r.customer_id: tuple(r)[1:] for r in customer_value.forecast_customer_value(customers).collect()}
    assert found[0] == (30.0, 30.0, 30.0) and found[30][0] == 0.0 and found[30][1] < 10 and found[30][2] < 10
    assert found[99][:2] == (7.0, None) and found[99][2] >= 0
    error = {r.method: r.mean_absolute_error for r in customer_value.compare_with_one_amount(customers).collect()}
    assert error["by order count"] < error["one amount"] / 2


def test_a_short_history_still_gives_a_forecast(spark):
    placed, items = _shop(spark, [(1, 0, 40), (2, 5, -3)])
    found = customer_value.forecast_customer_value(customer_value.customer_periods(placed, items)).collect()
    assert sorted(map(tuple, found)) == [(1, 40.0, None, 10.0), (2, -3.0, None, 0.0)]
    assert customer_value.forecast_customer_value(customer_value.customer_periods(placed.limit(0), items)).collect() == []


def test_backlog_counts_waiting_and_overdue_orders(spark):
    rows = [
        (1, "pending", "2018-01-01", "2018-01-02", "2018-01-05"), (1, "pending", "2018-01-01", "2018-01-02", "2018-01-05"),
        (2, " Completed ", "2018-01-02", "2018-01-03", None), (3, "pending", "2018-01-06", None, None),
        (4, None, "2018-01-03", "2018-01-01", None), (5, "pending", "2018-01-04", "2018-01-05", "2018-01-04"), (6, "pending", None, "2018-01-01", None),
    ]
    found = orders.order_backlog_by_day(spark.createDataFrame(rows, "order_id long, order_status string, order_date string, required_date string, shipped_date string"))
    assert [(r.day.day, r.open_orders, r.overdue_orders) for r in found.orderBy("day").collect()] == [(1, 1, 0), (2, 1, 0), (3, 2, 2), (4, 2, 2), (5, 1, 1), (6, 2, 1)]
    assert found.limit(0).collect() == []
