"""The fact table, baskets and customer scores on awkward made-up rows."""

from itertools import combinations

import pytest
from spokeline.plans import baskets, segments


def test_large_baskets_are_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 3)
    orders = {1: range(1, 12), 2: [4, 2, 2, 99], 3: [5], 4: [99], 5: [2, 4, 6]}
    items = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps] + [(1, 3), (6, None)], "order_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 12)], "product_id long")
    carts = [sorted(set(ps) & set(range(1, 12))) for ps in orders.values()]
    carts = [c for c in carts if c]
    expected = {}
    for a, b in combinations(range(1, 12), 2):
        if n := sum(a in c and b in c for c in carts):
            expected[a, b] = (n, n * len(carts) / (sum(a in c for c in carts) * sum(b in c for c in carts)))
    found = {(r.product_a, r.product_b): (r.orders_together, r["lift"]) for r in baskets.products_bought_together(items, products).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_equal_customers_score_alike(spark):
    orders = spark.createDataFrame([(i, c, f"2018-01-{d:02}") for i, (c, d) in enumerate([(1, 1), (2, 1), (3, 20), (3, 2), (4, 31), (5, 31), (6, 31)])] + [(90, None, "2018-02-01"), (91, 7, "bad")], "order_id long, customer_id long, order_date string")
    items = spark.createDataFrame([(2, "1", "100", "0"), (4, "1", "50", "0"), (5, "1", "50", "0")], "order_id long, quantity string, list_price string, discount string")
    found = {r.customer_id: tuple(r)[1:] for r in segments.customer_rfm_scores(orders, items).collect()}
    assert found == {
        1: (30, 1, 0.0, 1, 1, 1), 2: (30, 1, 0.0, 1, 1, 1), 3: (11, 2, 100.0, 2, 5, 5),
        4: (0, 1, 50.0, 3, 1, 3), 5: (0, 1, 50.0, 3, 1, 3), 6: (0, 1, 0.0, 3, 1, 1),
    }
    assert segments.customer_rfm_scores(orders.limit(0), items).collect() == []
