"""Stock transfers on made-up stores."""

import random
from collections import Counter

from spokeline.plans.transfers import stock_transfer_plan


def _plan(spark, stocks, items, orders, links, stores, products):
    frame = spark.createDataFrame
    return stock_transfer_plan(
        frame(stocks, "store_id long, product_id long, quantity string"), frame(items, "order_id long, product_id long, quantity string"),
        frame(orders, "order_id long, order_date string"), frame(links, "order_id long, store_id long"),
        frame([(s,) for s in stores], "store_id long"), frame([(p,) for p in products], "product_id long"),
    )


def test_recent_sales_and_repeated_rows(spark):
    # Order 1 is one day too old; order 2 has two stores, and its rows and links repeat.
    orders = [(1, "2018-01-01"), (2, "2018-01-02"), (2, "2018-01-02"), (3, "2018-02-26"), (4, "2018-02-30")]
    links = [(1, 1), (2, 2), (2, 2), (2, 3), (3, None), (4, 1)]
    items = [(1, 7, "50"), (2, 7, " 2 "), (2, 7, "2"), (2, 7, "x"), (4, 7, "9"), (2, 99, "5"), (None, 7, "1")]
    stocks = [(1, 7, "4"), (1, 7, "1.5"), (2, 7, "-3"), (3, 7, None), (9, 7, "100"), (1, 99, "8"), (None, 7, "5")]
    found = sorted(map(tuple, _plan(spark, stocks, items, orders, links, [1, 2, 3], [7]).collect()))
    assert found == [(7, 1, 2, 4.0), (7, 1, 3, 1.5)]
    assert _plan(spark, [], [], [], [], [], []).collect() == []


def test_no_store_gives_or_gets_too_much_and_nothing_possible_is_left(spark):
    rng = random.Random(5)
    held = {(s, p): rng.choice([0, 0, 1, 2.5, 7, 7, 40]) for s in range(12) for p in range(20)}
    sold = {k: rng.choice([0, 1, 1, 2.5, 7, 30]) for k in held}
    stocks = [(s, p, str(q)) for (s, p), q in held.items()]
    items = [(s, p, str(q)) for (s, p), q in sold.items()]  # one order per store
    moves = _plan(spark, stocks, items, [(s, "2018-01-01") for s in range(12)], [(s, s) for s in range(12)], range(12), range(20)).collect()
    sent, got, total = Counter(), Counter(), Counter()
    for p, a, b, units in moves:
        assert units > 0
        sent[a, p] += units
        got[b, p] += units
        total[p] += units
    spare = {k: held[k] - sold[k] for k in held}
    assert all(n <= spare[k] for k, n in sent.items()) and all(n <= -spare[k] for k, n in got.items())
    for p in range(20):
        ours = [v for (_, q), v in spare.items() if q == p]
        assert total[p] == min(sum(v for v in ours if v > 0), -sum(v for v in ours if v < 0))
    assert len(moves) == len({tuple(m)[:3] for m in moves})
