"""Upserts, CSV round trips, approximate statistics and the models."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spokeline.operators.upsert import UpsertTable
from spokeline.plans import approx, ingest, models


def test_upsert_is_idempotent_and_resumable(spark, scratch):
    schema = "order_id long, status string, seq long"
    b0 = spark.createDataFrame([(1, "a", 0), (2, "a", 1), (1, "b", 2)], schema)
    b1 = spark.createDataFrame([(2, "c", 3), (3, "a", 4), (None, "z", 5)], schema)
    table = UpsertTable(spark, f"{scratch}/t", "order_id", "seq")
    assert table.apply(0, b0)
    restarted = UpsertTable(spark, f"{scratch}/t", "order_id", "seq")
    assert not restarted.apply(0, b0)
    assert restarted.apply(1, b1)
    got = sorted((r.order_id, r.status) for r in restarted.merged().collect())
    assert got == [(1, "b"), (2, "c"), (3, "a")]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up product names with quotes, commas, line breaks, padding and accents.
    names = ['Rim 16" - x', "a,b", "line\nbreak", "  padded  ", "Café", "", None, "x" * 3000]
    rows = [(i, n, 1, 1, "2018.0", " 1299.99 ") for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "product_id long, product_name string, brand_id long, category_id long, model_year string, list_price string")
    back = ingest.csv_round_trip(df, "products", f"{scratch}/p.csv")
    got = {r.product_id: (r.product_name, r.model_year, r.list_price) for r in back.collect()}
    for i, n in enumerate(names):
        expected = None if n in ("", None) else n
        assert got[i] == (expected, 2018.0, 1299.99)


def test_distinct_estimates_stay_within_five_percent(spark, sf001):
    stocks = spark.read.parquet(f"{sf001}/stocks.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    est = {r.product_id: r.store_coverage_est for r in approx.approx_product_store_coverage(stocks, products).collect()}
    exact = {r.product_id: r.n for r in stocks.join(products.select("product_id"), "product_id")
             .groupBy("product_id").agg(F.count_distinct("store_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_cover_every_product_over_one_percent(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.where("product_id is not null").groupBy("product_id").count().collect()}
    got = {r.product_id: r.line_count_est for r in approx.heavy_hitter_products(items).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_quantiles_have_bounded_rank_error(spark, sf001):
    products = spark.read.parquet(f"{sf001}/products.parquet")
    categories = spark.read.parquet(f"{sf001}/categories.parquet")
    got = approx.catalog_price_quartiles(products, categories).collect()
    raw = pd.read_parquet(f"{sf001}/products.parquet").merge(pd.read_parquet(f"{sf001}/categories.parquet"), on="category_id")
    prices = pd.to_numeric(raw.list_price.str.strip(), errors="coerce")
    raw = raw.assign(p=prices.where(raw.list_price.str.strip().str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?").astype("boolean").fillna(False)))
    for r in got:
        v = np.sort(raw[raw.category_name == r.category_name].p.dropna().to_numpy())
        n = len(v)
        for value, q in ((r.q1_price, 0.25), (r.median_price, 0.5), (r.q3_price, 0.75)):
            lo, hi = (v < value).sum(), (v <= value).sum()
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_sample_is_reproducible_and_about_one_percent(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    categories = spark.read.parquet(f"{sf001}/categories.parquet")
    a = approx.sample_order_lines(items, products, categories)
    b = approx.sample_order_lines(items.repartition(5), products, categories)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert 0.006 < a.count() / items.count() < 0.014


def test_rejection_model_learns_a_planted_signal(spark, scratch):
    # Made-up orders where rejected orders have many bad lines.
    rng = np.random.default_rng(3)
    orders, lines = [], []
    for oid in range(1, 3001):
        rejected = rng.random() < 0.2
        orders.append((oid, int(rng.integers(1, 300)), "rejected" if rejected else "completed", "2017-03-04", "2017-03-09", None))
        for item in range(1, int(rng.integers(1, 4)) + 1):
            bad = rng.random() < (0.7 if rejected else 0.05)
            lines.append((oid, item, 1, "abc" if bad else "2", "10.0", "0.1"))
    so = spark.createDataFrame(orders, "order_id long, customer_id long, order_status string, order_date string, required_date string, shipped_date string")
    oi = spark.createDataFrame(lines, "order_id long, item_id long, product_id long, quantity string, list_price string, discount string")
    cu = spark.createDataFrame([(i, "a", "b", "e@x.com", None) for i in range(1, 300)], "customer_id long, first_name string, last_name string, email string, phone string")
    so.write.parquet(f"{scratch}/orders")
    so = spark.read.parquet(f"{scratch}/orders")
    features = models.order_features(so, oi, cu).checkpoint(eager=True)
    model = models.train_rejection_model(features)
    assert models.held_out_auc(model, features) > 0.8
    scored = models.score_orders(model, features)
    assert scored.count() == 3000


def test_forecast_matches_least_squares(spark, scratch):
    rows_o, rows_l = [], []
    weeks = pd.date_range("2018-01-01", periods=30, freq="W-MON")
    for i, w in enumerate(weeks):
        rows_o.append((i + 1, 1, "completed", w.strftime("%Y-%m-%d"), None, None))
        rows_l.append((i + 1, 1, 5, str(2 + i % 5), "1", "0"))
    so = spark.createDataFrame(rows_o, "order_id long, customer_id long, order_status string, order_date string, required_date string, shipped_date string")
    so.write.parquet(f"{scratch}/orders")
    so = spark.read.parquet(f"{scratch}/orders")
    oi = spark.createDataFrame(rows_l, "order_id long, item_id long, product_id long, quantity string, list_price string, discount string")
    products = spark.createDataFrame([(5,), (6,)], "product_id long")
    found = models.demand_forecast(oi, so, products).orderBy("weeks_ahead").collect()
    # the history ends on a Monday, so its last week does not count
    y = np.array([2 + i % 5 for i in range(29)], dtype=float)
    b, a = np.polyfit(np.arange(29), y, 1)
    assert np.allclose([r.forecast_units for r in found if r.product_id == 5], [max(0.0, a + b * (28 + h)) for h in range(1, 9)])
    assert [r.forecast_units for r in found if r.product_id == 6] == [0.0] * 8
    assert str(found[0].week_start) == weeks[29].strftime("%Y-%m-%d")
