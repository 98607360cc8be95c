"""Joins and groupings that keep every task small."""

from pyspark.sql import functions as F

from spokeline.operators.lookups import count_keys, deal, join_popular, sum_by_key
from spokeline.plans.catalog import low_stock_best_sellers, units_in_orders
from spokeline.plans.integrity import relation_integrity
from spokeline.plans.ingest import dedup_rows
from spokeline.plans.orders import order_line_gaps


def test_rows_of_a_popular_key_are_dealt_and_each_finds_its_match(spark):
    rows = [(7 if n % 2 else n, n) for n in range(400)] + [(None, -1), (-5, -2)]
    lines = spark.createDataFrame(rows, "product_id long, line long")
    names = spark.createDataFrame([(n, f"name {n}") for n in range(400)], "product_id long, name string")
    for how in ("inner", "left"):
        joined = join_popular(lines, names, "product_id", how, rows_per_key=20)
        plain = lines.join(names, "product_id", how)
        assert joined.columns == plain.columns
        assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))


def test_rows_of_a_key_are_dealt_over_all_partitions(spark):
    dealt = deal(spark.range(20_000).select((F.col("id") % 5000).alias("key")), "key")
    where = dealt.select("key", F.spark_partition_id().alias("part"))
    assert where.distinct().count() == 5000
    assert where.select("part").distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeats_are_looked_for_after_rows_are_dealt(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "order_id long, item_id long")
    orders = spark.createDataFrame([(1,), (3,)], "order_id long")
    for found in (dedup_rows(lines), order_line_gaps(orders, lines)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        # no grouping asks for a shuffle of its own, so none begins where rows are read
        assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
    assert sorted(tuple(r) for r in dedup_rows(lines).collect()) == [(1, 1), (2, 1)]


def test_more_rows_are_dealt_over_more_tasks(spark):
    lines = spark.range(1000).select((F.col("id") % 300).alias("order_id"), "id")
    assert deal(lines, "order_id", rows_per_task=10).rdd.getNumPartitions() == 100
    assert deal(lines.limit(1), "order_id", like=lines, rows_per_task=10).rdd.getNumPartitions() == 100


def test_lines_of_some_orders_are_found_after_both_are_dealt(spark):
    lines = spark.createDataFrame([(1, 7, "2"), (1, 7, "2"), (2, 7, "1"), (None, 8, "1")], "order_id long, product_id long, quantity string")
    found = units_in_orders(lines, spark.createDataFrame([(1,), (1,), (None,)], "order_id long"), "units")
    assert [(r.product_id, int(r.units)) for r in found.collect()] == [(7, 4)]
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 6  # the sums are dealt twice as well, in the first plan and in the final one


def test_sums_are_dealt_over_more_tasks_with_more_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(None, 2), (5, None), (6, 4)] + [(1, 3)] * 50, "key long, n long").repartition(3)
    assert {tuple(r) for r in sum_by_key(rows, "key", "n", "total", like=rows).collect()} == {(None, 2), (5, None), (6, 4), (1, 150)}
    monkeypatch.setitem(deal.__kwdefaults__, "rows_per_task", 1)
    assert sum_by_key(rows, "key", "n", "total", like=rows).rdd.getNumPartitions() == 53


def test_keys_are_counted_alike_however_many_there_are(spark):
    child = spark.createDataFrame([(None,), (None,), (5,), (6,)] + [(1,)] * 50, "key long")
    parent = spark.createDataFrame([(1,), (1,), (5,), (None,)], "id long")
    assert {(r.key, r.n) for r in count_keys(child, "key").collect()} == {(None, 2), (5, 1), (6, 1), (1, 50)}
    for few_keys in (0, 100):
        found = relation_integrity(child, "key", parent, "id", few_keys=few_keys)
        assert tuple(found.first()) == (54, 2, 1, 1)
        assert ("REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()) == (few_keys == 0)


def test_low_stock_deals_lines_and_orders_before_joining_them(spark):
    lines = spark.createDataFrame([(1, 7, "2"), (1, 8, "9"), (2, 7, "1")], "order_id long, product_id long, quantity string")
    orders = spark.createDataFrame([(1, "2018-03-01"), (2, "2017-01-01")], "order_id long, order_date string")
    stocks = spark.createDataFrame([(1, 7, "4"), (1, 8, "5")], "store_id long, product_id long, quantity string")
    products = spark.createDataFrame([(7, "a"), (8, "b")], "product_id long, product_name string")
    found = low_stock_best_sellers(lines, orders, stocks, products)
    assert [tuple(r) for r in found.collect()] == [(7, "a", 2.0, 4.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 6  # lines, orders, and both kinds of sums twice
