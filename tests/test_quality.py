"""Validators, cleaners and the gate on small made-up tables."""

import pytest

from spokeline.plans import quality
from spokeline.plans.cleaning import clean_summary, clean_table
from spokeline.plans.retail import TABLES, VALIDATION_RULES


def _results(df):
    return {(r.check_name, r.column_name): (r.violations, r.passed) for r in df.collect()}


def test_every_validator_check_is_present():
    from spokeline.operators.checks import check_plan

    assert sum(len(check_plan(VALIDATION_RULES[t])) for t in TABLES) == 84


def test_unique_counts_null_as_one_value(spark):
    one_null = spark.createDataFrame([(1, "a"), (None, "b")], "brand_id long, brand_name string")
    two_nulls = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "brand_id long, brand_name string")
    assert _results(quality.validate_table(one_null, "brands"))[("unique", "brand_id")] == (0, True)
    assert _results(quality.validate_table(two_nulls, "brands"))[("unique", "brand_id")] == (1, False)


def test_each_order_line_rule_can_fail(spark):
    rows = [
        (1, 1, 1, "2", "10.00", "0.1"),
        (1, 2, 1, "0", "10.00", "0.1"),
        (1, 3, 1, "1", "-1", "0.1"),
        (1, 4, 1, "1", "10.00", "1.00001"),
        (1, 5, 1, "abc", "NULL", ""),
        (None, None, None, "1", "0", "1"),
    ]
    df = spark.createDataFrame(rows, "order_id long, item_id long, product_id long, quantity string, list_price string, discount string")
    r = _results(quality.validate_table(df, "order_items"))
    assert r[("non_empty", None)] == (0, True)
    assert r[("not_null", "order_id")] == (1, False)
    assert r[("not_null", "quantity")] == (1, False)
    assert r[("not_null", "list_price")] == (1, False)
    assert r[("not_null", "discount")] == (1, False)
    assert r[("positive", "quantity")] == (1, False)
    assert r[("non_negative", "list_price")] == (1, False)
    assert r[("unit_range", "discount")] == (1, False)


def test_missing_column_fails_presence_and_nulls_later_checks(spark):
    df = spark.createDataFrame([(1,)], "brand_id long")
    r = _results(quality.validate_table(df, "brands"))
    assert r[("column_present", "brand_name")] == (1, False)
    assert r[("not_null", "brand_name")] == (None, None)


def test_empty_table_fails_non_empty(spark):
    df = spark.createDataFrame([], "store_id long, store_name string")
    assert _results(quality.validate_table(df, "stores"))[("non_empty", None)] == (1, False)


def test_email_needs_an_at_sign(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [(1, "A", "B", "@"), (2, "A", "B", "a.example.com"), (3, "A", "B", None)],
        "customer_id long, first_name string, last_name string, email string",
    )
    r = _results(quality.validate_table(df, "customers"))
    assert r[("has_at", "email")] == (1, False)
    assert r[("not_null", "email")] == (1, False)


def _cleaned(spark, table, rows, schema):
    cleaned, results = clean_table(spark.createDataFrame(rows, schema), table)
    return cleaned, {r.check_name: r.passed for r in results.collect()}


def test_validators_and_cleaners_disagree_where_intended(spark):
    schema = "order_id long, item_id long, product_id long, quantity string, list_price string, discount string"
    zero_price = [(1, 1, 1, "1", "0", "0.1")]
    assert _results(quality.validate_table(spark.createDataFrame(zero_price, schema), "order_items"))[("non_negative", "list_price")][1]
    assert not _cleaned(spark, "order_items", zero_price, schema)[1]["positive_price"]
    big_discount = [(1, 1, 1, "1", "5", "1.5")]
    assert not _results(quality.validate_table(spark.createDataFrame(big_discount, schema), "order_items"))[("unit_range", "discount")][1]
    cleaned, checks = _cleaned(spark, "order_items", big_discount, schema)
    assert cleaned.first().discount == 1.0 and all(checks.values())
    null_price = [(1, 1, 1, "1", None, None)]
    assert all(_cleaned(spark, "order_items", null_price, schema)[1].values())


def test_staff_email_clash_fails_only_the_cleaner(spark):
    # Made-up staff addresses that differ only in case and a trailing space.
    rows = [(1, "ann", "lee", "A@x.com", None, 1, 1, None), (2, "bo", "kim", "a@x.com ", None, 1, 1, 1)]
    schema = "staff_id long, first_name string, last_name string, email string, phone string, active long, store_id long, manager_id long"
    assert all(p for _, p in _results(quality.validate_table(spark.createDataFrame(rows, schema), "staffs")).values())
    cleaned, checks = _cleaned(spark, "staffs", rows, schema)
    assert checks == {"not_null": True, "unique": True, "unique_email": False}
    assert [r.email for r in cleaned.orderBy("staff_id").collect()] == ["a@x.com", "a@x.com"]


def test_null_order_status_stays_null_and_fails(spark):
    rows = [(1, 5, None, "2016-01-03", "2016-01-05", None), (2, 5, " completed\t", "2016-02-30", None, None)]
    schema = "order_id long, customer_id long, order_status string, order_date string, required_date string, shipped_date string"
    cleaned, checks = _cleaned(spark, "shop_orders", rows, schema)
    got = [tuple(r) for r in cleaned.orderBy("order_id").collect()]
    assert got[0][2] is None and got[1][2] == "COMPLETED"
    assert str(got[0][3]) == "2016-01-03" and got[1][3] is None
    assert checks["not_null"] is False


def test_zip_codes_stay_text(spark):
    rows = [(1, " north  store ", "555", "X@Y.COM", "1 main st", "city", " wa", " 01234 ")]
    schema = "store_id long, store_name string, phone string, email string, street string, city string, state string, zip_code string"
    cleaned, checks = _cleaned(spark, "stores", rows, schema)
    r = cleaned.first()
    assert (r.store_name, r.email, r.state, r.zip_code) == ("North  Store", "x@y.com", "WA", "01234")


def test_clean_summary_names_first_failure(spark):
    rows = [(1, None, "a", "b", "c"), (1, "x", "a", "b", "c")]
    cleaned, results = clean_table(
        spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, phone string"), "customers"
    )
    summary = clean_summary(results).first()
    assert (summary.published, summary.first_failed_check, summary.row_count) == (False, "complete", 2)


def _gate(spark, failed):
    verdicts = spark.createDataFrame([(t, t in failed) for t in TABLES], "table_name string, failed boolean")
    return {r.name: (r.status, r.blocked_by) for r in quality.gate(verdicts).collect()}


@pytest.mark.parametrize(
    "bad, blocked",
    [
        ({"customers"}, {"shop_orders", "order_items", "category_sales", "product_sales"}),
        ({"stores"}, {"staffs", "stocks", "category_stocks", "product_stocks"}),
        ({"brands"}, {"products", "order_items", "stocks", "category_sales", "category_stocks", "product_sales", "product_stocks"}),
        ({"staffs"}, set()),
    ],
)
def test_gate_blocks_exactly_the_dependents(spark, bad, blocked):
    status = _gate(spark, bad)
    assert {n for n, (s, _) in status.items() if s == "blocked"} == blocked
    assert {n for n, (s, _) in status.items() if s == "failed"} == bad
    assert all(b == ",".join(sorted(bad)) for n, (s, b) in status.items() if s == "blocked")


def test_blocked_outranks_failed(spark):
    status = _gate(spark, {"customers", "shop_orders"})
    assert status["shop_orders"] == ("blocked", "customers")
    assert status["order_items"] == ("blocked", "customers,shop_orders")


def test_cleaning_keeps_every_row(spark, odd_dir):
    from spokeline.sources import load_tables

    tables = load_tables(spark, odd_dir)
    for name in TABLES:
        raw = tables.table(name)
        cleaned, _ = clean_table(raw, name)
        assert cleaned.count() == raw.count(), name
        assert cleaned.columns == raw.columns, name


def test_each_validator_scans_its_table_once(spark, sf001):
    from spokeline.sources import load_tables

    tables = load_tables(spark, sf001)
    for name in TABLES:
        plan = quality.validate_table(tables.table(name), name)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1, name
