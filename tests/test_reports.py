"""The reports on a small made-up catalog covering the awkward cases:
two category ids with one name, two products with one name, an orphan
category and product, an unsold product, a repeated stock row, zero stock,
line versus catalog price, and a rounding tie."""

import pytest

from spokeline.operators.checks import MissingColumnsError
from spokeline.plans import reports


@pytest.fixture
def tables(spark):
    categories = spark.createDataFrame(
        [(1, "Road"), (2, "Road"), (3, "Kids"), (4, "Unused")], "category_id long, category_name string"
    )
    products = spark.createDataFrame(
        [(10, "Alpha", 1, "999"), (11, "Alpha", 2, "999"), (12, "Beta", 3, "999"), (13, "Gamma", 9, "999"), (14, "Delta", 3, "999")],
        "product_id long, product_name string, category_id long, list_price string",
    )
    items = spark.createDataFrame(
        [(10, "2", "100.00", "0.10"), (11, "1", "50.00", "0.15"), (12, "3", "10.00", "0.00"), (13, "1", "20.00", "0.20"), (99, "5", "10.00", "0.00")],
        "product_id long, quantity string, list_price string, discount string",
    )
    stocks = spark.createDataFrame(
        [(1, 10, "4"), (2, 10, "0"), (2, 10, "3"), (1, 11, "5"), (1, 12, "1"), (2, 12, "1"), (3, 12, "0"), (1, 13, "7")],
        "store_id long, product_id long, quantity string",
    )
    return {"categories": categories, "products": products, "order_items": items, "stocks": stocks}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_sales(tables):
    assert _rows(reports.build_report("category_sales", tables)) == [("Kids", 3, 30.0, 0.0), ("Road", 3, 222.5, 0.12)]


def test_category_stocks(tables):
    assert _rows(reports.build_report("category_stocks", tables)) == [("Kids", 2, 3, 1), ("Road", 12, 2, 2)]


def test_product_sales(tables):
    assert _rows(reports.build_report("product_sales", tables)) == [
        (10, "Alpha", 2, 180.0, 0.1),
        (11, "Alpha", 1, 42.5, 0.15),
        (12, "Beta", 3, 30.0, 0.0),
        (13, "Gamma", 1, 16.0, 0.2),
    ]


def test_product_stocks(tables):
    assert _rows(reports.build_report("product_stocks", tables)) == [
        (10, "Alpha", 7, 2, 3.5),
        (11, "Alpha", 5, 1, 5.0),
        (12, "Beta", 2, 3, 0.67),
        (13, "Gamma", 7, 1, 7.0),
    ]


def test_reports_come_out_in_key_order(tables):
    names = [r.category_name for r in reports.build_report("category_sales", tables).collect()]
    assert names == sorted(names)


def test_missing_input_column_is_reported_before_work(tables):
    broken = dict(tables, products=tables["products"].drop("list_price"))
    with pytest.raises(MissingColumnsError, match="products lacks required columns: list_price"):
        reports.build_report("category_sales", broken)


def test_result_does_not_depend_on_partitioning(tables):
    spread = {k: v.repartition(7) for k, v in tables.items()}
    assert sorted(_rows(reports.build_report("product_sales", spread))) == sorted(
        _rows(reports.build_report("product_sales", tables))
    )


def test_plans_use_no_python_udfs_or_cartesian_products(tables):
    for name in reports.REPORT_INPUTS:
        plan = reports.build_report(name, tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_from_csv_equal_reports_from_parquet(spark, sf001, scratch):
    from spokeline.sources import load_tables
    from spokeline.sources.csv import write_csv

    parquet = load_tables(spark, sf001)
    for name in ("order_items", "products", "categories", "stocks"):
        write_csv(parquet.table(name), f"{scratch}/{name}.csv")
    csv = load_tables(spark, scratch, fmt="csv")
    for report in ("category_sales", "product_stocks"):
        a = reports.build_report(report, {n: parquet.table(n) for n in ("order_items", "products", "categories", "stocks")})
        b = reports.build_report(report, {n: csv.table(n) for n in ("order_items", "products", "categories", "stocks")})
        assert a.schema == b.schema
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _sales(spark, lines):
    from spokeline.operators.measures import order_lines, sales_columns, sales_partials

    items = spark.createDataFrame(lines, "order_id long, product_id long, quantity string, list_price string, discount string")
    return {r.product_id: r for r in sales_partials(order_lines(items), ["product_id"]).select("product_id", *sales_columns()).collect()}


def test_revenue_is_rounded_once_from_the_exact_sum(spark):
    tie = [(1, 7, "0.001", "0.001", "0.5")] * 30_000
    below = [(2, 8, "1", "0.0149", "0"), (2, 8, "0.0999", "0.001", "0.001"), (2, 8, "0.0001", "0.0019", "0")]
    found = _sales(spark, tie + below)
    assert found[7].total_sales == 0.02  # 0.015 exactly, a tie that goes to the even cent
    assert found[8].total_sales == 0.01  # 0.01499998, which six decimals would turn into a tie


def test_revenue_counts_huge_lines(spark):
    lines = [(1, 7, "1", "9e20", "0")] * 12 + [(2, 8, "1", "1e21", "0"), (2, 8, "2", "3.5", "0"), (3, 9, "1e300", "1", "0.5"), (4, 10, "1" + "0" * 17, "1" + "0" * 17, "0")]
    found = _sales(spark, lines)
    assert {k: r.total_sales for k, r in found.items()} == pytest.approx({7: 1.08e22, 8: 1e21, 9: 5e299, 10: 1e34})
    assert found[8].total_quantity == 3


def test_product_sales_leave_out_products_without_a_name(spark, tables):
    nameless = tables["products"].unionByName(spark.createDataFrame([(99, None, 3, "1")], tables["products"].schema))
    assert _rows(reports.build_report("product_sales", dict(tables, products=nameless))) == _rows(reports.build_report("product_sales", tables))
