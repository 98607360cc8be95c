"""Publishing from CSV feeds, replacing outputs, and the cleaning audit, on a made-up shop whose tables are valid."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from spokeline.functions import MISSING_TOKENS, WHITESPACE
from spokeline.jobs import quality, reports as report_jobs
from spokeline.plans.cleaning import cleaning_audit
from spokeline.plans.retail import RAW_COLUMNS
from spokeline.sources import load_tables
from spokeline.sources.csv import replace_output

SHOP = {
    "brands": [(1, "Acme")],
    "categories": [(1, "Road"), (2, 'Kids "fun"\nand play')],
    "customers": [(1, "Ann", "Lee", "ann@shop.example", None)],
    "shop_orders": [(1, 1, "completed", "2018-01-02", "2018-01-05", None), (2, 1, "pending", "2018-01-03", None, None)],
    "order_items": [(1, 1, 1, "2", "10.00", "0.5"), (1, 2, 2, "1", "7.00", "0"), (2, 1, 1, "1", "10.00", "0")],
    "products": [(1, " Racer, fast", 1, 1, "2018", "12.00"), (2, "Trike", 1, 2, "2018", "7.00")],
    "staffs": [(1, "Bo", "Ray", "bo@shop.example", None, 1, 1, None)],
    "stocks": [(1, 1, "4"), (1, 2, "0")],
    "stores": [(1, "Main", None, None, None, None, None, "01234")],
}


@pytest.fixture
def shop(spark):
    schema = {t: ", ".join(f"{c} {'string' if text else 'long'}" for c, text in columns) for t, columns in RAW_COLUMNS.items()}
    return {name: spark.createDataFrame(rows, schema[name]) for name, rows in SHOP.items()}


def _sales(path):
    """The category sales report, whether it is one file or a folder."""
    files = [path] if os.path.isfile(path) else [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")]
    rows = [r for f in files for r in csv.DictReader(open(f, encoding="utf-8", newline=""))]
    return {r["category_name"]: float(r["total_sales"]) for r in rows}


def test_reports_are_published_from_feeds(spark, shop, scratch):
    for name, table in shop.items():
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    status = quality.publish_reports_from_csv(spark, f"{scratch}/in", f"{scratch}/out", single_file=True).collect()
    assert sorted(map(tuple, status)) == sorted([(n, "table", "passed", len(rows)) for n, rows in SHOP.items()] + [(f"{k}_{m}", "report", "passed", 2) for k in ("category", "product") for m in ("sales", "stocks")])
    assert os.path.isdir(f"{scratch}/out/feeds/orders.csv") and not os.path.exists(f"{scratch}/out/feeds/shop_orders.csv")
    report = f"{scratch}/out/output/category_sales_analysis.csv"
    assert os.path.isfile(report) and _sales(report) == {"Road": 20.0, 'Kids "fun"\nand play': 7.0}
    assert os.path.isdir(f"{scratch}/out/output/product_sales_analysis.csv")
    back = load_tables(spark, f"{scratch}/out/feeds").all()
    assert all(sorted(map(tuple, back[n].collect()), key=str) == sorted(rows, key=str) for n, rows in SHOP.items())
    # any job takes a folder of feeds in the place of Parquet tables
    assert len(report_jobs.product_sales(spark, f"{scratch}/out/feeds", f"{scratch}/other").collect()) == 2


def test_a_write_that_fails_leaves_the_last_output_readable(spark, scratch):
    path = f"{scratch}/out/report"
    replace_output(spark.range(3), path, owner="test", fmt="parquet")
    broken = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        replace_output(broken, path, owner="test", fmt="parquet")
    assert spark.read.parquet(path).count() == 3
    replace_output(spark.range(5), path, owner="test", fmt="parquet")
    assert spark.read.parquet(path).count() == 5
    with pytest.raises(RuntimeError, match="refusing to replace"):
        replace_output(spark.range(5), path, owner="someone else", fmt="parquet")


def _title(text):
    return text.strip(WHITESPACE).title()


def test_audit_counts_equal_cleaning_value_by_value(spark, sf001):
    """Titles, addresses and discounts, cleaned in plain Python."""
    t = load_tables(spark, sf001)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in cleaning_audit(t.all()).collect()}
    assert len(found) == 46

    def count(table, column, clean):
        values = [r[0] for r in t.table(table).select(column).collect()]
        pairs = [(v, clean(v)) for v in values if v is not None and v != "" and v not in MISSING_TOKENS]
        return len(values), sum(new is None for _, new in pairs), sum(new is not None and new != v for v, new in pairs)

    for table, column in (("brands", "brand_name"), ("categories", "category_name"), ("products", "product_name"), ("customers", "last_name")):
        assert found[table, column] == count(table, column, _title), column
    assert found["staffs", "email"] == count("staffs", "email", lambda v: v.strip(WHITESPACE).lower())
    assert found["stocks", "store_id"][1:] == (0, 0)
    discounts = found["order_items", "discount"]
    raw = t.order_items.selectExpr("try_cast(trim(discount) as double) d", "discount").where("discount is not null").collect()
    assert discounts[2] == sum(r.d is not None and r.d == r.d and not 0 <= r.d <= 1 for r in raw)
    assert found["shop_orders", "order_date"][1] > 0 == found["shop_orders", "order_date"][2]


def test_audit_of_single_values(spark, shop):
    items = spark.createDataFrame([(1, 1, 1, " 2.0 ", "1e1", "1.5"), (1, 1, 1, "abc", "NA", "0.10"), (1, 1, 1, None, "", "-1")], shop["order_items"].schema)
    found = {r.column_name: tuple(r)[2:] for r in cleaning_audit(dict(shop, order_items=items)).where("table_name = 'order_items'").collect()}
    assert found == {"order_id": (3, 0, 0), "item_id": (3, 0, 0), "product_id": (3, 0, 0), "quantity": (3, 1, 0), "list_price": (3, 0, 0), "discount": (3, 0, 2)}
