"""The building blocks of the reports and checks, each runnable on its own
over whole tables: handy for inspecting one step of a pipeline on real data.

Sources and sinks, projections, checks, joins, aggregates, ordering and
scalar functions, in the order a report uses them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import (
    clamp,
    lower_text,
    null_if_missing,
    parse_date,
    parse_double,
    round_decimal,
    round_ratio,
    strip_text,
    title_text,
    upper_text,
)
from spokeline.jobs._common import run_dir
from spokeline.operators.checks import MissingColumnsError, check_plan, require_columns, validate
from spokeline.operators.cleaning import CleanCheck, CleanSpec, check_cleaned, clean_frame
from spokeline.operators.lookups import join_popular
from spokeline.operators.measures import order_lines, stock_partials, total_sales
from spokeline.plans import duckdb_sql as _q
from spokeline.plans import quality as quality_plans
from spokeline.plans import reports
from spokeline.plans.cleaning import clean_table
from spokeline.plans.retail import CLEAN_SPECS, TABLES, VALIDATION_RULES
from spokeline.sources import load_tables
from spokeline.sources.csv import read_csv_text, replace_output, write_csv


def _t(spark, base_path):
    return load_tables(spark, base_path)


# Sources and sinks.
def csv_scan(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Order lines written as headed CSV, then scanned back as text by header name."""
    out = run_dir(spark, out_dir, "csv_scan", base_path)
    write_csv(_t(spark, base_path).order_items, f"{out}/order_items.csv")
    return read_csv_text(spark, f"{out}/order_items.csv")


def csv_infer_nulls(spark: SparkSession, base_path: str) -> DataFrame:
    """Order lines with missing-value tokens read as null in every text column."""
    items = _t(spark, base_path).order_items
    return items.select(*[null_if_missing(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in items.dtypes])


def csv_write_table(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned stores table written as headed CSV to its own destination, read back."""
    out = run_dir(spark, out_dir, "csv_write_table", base_path)
    cleaned, _ = clean_table(_t(spark, base_path).stores, "stores")
    replace_output(cleaned, f"{out}/stores.csv", owner="spokeline cleaned stores")
    return read_csv_text(spark, f"{out}/stores.csv")


def csv_write_report(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """The category stock report written in key order as output/category_stocks_analysis.csv, read back."""
    out = run_dir(spark, out_dir, "csv_write_report", base_path)
    t = _t(spark, base_path)
    path = f"{out}/output/category_stocks_analysis.csv"
    replace_output(reports.category_stocks(t.stocks, t.products, t.categories), path, owner="spokeline report category_stocks")
    return read_csv_text(spark, path)


# Projections.
def replace_columns(spark: SparkSession, base_path: str) -> DataFrame:
    """Stores with cleaned columns replaced in place; other columns pass through."""
    return clean_frame(_t(spark, base_path).stores, CLEAN_SPECS["stores"])


def select_columns(spark: SparkSession, base_path: str) -> DataFrame:
    """The order-line columns a validator reads."""
    return _t(spark, base_path).order_items.select(*VALIDATION_RULES["order_items"].required)


def sale_amount(spark: SparkSession, base_path: str) -> DataFrame:
    """Every order line with its net amount: quantity x line price x (1 - discount)."""
    lines = order_lines(_t(spark, base_path).order_items, ("order_id", "item_id", "product_id"))
    return lines.select("order_id", "item_id", "product_id", F.coalesce(F.col("amount").cast("double"), "far").alias("sale_amount"))


def rename_measures(spark: SparkSession, base_path: str) -> DataFrame:
    """Per-product aggregates given their report names by position."""
    parts = reports.sales_per_product(_t(spark, base_path).order_items)
    return parts.select("product_id", "qty_sum", "amount_sum").toDF("product_id", "total_quantity", "total_sales")


def ratio_of_aggregates(spark: SparkSession, base_path: str) -> DataFrame:
    """Stock units per covering store, divided after aggregating."""
    per = stock_partials(_t(spark, base_path).stocks).groupBy("product_id").agg(
        F.coalesce(F.sum("qty_sum"), F.lit(0)).cast("long").alias("units"), F.count_distinct("store_id").alias("stores")
    )
    return per.select("product_id", round_ratio(F.col("units"), F.col("stores"), 2).alias("units_per_store"))


# Checks.
def _validator_checks(spark, base_path, kinds) -> DataFrame:
    t = _t(spark, base_path)
    parts = [
        validate(t.table(name), VALIDATION_RULES[name], tuple(kinds))
        for name in TABLES
        if any(kind in kinds for kind, _ in check_plan(VALIDATION_RULES[name]))
    ]
    return reduce(DataFrame.unionByName, parts)


def check_non_empty(spark: SparkSession, base_path: str) -> DataFrame:
    """Whether each of the nine tables has rows."""
    return _validator_checks(spark, base_path, ["non_empty"])


def check_column_present(spark: SparkSession, base_path: str) -> DataFrame:
    """Presence of every required column of the nine tables."""
    return _validator_checks(spark, base_path, ["column_present"])


def check_not_null(spark: SparkSession, base_path: str) -> DataFrame:
    """Null counts of every required column of the nine tables."""
    return _validator_checks(spark, base_path, ["not_null"])


def check_unique_key(spark: SparkSession, base_path: str) -> DataFrame:
    """Repeated ids of the seven keyed tables (null counts as one value)."""
    return _validator_checks(spark, base_path, ["unique"])


def check_email(spark: SparkSession, base_path: str) -> DataFrame:
    """Present emails without '@' among customers and staff."""
    return _validator_checks(spark, base_path, ["has_at"])


def check_positive(spark: SparkSession, base_path: str) -> DataFrame:
    """Order-line quantities that are not positive."""
    return _validator_checks(spark, base_path, ["positive"])


def check_non_negative(spark: SparkSession, base_path: str) -> DataFrame:
    """Negative line prices and stock quantities."""
    return _validator_checks(spark, base_path, ["non_negative"])


def check_between(spark: SparkSession, base_path: str) -> DataFrame:
    """Discounts outside [0, 1]."""
    return _validator_checks(spark, base_path, ["unit_range"])


def check_input_contract(spark: SparkSession, base_path: str) -> DataFrame:
    """For each report, the first input lacking a required column and what it lacks (null when complete)."""
    t = _t(spark, base_path).all()
    rows = []
    for name, needed in reports.REPORT_INPUTS.items():
        try:
            require_columns({k: t[k] for k in needed}, needed)
            rows.append((name, None))
        except MissingColumnsError as err:
            rows.append((name, str(err)))
    return spark.createDataFrame(rows, "report string, missing string")


def _clean_checks(spark, base_path, table, checks) -> DataFrame:
    cleaned = clean_frame(_t(spark, base_path).table(table), CLEAN_SPECS[table])
    return check_cleaned(cleaned, CleanSpec(table, {}, tuple(checks)))


def check_required_fields(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned order lines with any required field null, as one verdict."""
    return _clean_checks(spark, base_path, "order_items", [CleanCheck("not_null", "not_null", ("order_id", "item_id", "product_id", "quantity"))])


def check_complete(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned customers with a null in any column."""
    return _clean_checks(spark, base_path, "customers", [CleanCheck("complete", "complete")])


def check_unique_normalized(spark: SparkSession, base_path: str) -> DataFrame:
    """Staff emails repeated after trimming and lower-casing."""
    return _clean_checks(spark, base_path, "staffs", [CleanCheck("unique_email", "unique", ("email",))])


# Joins.
def join_product_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Each product with its category (inner join on category_id)."""
    t = _t(spark, base_path)
    return t.products.join(t.categories, "category_id")


def join_items_product(spark: SparkSession, base_path: str) -> DataFrame:
    """Each order line with its product (inner join on product_id)."""
    t = _t(spark, base_path)
    return join_popular(t.order_items, t.products.drop("list_price"), "product_id")


def join_items_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Each order line with its product's category name."""
    t = _t(spark, base_path)
    return join_popular(t.order_items, reports.product_categories(t.products, t.categories), "product_id")


def join_stocks_product(spark: SparkSession, base_path: str) -> DataFrame:
    """Each stock row with its product."""
    t = _t(spark, base_path)
    return t.stocks.join(t.products, "product_id")


def join_stocks_category(spark: SparkSession, base_path: str) -> DataFrame:
    """Each stock row with its product's category name."""
    t = _t(spark, base_path)
    return t.stocks.join(reports.product_categories(t.products, t.categories), "product_id")


def join_shared_columns(spark: SparkSession, base_path: str) -> DataFrame:
    """Order lines joined to products keeping both prices: list_price_x (the line's) and list_price_y (the catalog's)."""
    t = _t(spark, base_path)
    items = t.order_items.withColumnRenamed("list_price", "list_price_x")
    products = t.products.withColumnRenamed("list_price", "list_price_y")
    return join_popular(items, products, "product_id")


# Aggregates and ordering.
def group_by_one_key(spark: SparkSession, base_path: str) -> DataFrame:
    """Line count per category name (null names dropped; ids sharing a name merge)."""
    lines = join_items_category(spark, base_path)
    return lines.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(F.count(F.lit(1)).alias("lines"))


def group_by_many_keys(spark: SparkSession, base_path: str) -> DataFrame:
    """Stock rows per (product_id, product_name), dropping rows with a null key."""
    t = _t(spark, base_path)
    per_product = t.stocks.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    named = t.products.select("product_id", "product_name").dropna()
    return per_product.join(named, "product_id").groupBy("product_id", "product_name").agg(F.sum("n").alias("stock_rows"))


def agg_sum(spark: SparkSession, base_path: str) -> DataFrame:
    """Total units sold per product, nulls skipped, 0 when all are null."""
    parts = reports.sales_per_product(_t(spark, base_path).order_items)
    return parts.select("product_id", F.coalesce("qty_sum", F.lit(0)).cast("double").alias("units"))


def agg_mean(spark: SparkSession, base_path: str) -> DataFrame:
    """Unweighted mean line discount per product, rounded half to even."""
    parts = reports.sales_per_product(_t(spark, base_path).order_items)
    return parts.select("product_id", round_ratio(F.col("disc_sum"), F.col("disc_n"), 2).alias("mean_discount"))


def agg_count_distinct(spark: SparkSession, base_path: str) -> DataFrame:
    """Exact distinct stores and products per category name."""
    rows = join_stocks_category(spark, base_path)
    return rows.groupBy("category_name").agg(
        F.count_distinct("store_id").alias("stores"), F.count_distinct("product_id").alias("products")
    )


def agg_any_all(spark: SparkSession, base_path: str) -> DataFrame:
    """Whether any order line has a non-positive quantity, and whether all discounts are in [0, 1]."""
    items = _t(spark, base_path).order_items
    q, d = parse_double("quantity"), parse_double("discount")
    return items.agg(
        F.coalesce(F.bool_or(q <= 0), F.lit(False)).alias("any_non_positive_quantity"),
        F.coalesce(F.bool_and(d.between(0, 1)), F.lit(True)).alias("all_discounts_in_range"),
    )


def agg_row_count(spark: SparkSession, base_path: str) -> DataFrame:
    """Row count of each of the nine tables."""
    t = _t(spark, base_path)
    return reduce(DataFrame.unionByName, [t.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in TABLES])


def order_by_group_keys(spark: SparkSession, base_path: str) -> DataFrame:
    """The product stock report sorted by its group keys."""
    t = _t(spark, base_path)
    return reports.product_stocks(t.stocks, t.products).orderBy("product_id", "product_name")


# Scalar functions.
def str_strip(spark: SparkSession, base_path: str) -> DataFrame:
    """Store text fields with Unicode white space removed at both ends."""
    stores = _t(spark, base_path).stores
    return stores.select("store_id", *[strip_text(F.col(c)).alias(c) for c, t in stores.dtypes if t == "string"])


def str_title(spark: SparkSession, base_path: str) -> DataFrame:
    """Product names stripped and title-cased by runs of cased letters."""
    return _t(spark, base_path).products.select("product_id", title_text(strip_text(F.col("product_name"))).alias("product_name"))


def str_lower(spark: SparkSession, base_path: str) -> DataFrame:
    """Customer emails stripped and lower-cased."""
    return _t(spark, base_path).customers.select("customer_id", lower_text(strip_text(null_if_missing(F.col("email")))).alias("email"))


def str_upper(spark: SparkSession, base_path: str) -> DataFrame:
    """Order statuses stripped and upper-cased."""
    return _t(spark, base_path).shop_orders.select("order_id", upper_text(strip_text(null_if_missing(F.col("order_status")))).alias("order_status"))


def to_text(spark: SparkSession, base_path: str) -> DataFrame:
    """ZIP codes kept as text (leading zeros kept, null stays null), stripped."""
    return _t(spark, base_path).stores.select("store_id", strip_text(null_if_missing(F.col("zip_code"))).cast("string").alias("zip_code"))


def to_number(spark: SparkSession, base_path: str) -> DataFrame:
    """Order-line quantities, prices and discounts parsed to doubles (bad text is null)."""
    items = _t(spark, base_path).order_items
    return items.select("order_id", "item_id", *[parse_double(c).alias(c) for c in ("quantity", "list_price", "discount")])


def to_timestamp(spark: SparkSession, base_path: str) -> DataFrame:
    """Order, required and shipped dates parsed strictly as yyyy-MM-dd."""
    orders = _t(spark, base_path).shop_orders
    return orders.select("order_id", *[parse_date(c).alias(c) for c in ("order_date", "required_date", "shipped_date")])


def clip(spark: SparkSession, base_path: str) -> DataFrame:
    """Order-line discounts clamped to [0, 1]; null stays null."""
    items = _t(spark, base_path).order_items
    return items.select("order_id", "item_id", clamp(parse_double("discount"), 0.0, 1.0).alias("discount"))


def round_half_even(spark: SparkSession, base_path: str) -> DataFrame:
    """Per-product net sales rounded to cents, ties to even, from the exact sum."""
    parts = reports.sales_per_product(_t(spark, base_path).order_items)
    return parts.select("product_id", total_sales())


# Reference SQL (DuckDB) for the blocks whose result it states exactly.
def _scorecard_rows(kind: str) -> str:
    return f"SELECT * FROM ({quality_plans.SCORECARD_SQL}) WHERE check_name = '{kind}'"


CHECK_NON_EMPTY_SQL = _scorecard_rows("non_empty")
CHECK_COLUMN_PRESENT_SQL = _scorecard_rows("column_present")
CHECK_NOT_NULL_SQL = _scorecard_rows("not_null")
CHECK_UNIQUE_KEY_SQL = _scorecard_rows("unique")
CHECK_EMAIL_SQL = _scorecard_rows("has_at")
CHECK_POSITIVE_SQL = _scorecard_rows("positive")
CHECK_NON_NEGATIVE_SQL = _scorecard_rows("non_negative")
CHECK_BETWEEN_SQL = _scorecard_rows("unit_range")

AGG_ROW_COUNT_SQL = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in TABLES)

TO_NUMBER_SQL = (
    f"SELECT order_id, item_id, {_q.dbl('quantity')} AS quantity, {_q.dbl('list_price')} AS list_price, "
    f"{_q.dbl('discount')} AS discount FROM order_items"
)

TO_TIMESTAMP_SQL = (
    f"SELECT order_id, {_q.date('order_date')} AS order_date, {_q.date('required_date')} AS required_date, "
    f"{_q.date('shipped_date')} AS shipped_date FROM shop_orders"
)

CLIP_SQL = (
    f"SELECT order_id, item_id, CASE WHEN {_q.dbl('discount')} < 0 THEN 0.0 WHEN {_q.dbl('discount')} > 1 THEN 1.0 "
    f"ELSE {_q.dbl('discount')} END AS discount FROM order_items"
)

SALE_AMOUNT_SQL = (
    f"SELECT order_id, item_id, product_id, CAST({_q.num('quantity')} * {_q.num('list_price')} * (1 - {_q.num('discount')}) AS DOUBLE) "
    "AS sale_amount FROM order_items"
)

JOIN_PRODUCT_CATEGORY_SQL = """
SELECT c.category_id, p.product_id, p.product_name, p.brand_id, p.model_year, p.list_price, c.category_name
FROM products p JOIN categories c ON p.category_id = c.category_id
"""

JOIN_STOCKS_PRODUCT_SQL = """
SELECT s.product_id, s.store_id, s.quantity, p.product_name, p.brand_id, p.category_id, p.model_year, p.list_price
FROM stocks s JOIN products p ON s.product_id = p.product_id
"""
