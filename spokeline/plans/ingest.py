"""Ingesting raw feeds: CSV round trips, quarantine of bad rows, and
whole-row deduplication.

Quarantine never drops a row: every input row lands either in the accepted
table or in the quarantine, which lists each rule the row breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import is_missing, null_if_missing, parse_date, parse_double
from spokeline.operators.lookups import deal
from spokeline.plans import duckdb_sql as _q
from spokeline.plans.retail import RAW_COLUMNS, TYPED_SCHEMAS, typed_parsers
from spokeline.sources.csv import read_csv_typed, replace_output, write_csv


def typed_reader(table: str) -> tuple[T.StructType, dict]:
    """Declared schema and per-column parsers turning raw text into typed values."""
    schema = TYPED_SCHEMAS[table]
    parsers = {}
    for field in schema.fields:
        if field.name in typed_parsers(table):
            parsers[field.name] = typed_parsers(table)[field.name]
        elif isinstance(field.dataType, T.StringType):
            parsers[field.name] = null_if_missing
    return schema, parsers


def csv_round_trip(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``df`` as headed CSV at ``path`` and read it back typed, bound by header name."""
    write_csv(df, path)
    schema, parsers = typed_reader(table)
    return read_csv_typed(df.sparkSession, path, schema, parsers)


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


_MEASURES = ("quantity", "list_price", "discount")


def order_item_rules() -> list[tuple[str, Column]]:
    """Rules for order lines, in reporting order; range rules skip nulls.

    They read the parsed measures from columns ``_n_<name>``, which
    :func:`with_order_item_reasons` adds once per row.
    """
    rules = [(f"not_null_{c}", F.col(c).isNull()) for c in ("order_id", "item_id", "product_id")]
    rules += [(f"not_null_{c}", F.col(f"_n_{c}").isNull()) for c in _MEASURES]
    qty, price, disc = (F.col(f"_n_{c}") for c in _MEASURES)
    rules += [
        ("positive_quantity", F.coalesce(qty <= 0, F.lit(False))),
        ("non_negative_price", F.coalesce(price < 0, F.lit(False))),
        ("discount_range", F.coalesce((disc < 0) | (disc > 1), F.lit(False))),
    ]
    return rules


def with_order_item_reasons(order_items: DataFrame) -> DataFrame:
    """Order lines with ``reasons``: the rules each breaks, in order (empty when none)."""
    columns = order_items.columns
    parsed = order_items.select(*columns, *[parse_double(c).alias(f"_n_{c}") for c in _MEASURES])
    return parsed.select(*columns, _reasons(order_item_rules()).alias("reasons"))


def with_shop_order_reasons(shop_orders: DataFrame) -> DataFrame:
    """Orders with the rules each breaks, repeated order ids included."""
    repeated = (
        deal(shop_orders.select("order_id").where(F.col("order_id").isNotNull()), "order_id", like=shop_orders)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("order_id", F.lit(True).alias("repeated"))
    )
    rules = [("not_null_order_id", F.col("order_id").isNull()), ("not_null_customer_id", F.col("customer_id").isNull())]
    rules += [(f"not_null_{c}", is_missing(F.col(c))) for c in ("order_status", "order_date")]
    rules += [
        ("bad_date", ~is_missing(F.col("order_date")) & parse_date("order_date").isNull()),
        ("duplicate_id", F.coalesce(F.col("repeated"), F.lit(False))),
    ]
    columns = list(shop_orders.columns)
    return deal(shop_orders, "order_id").join(repeated, "order_id", "left").select(*columns, _reasons(rules).alias("reasons"))


def split_quarantine(checked: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write every row once, to ``route=accepted`` if it breaks no rule, else to ``route=quarantine``; returns the quarantine."""
    routed = checked.withColumn("route", F.when(F.size("reasons") > 0, "quarantine").otherwise("accepted"))
    path = f"{out_dir}/routed"
    replace_output(routed, path, owner=f"spokeline {name} routed", fmt="parquet", partition_by="route")
    return checked.sparkSession.read.schema(routed.schema).parquet(path).where(F.col("route") == "quarantine").drop("route")


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (nulls equal nulls, text compared exactly).

    Most rows are there once, so all are dealt before copies are looked for.
    """
    return deal(df, *df.columns).distinct()


# Reference SQL (DuckDB).
def _typed_sql(table: str) -> str:
    cols = []
    parsers = typed_parsers(table)
    for name, text in RAW_COLUMNS[table]:
        if name in parsers:
            expr = _q.date(name) if parsers[name] is parse_date else _q.dbl(name)
        elif text:
            expr = _q.present(name)
        else:
            expr = name
        cols.append(f"{expr} AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


CSV_INGEST_ORDER_ITEMS_SQL = _typed_sql("order_items")
CSV_INGEST_PRODUCTS_SQL = _typed_sql("products")
CSV_INGEST_STORES_SQL = _typed_sql("stores")
CSV_INGEST_SHOP_ORDERS_SQL = _typed_sql("shop_orders")


def _reasons_sql(rules: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_Q_ITEMS = [(f"not_null_{c}", f"{c} IS NULL") for c in ("order_id", "item_id", "product_id")]
_Q_ITEMS += [(f"not_null_{c}", f"{_q.dbl(c)} IS NULL") for c in ("quantity", "list_price", "discount")]
_Q_ITEMS += [
    ("positive_quantity", f"coalesce({_q.dbl('quantity')} <= 0, false)"),
    ("non_negative_price", f"coalesce({_q.dbl('list_price')} < 0, false)"),
    ("discount_range", f"coalesce({_q.dbl('discount')} < 0 OR {_q.dbl('discount')} > 1, false)"),
]

QUARANTINE_ORDER_ITEMS_SQL = f"""
SELECT * FROM (SELECT *, {_reasons_sql(_Q_ITEMS)} AS reasons FROM order_items) WHERE len(reasons) > 0
"""

_Q_ORDERS = [("not_null_order_id", "o.order_id IS NULL"), ("not_null_customer_id", "o.customer_id IS NULL")]
_Q_ORDERS += [(f"not_null_{c}", _q.missing(f"o.{c}")) for c in ("order_status", "order_date")]
_Q_ORDERS += [
    ("bad_date", f"NOT {_q.missing('o.order_date')} AND {_q.date('o.order_date')} IS NULL"),
    ("duplicate_id", "coalesce(d.n > 1, false)"),
]

QUARANTINE_SHOP_ORDERS_SQL = f"""
WITH d AS (SELECT order_id, count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT o.*, {_reasons_sql(_Q_ORDERS)} AS reasons FROM shop_orders o LEFT JOIN d ON o.order_id = d.order_id)
SELECT * FROM r WHERE len(reasons) > 0
"""

DEDUP_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"
