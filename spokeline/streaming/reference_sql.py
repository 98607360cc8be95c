"""Reference SQL (DuckDB) for the final state of the streaming jobs, over
the whole input table: a stream that has caught up equals the batch answer."""

from __future__ import annotations

from spokeline.plans import duckdb_sql as _q

_RULES = [
    ("not_null", "order_id", "order_id IS NULL"),
    ("not_null", "item_id", "item_id IS NULL"),
    ("not_null", "product_id", "product_id IS NULL"),
    ("not_null", "quantity", f"{_q.dbl('quantity')} IS NULL"),
    ("not_null", "list_price", f"{_q.dbl('list_price')} IS NULL"),
    ("not_null", "discount", f"{_q.dbl('discount')} IS NULL"),
    ("positive", "quantity", f"{_q.dbl('quantity')} <= 0"),
    ("non_negative", "list_price", f"{_q.dbl('list_price')} < 0"),
    ("unit_range", "discount", f"{_q.dbl('discount')} < 0 OR {_q.dbl('discount')} > 1"),
]

STREAM_VALIDATE_ORDER_ITEMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS check_name, '{c}' AS column_name, count(*) AS rows_seen, count_if(coalesce({cond}, false)) AS violations FROM order_items"
    for k, c, cond in _RULES
)

STREAM_TOP_SELLERS_SQL = f"""
WITH u AS (SELECT product_id, coalesce(sum({_q.dbl('quantity')}), 0) AS units FROM order_items
           WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC, product_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, product_id, CAST(units AS DOUBLE) AS units FROM r WHERE rank <= 10
"""

STREAM_DAILY_ORDERS_SQL = f"""
SELECT {_q.date('order_date')} AS order_day, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders
FROM shop_orders WHERE {_q.date('order_date')} IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_SALES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, {_q.date('order_date')} AS day FROM shop_orders), l AS ({_q.lines_cte()})
SELECT day, count(*) AS line_count, CAST(trunc(coalesce(sum(qty), 0)) AS BIGINT) AS total_quantity, {_q.round2('coalesce(sum(amount), 0)')} AS total_sales
FROM l JOIN o ON l.order_id = o.order_id WHERE day IS NOT NULL GROUP BY day
"""

STREAM_DEDUP_ORDERS_SQL = """
WITH n AS (SELECT *, row_number() OVER () AS pos FROM shop_orders),
f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS k FROM n)
SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date
FROM f WHERE order_id IS NULL OR k = 1
"""

INCREMENTAL_INGEST_ORDER_ITEMS_SQL = "SELECT * FROM order_items"

UPSERT_SHOP_ORDERS_SQL = """
WITH n AS (SELECT *, row_number() OVER () AS pos FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos DESC) AS k FROM n)
SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date FROM l WHERE k = 1
"""
