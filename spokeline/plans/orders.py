"""Order analyses: line numbering gaps, shipping delays and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions import null_if_missing, parse_date, round_ratio, strip_text, upper_text
from spokeline.operators.lookups import deal
from spokeline.plans import duckdb_sql as _q


def order_line_gaps(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose lines are missing, repeated or not numbered 1..n, and lines without an order."""
    lines = (
        deal(order_items.select("order_id", "item_id").where(F.col("order_id").isNotNull()), "order_id", like=order_items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.count_distinct("item_id").alias("distinct_items"),
            F.max("item_id").alias("max_item"),
            F.min("item_id").alias("min_item"),
        )
    )
    orders = deal(shop_orders.select("order_id").where(F.col("order_id").isNotNull()), "order_id", like=order_items).distinct().withColumn("known", F.lit(True))
    joined = orders.join(lines, "order_id", "full")
    line_rows = F.coalesce(F.col("line_rows"), F.lit(0))
    distinct_items = F.coalesce(F.col("distinct_items"), F.lit(0))
    issue = (
        F.when(line_rows == 0, "no_lines")
        .when(F.col("known").isNull(), "no_order")
        .when(line_rows > distinct_items, "repeated_item")
        .when((distinct_items < F.col("max_item")) | ~F.col("min_item").eqNullSafe(1), "gap")
    )
    return joined.select(
        "order_id",
        line_rows.cast("long").alias("line_rows"),
        distinct_items.cast("long").alias("distinct_items"),
        F.col("max_item").cast("long").alias("max_item"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def shipping_delay_summary(shop_orders: DataFrame) -> DataFrame:
    """Per order month: distinct orders, shipped, shipped late, mean days to ship."""
    rows = shop_orders.distinct().select(
        parse_date("order_date").alias("ordered"),
        parse_date("required_date").alias("required"),
        parse_date("shipped_date").alias("shipped"),
    ).where(F.col("ordered").isNotNull())
    days = F.datediff("shipped", "ordered")
    totals = rows.groupBy(F.date_format("ordered", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count("shipped").alias("shipped_rows"),
        F.count_if(F.col("shipped") > F.col("required")).alias("late_rows"),
        F.sum(days).alias("days_sum"),
    )
    return totals.select(
        "month",
        "order_rows",
        "shipped_rows",
        "late_rows",
        round_ratio(F.col("days_sum"), F.col("shipped_rows"), 2).alias("avg_days_to_ship"),
    )


def customer_cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again in each later month."""
    active = (
        shop_orders.select("customer_id", F.date_trunc("month", parse_date("order_date")).cast("date").alias("m"))
        .where(F.col("customer_id").isNotNull() & F.col("m").isNotNull())
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_m"))
    joined = active.join(first, "customer_id")
    offset = F.months_between("m", "cohort_m").cast("int")
    per_offset = joined.groupBy("cohort_m", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_offset.join(sizes, "cohort_m").select(
        F.date_format("cohort_m", "yyyy-MM").alias("cohort"),
        "month_offset",
        "customers",
        "cohort_size",
    )


ORDER_LINE_GAPS_SQL = """
WITH l AS (SELECT order_id, count(*) AS line_rows, count(DISTINCT item_id) AS distinct_items,
                  max(item_id) AS max_item, min(item_id) AS min_item
           FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL),
j AS (SELECT coalesce(o.order_id, l.order_id) AS order_id, o.order_id IS NOT NULL AS known,
             coalesce(l.line_rows, 0) AS line_rows, coalesce(l.distinct_items, 0) AS distinct_items,
             l.max_item, l.min_item
      FROM o FULL OUTER JOIN l ON o.order_id = l.order_id),
k AS (SELECT *, CASE WHEN line_rows = 0 THEN 'no_lines' WHEN NOT known THEN 'no_order'
                     WHEN line_rows > distinct_items THEN 'repeated_item'
                     WHEN distinct_items < max_item OR min_item IS DISTINCT FROM 1 THEN 'gap' END AS issue FROM j)
SELECT order_id, CAST(line_rows AS BIGINT) AS line_rows, CAST(distinct_items AS BIGINT) AS distinct_items,
       CAST(max_item AS BIGINT) AS max_item, issue
FROM k WHERE issue IS NOT NULL
"""

SHIPPING_DELAY_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT {_q.date('order_date')} AS o, {_q.date('required_date')} AS r, {_q.date('shipped_date')} AS s FROM d)
SELECT strftime(o, '%Y-%m') AS month, count(*) AS order_rows, count(s) AS shipped_rows,
       count_if(s > r) AS late_rows,
       {_q.ratio('sum(s - o)', 'count(s)')} AS avg_days_to_ship
FROM p WHERE o IS NOT NULL GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', {_q.date('order_date')}) AS m
           FROM shop_orders WHERE customer_id IS NOT NULL AND {_q.date('order_date')} IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT strftime(f.c, '%Y-%m') AS cohort,
       CAST((year(a.m) - year(f.c)) * 12 + month(a.m) - month(f.c) AS INTEGER) AS month_offset,
       count(DISTINCT a.customer_id) AS customers, any_value(z.cohort_size) AS cohort_size
FROM a JOIN f ON a.customer_id = f.customer_id JOIN z ON z.c = f.c
GROUP BY 1, 2
"""


def order_status_by_month(shop_orders: DataFrame) -> DataFrame:
    """Orders per normalised status (stripped, upper case) and order month.

    An order counts once per (month, status) it appears with; rows without a
    parsed order date drop out, a missing status is reported as null.
    """
    rows = shop_orders.select(
        "order_id",
        F.date_format(parse_date("order_date"), "yyyy-MM").alias("month"),
        upper_text(strip_text(null_if_missing(F.col("order_status")))).alias("status"),
    ).where(F.col("month").isNotNull())
    return rows.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("orders")
    )


ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT strftime({_q.date('order_date')}, '%Y-%m') AS month, upper({_q.strip(_q.present('order_status'))}) AS status,
       count(*) AS order_rows, count(DISTINCT order_id) AS orders
FROM shop_orders WHERE {_q.date('order_date')} IS NOT NULL
GROUP BY 1, 2
"""


def order_backlog_by_day(shop_orders: DataFrame) -> DataFrame:
    """Orders waiting to be shipped on every calendar day, and how many of them were overdue.

    An order waits from its order day until the day before it ships; without a
    shipping day it waits to the end, unless it was rejected or completed.  Where its rows
    disagree, the earliest day counts.  Orders are reduced to changes per day
    first, so the running totals go over calendar days only.
    """
    closed = upper_text(strip_text("order_status")).isin("REJECTED", "COMPLETED")
    dates = {"ordered": "order_date", "required": "required_date", "shipped": "shipped_date"}
    placed = shop_orders.groupBy("order_id").agg(*[F.min(parse_date(c)).alias(n) for n, c in dates.items()], F.coalesce(F.max(closed), F.lit(False)).alias("closed"))
    waits = F.coalesce(F.col("shipped") > F.col("ordered"), ~F.col("closed")).cast("int")
    late = F.greatest("ordered", F.date_add("required", 1))
    overdue = waits * F.when(F.col("required").isNull() | (late >= F.col("shipped")), 0).otherwise(1)

    def change(day, opened, fell_due, placed):
        return F.struct(day.alias("day"), opened.alias("opened"), fell_due.alias("fell_due"), F.lit(placed).alias("placed"))

    changes = F.array(change(F.col("ordered"), waits, F.lit(0), True), change(late, F.lit(0), overdue, False), change(F.col("shipped"), -waits, -overdue, False))
    daily = (
        placed.where(F.col("ordered").isNotNull()).select(F.inline(changes)).where(F.col("day").isNotNull())
        .groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("fell_due").alias("fell_due"), F.max(F.when(F.col("placed"), F.col("day"))).alias("placed"))
    )
    by_day = Window.orderBy("day")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = daily.select(
        "day", F.lead("day").over(by_day).alias("next"), F.min("placed").over(whole).alias("first"), F.max("placed").over(whole).alias("last"),
        F.sum("opened").over(by_day).alias("open_orders"), F.sum("fell_due").over(by_day).alias("overdue_orders"),
    ).where(F.col("day").between(F.col("first"), F.col("last")))
    until = F.least(F.date_sub("next", 1), "last")  # nothing changes until the next row's day
    return totals.select(F.explode(F.sequence("day", until)).alias("day"), "open_orders", "overdue_orders")


ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH o AS (SELECT order_id, min({_q.date('order_date')}) AS ordered, min({_q.date('required_date')}) AS required, min({_q.date('shipped_date')}) AS shipped,
                  coalesce(bool_or(upper({_q.strip('order_status')}) IN ('REJECTED', 'COMPLETED')), false) AS closed
           FROM shop_orders GROUP BY order_id),
d AS (SELECT CAST(unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(order_id) AS open_orders, count(order_id) FILTER (required < day) AS overdue_orders
FROM d LEFT JOIN o ON ordered <= day AND (shipped > day OR (shipped IS NULL AND NOT closed))
GROUP BY day
"""
