"""Cross-table integrity, column profiles and store staffing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import is_missing, lower_text, null_if_missing, strip_text
from spokeline.operators.lookups import ROWS_PER_TASK, count_keys, deal
from spokeline.plans import duckdb_sql as _q
from spokeline.plans.retail import RAW_COLUMNS, TABLES

# Foreign keys of the retail tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("staffs", "manager_id", "staffs", "staff_id"),
    ("stocks", "store_id", "stores", "store_id"),
    ("stocks", "product_id", "products", "product_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)


def relation_integrity(child: DataFrame, column: str, parent: DataFrame, parent_column: str, few_keys: int = ROWS_PER_TASK) -> DataFrame:
    """Row, null and orphan counts of one foreign key.

    The child is first reduced to one row per key value with its count, so
    a hot key costs one row in the join, not a third of the table.  Where the parent
    has many keys, both sides are dealt by key first, so that no task holds
    more of them than fit its memory.
    """
    values = child.select(F.col(column).alias("k"))
    known = parent.select(F.col(parent_column).alias("k")).where(F.col("k").isNotNull())
    if parent.count() > few_keys:
        keys, known = count_keys(values, "k"), deal(known, "k", like=values)
    else:
        keys = values.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    known = known.distinct().withColumn("known", F.lit(True))
    joined = keys.join(known, "k", "left")
    orphan = F.col("k").isNotNull() & F.col("known").isNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_count"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    )


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per foreign-key relation: child rows, null keys, orphan rows and orphan keys."""
    parts = [
        relation_integrity(tables[c], cc, tables[p], pc).select(
            F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"), F.lit(p).alias("parent_table"), "*"
        )
        for c, cc, p, pc in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: nulls, missing tokens, distinct values, longest text, padded values.

    Plain counts come from one aggregate over the table.  Exact distinct
    counts come from the table unpivoted to narrow (column, value) pairs,
    deduplicated on each executor before the shuffle, then counted per
    column; this carries one value per row instead of every column.
    """
    fields = list(df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(fields):
        c = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(c.isNotNull() & is_missing(c)) if text else F.lit(0)).alias(f"m{i}"),
            (F.max(F.length(c)) if text else F.lit(None).cast("int")).alias(f"l{i}"),
            (F.count_if(strip_text(c) != c) if text else F.lit(0)).alias(f"p{i}"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(f.name).alias("column_name"),
                F.col("rows").cast("long").alias("row_count"),
                F.col(f"n{i}").cast("long").alias("null_count"),
                F.col(f"m{i}").cast("long").alias("missing_count"),
                F.col(f"l{i}").cast("int").alias("max_length"),
                F.col(f"p{i}").cast("long").alias("padded_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    stats = counts.select(F.inline(rows))
    pairs = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{f.name}`").cast("string").alias("v")) for i, f in enumerate(fields)])
        )
    ).where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    return stats.join(distinct, "i", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "missing_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "max_length",
        "padded_count",
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(tables[name], name) for name in TABLES])


def store_staff_summary(stores: DataFrame, staffs: DataFrame) -> DataFrame:
    """Per store: headcount, active staff, and staff whose normalised email another staff id shares."""
    staff = staffs.select(
        "staff_id", "store_id", "active", lower_text(strip_text(null_if_missing(F.col("email")))).alias("email_norm")
    )
    clashes = (
        staff.where(F.col("email_norm").isNotNull())
        .groupBy("email_norm")
        .agg(F.count_distinct("staff_id").alias("ids"))
        .where(F.col("ids") >= 2)
        .select("email_norm", F.lit(True).alias("clash"))
    )
    joined = staff.join(stores.select("store_id", "store_name"), "store_id").join(clashes, "email_norm", "left")
    return joined.groupBy("store_id", "store_name").agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.count_if(F.col("active") == 1).alias("active_staff"),
        F.count_if(F.coalesce("clash", F.lit(False))).alias("clashing_emails"),
    )


def _ri_sql() -> str:
    parts = []
    for c, cc, p, pc in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
            f"count(*) AS row_count, count_if(x.{cc} IS NULL) AS null_count, "
            f"count_if(x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_count, "
            f"count(DISTINCT CASE WHEN x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) THEN x.{cc} END) AS orphan_keys "
            f"FROM {c} x"
        )
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_SQL = _ri_sql()

STORE_STAFF_SUMMARY_SQL = f"""
WITH s AS (SELECT staff_id, store_id, active, lower({_q.strip(_q.present('email'))}) AS e FROM staffs),
c AS (SELECT e FROM s WHERE e IS NOT NULL GROUP BY e HAVING count(DISTINCT staff_id) >= 2)
SELECT st.store_id, st.store_name, count(*) AS staff_count, count_if(s.active = 1) AS active_staff,
       count_if(s.e IN (SELECT e FROM c)) AS clashing_emails
FROM s JOIN stores st ON s.store_id = st.store_id
GROUP BY st.store_id, st.store_name
"""


def _profile_sql() -> str:
    parts = []
    for table in TABLES:
        for name, text in RAW_COLUMNS[table]:
            missing = f"count_if({name} IS NOT NULL AND {_q.missing(name)})" if text else "0"
            length = f"max(length({name}))" if text else "NULL"
            padded = f"count_if({_q.strip(name)} <> {name})" if text else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                f"count_if({name} IS NULL) AS null_count, CAST({missing} AS BIGINT) AS missing_count, "
                f"count(DISTINCT {name}) AS distinct_count, CAST({length} AS INTEGER) AS max_length, "
                f"CAST({padded} AS BIGINT) AS padded_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
