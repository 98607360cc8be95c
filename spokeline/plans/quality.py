"""Validation of the raw tables and the quality gate over them.

``validate_table`` runs one table's validator rules; ``scorecard`` runs all
nine and unions the results, so every failing rule is visible at once.
``gate`` turns per-table verdicts into a status for every table and report:
a table whose prerequisite failed is ``blocked`` (it is not trusted even if
its own checks pass), and a report is published only when all the tables it
depends on, directly or transitively, passed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.operators.checks import failed_tables, validate
from spokeline.plans import duckdb_sql as _q
from spokeline.plans.retail import (
    REPORTS,
    TABLES,
    VALIDATION_RULES,
    transitive_prerequisites,
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("blocked_by", T.StringType()),
    ]
)


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """One row per validator check of ``table``: violations and verdict."""
    return validate(df, VALIDATION_RULES[table])


def scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """All validator checks of the nine tables in one result (84 rows)."""
    parts = [validate_table(tables[name], name) for name in TABLES]
    return reduce(DataFrame.unionByName, parts)


def prerequisite_frame(spark: SparkSession, names: tuple[str, ...]) -> DataFrame:
    """(name, kind, prerequisite) for each target and each of its transitive prerequisites.

    A target without prerequisites appears once with a null prerequisite.
    The rows come from the fixed dependency declaration, not from the data.
    """
    rows = []
    for name in names:
        kind = "report" if name in REPORTS else "table"
        deps = transitive_prerequisites(name)
        rows += [(name, kind, d) for d in deps] or [(name, kind, None)]
    schema = "name string, kind string, prerequisite string"
    return spark.createDataFrame(rows, schema)


def gate(verdicts: DataFrame, names: tuple[str, ...] = TABLES + REPORTS) -> DataFrame:
    """Status of each table and report from per-table ``(table_name, failed)`` verdicts.

    blocked when any transitive prerequisite failed (blocked outranks failed),
    else failed when the table's own checks failed, else passed.  blocked_by
    lists the failed prerequisites, sorted and comma-joined.
    """
    spark = verdicts.sparkSession
    deps = prerequisite_frame(spark, names)
    failed = verdicts.where(F.col("failed")).select(F.col("table_name").alias("prerequisite"))
    own = verdicts.select(F.col("table_name").alias("name"), F.col("failed").alias("own_failed"))
    upstream = (
        deps.join(failed.withColumn("hit", F.lit(True)), "prerequisite", "left")
        .groupBy("name", "kind")
        .agg(F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("prerequisite")))).alias("failed_prereqs"))
    )
    status = (
        upstream.join(own, "name", "left")
        .select(
            "name",
            "kind",
            F.when(F.size("failed_prereqs") > 0, "blocked")
            .when(F.coalesce(F.col("own_failed"), F.lit(False)), "failed")
            .otherwise("passed")
            .alias("status"),
            F.when(F.size("failed_prereqs") > 0, F.array_join("failed_prereqs", ",")).alias("blocked_by"),
        )
    )
    return status


def quality_gate(tables: dict[str, DataFrame], names: tuple[str, ...] = TABLES + REPORTS) -> DataFrame:
    """Validate the nine tables and gate every table and report on the results.

    The per-table verdicts (one row per table) are computed once and
    checkpointed, so the small gating joins do not re-run the validation.
    """
    return gate(failed_tables(scorecard(tables)).checkpoint(eager=True), names)


# Reference SQL (DuckDB) for the validators.
def _not_null_sql(table: str, column: str) -> str:
    rules = VALIDATION_RULES[table]
    if column in rules.numeric:
        return f"count_if({_q.num(column)} IS NULL)"
    return f"count_if({_q.missing(column)})" if column in _TEXT[table] else f"count_if({column} IS NULL)"


_TEXT = {
    "brands": {"brand_name"},
    "categories": {"category_name"},
    "customers": {"first_name", "last_name", "email", "phone"},
    "shop_orders": {"order_status", "order_date", "required_date", "shipped_date"},
    "order_items": {"quantity", "list_price", "discount"},
    "products": {"product_name", "model_year", "list_price"},
    "staffs": {"first_name", "last_name", "email", "phone"},
    "stocks": {"quantity"},
    "stores": {"store_name", "phone", "email", "street", "city", "state", "zip_code"},
}


def _further_sql(table: str, kind: str, column: str) -> str:
    if kind == "unique":
        value = _q.present(column) if column in _TEXT[table] else column
        return f"count(*) - count(DISTINCT {{'v': {value}}})"
    if kind == "has_at":
        return f"count_if(NOT {_q.missing(column)} AND NOT contains({column}, '@'))"
    v = _q.dbl(column)
    if kind == "positive":
        return f"count_if({v} <= 0)"
    if kind == "non_negative":
        return f"count_if({v} < 0)"
    if kind == "unit_range":
        return f"count_if({v} < 0 OR {v} > 1)"
    raise ValueError(kind)


def validation_sql(table: str) -> str:
    """DuckDB SQL computing the validator results of one table."""
    rules = VALIDATION_RULES[table]
    checks = [("non_empty", None, "CAST(count(*) = 0 AS BIGINT)")]
    checks += [("column_present", c, "0") for c in rules.required]
    checks += [("not_null", c, _not_null_sql(table, c)) for c in rules.required]
    checks += [(k, c, _further_sql(table, k, c)) for k, c in rules.further]
    selects = []
    for order, (name, column, expr) in enumerate(checks, start=1):
        col = "NULL" if column is None else f"'{column}'"
        selects.append(
            f"SELECT '{table}' AS table_name, CAST({order} AS INTEGER) AS check_order, "
            f"'{name}' AS check_name, CAST({col} AS VARCHAR) AS column_name, "
            f"CAST(count(*) AS BIGINT) AS row_count, CAST({expr} AS BIGINT) AS violations, "
            f"CAST({expr} AS BIGINT) = 0 AS passed FROM {table}"
        )
    return "\nUNION ALL\n".join(selects)


VALIDATION_SQL = {table: validation_sql(table) for table in TABLES}
SCORECARD_SQL = "\nUNION ALL\n".join(VALIDATION_SQL[t] for t in TABLES)


def _gate_sql(names: tuple[str, ...]) -> str:
    failed = "SELECT table_name FROM (" + SCORECARD_SQL + ") GROUP BY table_name HAVING bool_or(NOT passed)"
    deps = []
    for name in names:
        kind = "report" if name in REPORTS else "table"
        prereqs = transitive_prerequisites(name) or (None,)
        deps += [f"('{name}', '{kind}', {('NULL' if p is None else repr(p))})" for p in prereqs]
    return f"""
WITH failed AS ({failed}),
deps(name, kind, prerequisite) AS (VALUES {', '.join(deps)}),
hits AS (
  SELECT d.name, d.kind,
         string_agg(f.table_name, ',' ORDER BY f.table_name) AS blocked_by
  FROM deps d LEFT JOIN failed f ON d.prerequisite = f.table_name
  GROUP BY d.name, d.kind
)
SELECT h.name, h.kind,
       CASE WHEN h.blocked_by IS NOT NULL THEN 'blocked'
            WHEN h.name IN (SELECT table_name FROM failed) THEN 'failed'
            ELSE 'passed' END AS status,
       h.blocked_by
FROM hits h
"""


QUALITY_GATE_SQL = _gate_sql(TABLES + REPORTS)
CATEGORY_GATE_SQL = _gate_sql(TABLES + ("category_sales", "category_stocks"))
PRODUCT_GATE_SQL = _gate_sql(TABLES + ("product_sales", "product_stocks"))
