"""Table cleaners and their publication.

A cleaner normalises a table, checks the cleaned values, and publishes the
cleaned table (headed CSV, its own destination, never over its input) only
when every check passes.  A failing table leaves earlier output untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import null_if_missing, parse_date, parse_double
from spokeline.operators.cleaning import clean, clean_columns
from spokeline.plans.retail import CLEAN_SPECS, TABLES
from spokeline.sources.csv import replace_output


def clean_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned table and its check results, in check order."""
    return clean(df, CLEAN_SPECS[table])


def publish_cleaned(cleaned: DataFrame, results: DataFrame, table: str, out_dir: str) -> bool:
    """Write the results, and the cleaned table when all checks passed; returns whether it was."""
    results = results.checkpoint(eager=True)
    replace_output(results, f"{out_dir}/checks/{table}", owner=f"spokeline clean checks {table}", fmt="parquet")
    # One row per check: the verdicts decide whether to publish.
    passed = all(r.passed for r in results.select("passed").collect())
    if passed:
        replace_output(cleaned, f"{out_dir}/cleaned/{table}", owner=f"spokeline cleaned {table}")
    return passed


def clean_summary(results: DataFrame) -> DataFrame:
    """Per table: published, first failed check (by order), row count."""
    return results.groupBy("table_name").agg(
        F.bool_and(F.col("passed")).alias("published"),
        F.min_by(F.when(~F.col("passed"), F.col("check_name")), F.when(~F.col("passed"), F.col("check_order"))).alias(
            "first_failed_check"
        ),
        F.max("row_count").cast("long").alias("row_count"),
    )


def audit_table(df: DataFrame, table: str) -> DataFrame:
    """Per column, how many values cleaning loses and how many it changes.

    A value is lost when it was there and its cleaned form is null, and changed when
    both are there and differ.  A number or date differs only by value, not by
    spelling.  One scan counts all columns of the table.
    """
    both = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("raw"), F.struct(*clean_columns(df, CLEAN_SPECS[table])).alias("new"))
    types = dict(both.select("new.*").dtypes)
    counts = [F.count(F.lit(1)).alias("row_count")]
    for i, (name, kind) in enumerate(df.dtypes):
        raw, new = F.col(f"raw.`{name}`"), F.col(f"new.`{name}`")
        read = {"double": parse_double, "date": parse_date}.get(types[name]) if kind == "string" else None
        stored = null_if_missing(raw) if kind == "string" else raw
        counts += [F.count_if(stored.isNotNull() & new.isNull()).alias(f"lost{i}"), F.count_if((read(raw) if read else raw) != new).alias(f"changed{i}")]
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.col("row_count"), F.col(f"lost{i}").alias("lost_values"), F.col(f"changed{i}").alias("changed_values"))
        for i, name in enumerate(df.columns)
    ]
    return both.agg(*counts).select(F.inline(F.array(*rows)))


def cleaning_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """What cleaning does to every column of the nine tables, whether or not their checks pass."""
    return reduce(DataFrame.unionByName, [audit_table(tables[name], name) for name in TABLES])


def clean_all(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Run the nine cleaners; publish each passing table; one summary row per table."""
    cleaned, parts = {}, []
    for name in TABLES:
        cleaned[name], results = clean_table(tables[name], name)
        parts.append(results)
    results = parts[0]
    for part in parts[1:]:
        results = results.unionByName(part)
    results = results.checkpoint(eager=True)
    replace_output(results, f"{out_dir}/checks", owner="spokeline clean checks", fmt="parquet")
    summary = clean_summary(results).checkpoint(eager=True)
    # Nine rows: which tables may be published.
    for row in summary.where("published").select("table_name").collect():
        replace_output(cleaned[row.table_name], f"{out_dir}/cleaned/{row.table_name}", owner=f"spokeline cleaned {row.table_name}")
    return summary
