"""Data-quality checks reduced to violation counts.

Every rule of a table becomes one aggregate expression, and all rules of a
table share one ``agg`` over it: one scan, partial aggregation on each
executor, and a handful of numbers at the end.  Nothing stops at the first
failure; the failure a fail-fast caller would raise is the failed check with
the lowest ``check_order``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import null_if_missing, parse_double

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_order", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class ValidationRules:
    """Rules of one table: required columns, then further value rules.

    ``numeric`` names text columns that hold numbers; they are parsed before
    any check sees them, and text that does not parse counts as null.
    ``further`` is a list of ``(check_name, column)`` with check_name one of
    unique, has_at, positive, non_negative, unit_range.
    """

    table: str
    required: tuple[str, ...]
    further: tuple[tuple[str, str], ...] = ()
    numeric: tuple[str, ...] = field(default=())


class MissingColumnsError(ValueError):
    pass


def require_columns(inputs: dict[str, DataFrame], needed: dict[str, list[str]]) -> None:
    """Check a job's inputs in order; raise listing every missing column of the first bad one."""
    for name, columns in needed.items():
        present = set(inputs[name].columns)
        missing = [c for c in columns if c not in present]
        if missing:
            raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")


def _value(df: DataFrame, column: str, numeric: tuple[str, ...]) -> Column:
    c = F.col(f"`{column}`")
    if column in numeric:
        return parse_double(c)
    if isinstance(df.schema[column].dataType, T.StringType):
        return null_if_missing(c)
    return c


def unique_violations(v: Column) -> Column:
    """Rows minus distinct values, null counting as one value."""
    any_null = F.max(v.isNull().cast("int"))
    return F.count(F.lit(1)) - F.count_distinct(v) - F.coalesce(any_null, F.lit(0))


def _rule(kind: str, v: Column) -> Column:
    if kind == "not_null":
        return F.count_if(v.isNull())
    if kind == "unique":
        return unique_violations(v)
    if kind == "has_at":
        return F.count_if(v.isNotNull() & ~v.contains("@"))
    if kind == "positive":
        return F.count_if(v <= 0)
    if kind == "non_negative":
        return F.count_if(v < 0)
    if kind == "unit_range":
        return F.count_if((v < 0) | (v > 1))
    raise ValueError(f"unknown check {kind!r}")


def check_plan(rules: ValidationRules) -> list[tuple[str, str | None]]:
    """The ordered (check_name, column) list the rules expand to."""
    plan: list[tuple[str, str | None]] = [("non_empty", None)]
    plan += [("column_present", c) for c in rules.required]
    plan += [("not_null", c) for c in rules.required]
    plan += list(rules.further)
    return plan


def validate(df: DataFrame, rules: ValidationRules, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One row per check with its violation count and verdict.

    With ``kinds``, only the checks of these names run; they keep their order number.

    Each column a check reads is normalised once (missing text to null,
    numbers parsed) in a projection below the single aggregate.  A missing
    column fails its presence check; the checks that would read it get null
    violations and a null verdict, so Spark never sees an unresolved name.
    """
    present = set(df.columns)
    plan = [(order, kind, column) for order, (kind, column) in enumerate(check_plan(rules), start=1) if kinds is None or kind in kinds]
    read = sorted({c for _, k, c in plan if c is not None and c in present and k != "column_present"})
    values = df.select(*[_value(df, c, rules.numeric).alias(f"_v_{c}") for c in read]) if read else df.select()
    aggs = [F.count(F.lit(1)).alias("row_count")]
    entries = []
    for order, kind, column in plan:
        if kind == "non_empty":
            violation = F.col("row_count").eqNullSafe(0).cast("long")
            entries.append((order, kind, column, violation))
        elif kind == "column_present":
            entries.append((order, kind, column, F.lit(0 if column in present else 1).cast("long")))
        elif column not in present:
            entries.append((order, kind, column, F.lit(None).cast("long")))
        else:
            alias = f"v{order}"
            aggs.append(_rule(kind, F.col(f"_v_{column}")).alias(alias))
            entries.append((order, kind, column, F.col(alias).cast("long")))
    counts = values.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(rules.table).alias("table_name"),
                F.lit(order).cast("int").alias("check_order"),
                F.lit(kind).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.col("row_count").cast("long").alias("row_count"),
                violation.alias("violations"),
                (violation == 0).alias("passed"),
            )
            for order, kind, column, violation in entries
        ]
    )
    return counts.select(F.inline(rows))


def failed_tables(results: DataFrame) -> DataFrame:
    """Per table, whether any check failed (a null verdict counts as failed)."""
    return results.groupBy("table_name").agg(
        F.bool_or(F.coalesce(~F.col("passed"), F.lit(True))).alias("failed")
    )


class FailedCheckError(ValueError):
    """A table failed a check, and the caller wants none of the later steps then."""


def require_passed(results: DataFrame, tables: tuple[str, ...]) -> None:
    """Raise :class:`FailedCheckError` naming the first failed check, tables in the given order."""
    nth = F.array_position(F.array(*map(F.lit, tables)), F.col("table_name"))
    failed = results.where(~F.coalesce("passed", F.lit(False))).orderBy(nth, "check_order").first()
    if failed:
        column = f" of {failed.column_name}" if failed.column_name else ""
        found = "cannot run" if failed.violations is None else f"found {failed.violations} violations"
        raise FailedCheckError(f"{failed.table_name}: check {failed.check_name}{column} {found}")
