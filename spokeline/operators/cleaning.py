"""Cleaning: normalise columns in place, then check the cleaned values.

A cleaner never drops or adds rows.  Missing text becomes null first; each
declared transform then replaces its column where it stands, and every other
column passes through.  The checks read the cleaned values.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import null_if_missing
from spokeline.operators.checks import unique_violations

CLEAN_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_order", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class CleanCheck:
    """One cleaner check.

    kind is not_null (any of ``columns`` null), complete (any column null),
    unique (repeated values of ``columns[0]``, null counting as one value),
    positive (``columns[0]`` <= 0) or non_negative (``columns[0]`` < 0).
    ``name`` is what the results call it.
    """

    name: str
    kind: str
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class CleanSpec:
    table: str
    transforms: dict[str, Callable[[Column], Column]]
    checks: tuple[CleanCheck, ...]
    types: dict[str, str] = field(default_factory=dict)


def clean_columns(df: DataFrame, spec: CleanSpec) -> list[Column]:
    """The cleaned value of each column, under its own name and in its own place."""
    missing = [c for c in list(spec.transforms) + [c for k in spec.checks for c in k.columns] if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.table} lacks columns needed for cleaning: {', '.join(sorted(set(missing)))}")
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = null_if_missing(c)
        if f.name in spec.transforms:
            c = spec.transforms[f.name](c)
        if f.name in spec.types:
            c = c.cast(spec.types[f.name])
        cols.append(c.alias(f.name))
    return cols


def clean_frame(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Apply the spec's transforms; column order and row count are unchanged."""
    return df.select(*clean_columns(df, spec))


def _violation(df: DataFrame, check: CleanCheck) -> Column:
    if check.kind == "not_null":
        return F.count_if(reduce(or_, [F.col(f"`{c}`").isNull() for c in check.columns]))
    if check.kind == "complete":
        return F.count_if(reduce(or_, [F.col(f"`{c}`").isNull() for c in df.columns]))
    c = F.col(check.columns[0])
    if check.kind == "unique":
        return unique_violations(c)
    if check.kind == "positive":
        return F.count_if(c <= 0)
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    raise ValueError(f"unknown cleaner check {check.kind!r}")


def check_cleaned(cleaned: DataFrame, spec: CleanSpec) -> DataFrame:
    """One row per cleaner check, in order, over the cleaned values."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [_violation(cleaned, k).alias(f"v{i}") for i, k in enumerate(spec.checks, start=1)]
    counts = cleaned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(spec.table).alias("table_name"),
                F.lit(i).cast("int").alias("check_order"),
                F.lit(k.name).alias("check_name"),
                F.col("row_count").cast("long").alias("row_count"),
                F.col(f"v{i}").cast("long").alias("violations"),
                (F.col(f"v{i}") == 0).alias("passed"),
            )
            for i, k in enumerate(spec.checks, start=1)
        ]
    )
    return counts.select(F.inline(rows))


def clean(df: DataFrame, spec: CleanSpec) -> tuple[DataFrame, DataFrame]:
    """The cleaned table and its check results (both lazy)."""
    cleaned = clean_frame(df, spec)
    return cleaned, check_cleaned(cleaned, spec)
