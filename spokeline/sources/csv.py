"""Headed CSV in the dialect of the retail feeds.

UTF-8, comma separated, fields quoted with double quotes and quotes escaped
by doubling them, LF line ends.  Text is never trimmed on the way in or out.
Null is written as an empty field and the empty string as ``""`` so the two
stay apart.  Reading binds columns by header name, not by position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.sources import workspace

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV part files under ``path``."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_header(spark: SparkSession, path: str, multiline: bool = True) -> list[str]:
    """Column names from the header of the CSV files under ``path``."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", str(multiline).lower())
        .option("inferSchema", "false")
        .csv(path)
        .columns
    )


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read headed CSV with every column as text, named from the header.

    ``multiLine`` is on by default because feed text may hold quoted line
    breaks; it keeps each file in one task, so write many files, not one.
    """
    names = read_header(spark, path, multiline)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    parsers: dict | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read headed CSV and bind it by header name to ``schema``.

    Every field is read as text first; each declared column is then found by
    name and converted, with ``parsers[name](column)`` when given, else a
    ``try_cast``.  Declared columns absent from the header come back null.
    """
    raw = read_csv_text(spark, path, multiline)
    present = set(raw.columns)
    parsers = parsers or {}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{field.name}`")
        if field.name in parsers:
            value = parsers[field.name](src)
        elif isinstance(field.dataType, T.StringType):
            value = src
        else:
            value = src.try_cast(field.dataType)
        cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def replace_output(df: DataFrame, path: str, owner: str, fmt: str = "csv", single_file: bool = False, partition_by: str | None = None) -> None:
    """Write ``df`` at ``path`` (headed CSV or Parquet) in the place of an earlier output of the same job.

    The new output is complete before it takes the path, so a write that
    fails leaves the earlier one readable.  That one is then kept in the folder
    ``_earlier`` beside it; this function deletes nothing.  An output without this
    library's marker for ``owner`` is never replaced, so a wrong destination
    cannot move unrelated data.

    ``single_file`` makes ``path`` one CSV file instead of a folder of part files;
    all rows then pass through one task, so keep it for short reports.
    ``partition_by`` names a column whose values get a folder each (Parquet only).
    """
    spark, path = df.sparkSession, path.rstrip("/")
    folder, name = path.rsplit("/", 1)
    marker, version = f"{path}_OWNER", uuid.uuid4().hex[:12]
    exists = workspace.path_exists(spark, path)
    if exists and (workspace.read_marker(spark, marker) or "").strip() != owner:
        raise RuntimeError(f"refusing to replace {path}: it was not written by {owner}")
    staged = f"{folder}/_staged/{name}-{version}"
    if fmt == "csv":
        write_csv(df.coalesce(1) if single_file else df, staged)
    elif fmt == "parquet":
        df.write.parquet(staged, partitionBy=partition_by)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
    if single_file:
        staged = f"{staged}/{next(n for n in workspace.list_names(spark, staged) if n.startswith('part-'))}"
    workspace.write_marker(spark, marker, owner)
    if exists:
        workspace.move(spark, path, f"{folder}/_earlier/{name}-{version}")
    workspace.move(spark, staged, path)
