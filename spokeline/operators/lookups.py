"""Bringing rows with the same key together while every task stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more rows than this is dealt over several join keys, each with about so many rows.
ROWS_PER_KEY = 250_000
#: Rows that a task compares at once, on average; with all their columns they take some hundred megabytes.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, *keys: str, like: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with the rows of a key in the same partition, of which there are as many as the rows need.

    For keys with few rows each, such as order ids.  Grouping by them right at the scan
    would keep nearly every row in memory and save nothing, and Spark merges
    small partitions by their compressed size, in which millions of ids fit.
    ``like`` is the table whose rows are counted, if not ``df`` itself: tables dealt
    like the same one meet in a join as they are.  There are never fewer
    partitions than ``spark.sql.shuffle.partitions``.
    """
    rows = (df if like is None else like).count()
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task)), *keys)


def count_keys(df: DataFrame, key: str, slices: int = 16) -> DataFrame:
    """(key, n): how many rows of ``df`` have each value, null included, where most are rare and some may be very frequent."""
    # rows of a frequent value come from many tasks, which keeps them apart for the first count
    sliced = df.select(key, F.pmod(F.spark_partition_id(), F.lit(slices)).alias("slice"))
    partial = deal(sliced, key, "slice", like=df).groupBy(key, "slice").agg(F.count(F.lit(1)).alias("n"))
    return deal(partial.drop("slice"), key, like=df).groupBy(key).agg(F.sum("n").alias("n"))


def sum_by_key(df: DataFrame, key: str, value: str, name: str, like: DataFrame, slices: int = 16) -> DataFrame:
    """(key, ``name``): the sum of ``value`` for each ``key``, null included, where some may be very frequent.

    The sums of a key's slices are added up afterwards.  Both steps have as many
    tasks as the rows of ``like`` need, so no task keeps the sums of ever more keys.
    """
    sliced = df.select(key, value, F.pmod(F.spark_partition_id(), F.lit(slices)).alias("slice"))
    partial = deal(sliced, key, "slice", like=like).groupBy(key, "slice").agg(F.sum(value).alias(name))
    return deal(partial.drop("slice"), key, like=like).groupBy(key).agg(F.sum(name).alias(name))


def join_popular(rows: DataFrame, found: DataFrame, key: str, how: str = "inner", rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """``rows`` joined to ``found`` on ``key``, where some keys may hold a large share of ``rows``.

    The rows of such a key are dealt over several slices, each of which gets its
    own copy of what it looks up.  There are never more popular keys than ``rows`` has
    stretches of ``rows_per_key``, so only their list is sent to every executor and
    ``found`` hardly grows.  ``how`` is ``inner`` or ``left``.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    popular = F.broadcast(counts.where(F.col("n") > rows_per_key).select(key, F.ceil(F.col("n") / rows_per_key).cast("int").alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    dealt = rows.join(popular, key, "left").withColumn("slice", F.when(slices > 1, F.pmod(F.xxhash64(*rows.columns), slices)).otherwise(0).cast("int")).drop("slices")
    copies = found.join(popular, key, "left").withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("slices")
    return dealt.join(copies, [key, "slice"], how).drop("slice")
