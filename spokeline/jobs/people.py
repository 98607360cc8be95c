"""Runnable identity and hierarchy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs._common import run_dir
from spokeline.plans import people
from spokeline.sources import load_tables
from spokeline.sources.csv import replace_output


def customer_identity_clusters(spark: SparkSession, base_path: str) -> DataFrame:
    """customer_id -> identity cluster linking ids that share an email or phone."""
    return people.identity_clusters(load_tables(spark, base_path).customers)


def customer_golden_records(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """One golden record per identity cluster; writes the records and the id-to-cluster map."""
    out = run_dir(spark, out_dir, "customer_golden_records", base_path)
    customers = load_tables(spark, base_path).customers
    clusters = people.identity_clusters(customers).checkpoint(eager=True)
    replace_output(clusters, f"{out}/cluster_map", owner="spokeline customer cluster map", fmt="parquet")
    golden = people.golden_records(customers, clusters)
    replace_output(golden, f"{out}/golden", owner="spokeline customer golden records", fmt="parquet")
    return spark.read.parquet(f"{out}/golden")


def staff_reporting_chain(spark: SparkSession, base_path: str) -> DataFrame:
    """Top manager, depth and outcome of each staff member's manager chain."""
    return people.reporting_chain(load_tables(spark, base_path).staffs)


def staff_span_of_control(spark: SparkSession, base_path: str) -> DataFrame:
    """Direct and total reports of every manager."""
    return people.span_of_control(load_tables(spark, base_path).staffs)
