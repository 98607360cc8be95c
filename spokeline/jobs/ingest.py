"""Runnable ingest jobs: CSV round trips, quarantine splits and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs._common import run_dir
from spokeline.plans import ingest
from spokeline.sources import load_tables
from spokeline.sources.csv import replace_output


def _round_trip(spark: SparkSession, base_path: str, table: str, out_dir: str | None) -> DataFrame:
    out = run_dir(spark, out_dir, f"csv_ingest_{table}", base_path)
    return ingest.csv_round_trip(load_tables(spark, base_path).table(table), table, f"{out}/{table}.csv")


def csv_ingest_order_items(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Order lines through headed CSV and back, typed."""
    return _round_trip(spark, base_path, "order_items", out_dir)


def csv_ingest_products(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Products through headed CSV and back, names intact, prices and years typed."""
    return _round_trip(spark, base_path, "products", out_dir)


def csv_ingest_stores(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Stores through headed CSV and back, every contact field kept as text."""
    return _round_trip(spark, base_path, "stores", out_dir)


def csv_ingest_shop_orders(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Orders through headed CSV and back, dates typed, status kept as text."""
    return _round_trip(spark, base_path, "shop_orders", out_dir)


def quarantine_order_items(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Split order lines into accepted and quarantined rows; returns the quarantine."""
    out = run_dir(spark, out_dir, "quarantine_order_items", base_path)
    checked = ingest.with_order_item_reasons(load_tables(spark, base_path).order_items)
    return ingest.split_quarantine(checked, out, "order_items")


def quarantine_shop_orders(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Split orders into accepted and quarantined rows; returns the quarantine."""
    out = run_dir(spark, out_dir, "quarantine_shop_orders", base_path)
    checked = ingest.with_shop_order_reasons(load_tables(spark, base_path).shop_orders)
    return ingest.split_quarantine(checked, out, "shop_orders")


def dedup_order_items(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Order lines without whole-row repeats, written and returned."""
    out = run_dir(spark, out_dir, "dedup_order_items", base_path)
    deduped = ingest.dedup_rows(load_tables(spark, base_path).order_items)
    replace_output(deduped, f"{out}/order_items", owner="spokeline dedup order_items", fmt="parquet")
    return spark.read.parquet(f"{out}/order_items")
