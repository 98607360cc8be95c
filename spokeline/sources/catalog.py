"""Named access to the nine retail tables under one base path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import null_if_missing
from spokeline.plans.retail import FEED_NAMES, RAW_COLUMNS
from spokeline.sources.csv import read_csv_text
from spokeline.sources.workspace import path_exists

TABLE_NAMES = (
    "brands",
    "categories",
    "customers",
    "shop_orders",
    "order_items",
    "products",
    "staffs",
    "stocks",
    "stores",
)


@dataclass
class RetailTables:
    """The raw retail tables stored as ``<base>/<name>.parquet``, or as headed CSV feeds ``<base>/<name>.csv``.

    Without ``fmt``, each table is read from Parquet where that exists and else
    from its feed.  Orders arrive as ``orders.csv``.  Tables are read lazily and as
    they are: parsing and cleaning belong to the jobs, so a bad value reaches
    the checks instead of failing the read.
    """

    spark: SparkSession
    base_path: str
    fmt: str | None = None

    def path(self, name: str) -> str:
        base = self.base_path.rstrip("/")
        if self.fmt not in (None, "parquet", "csv"):
            raise ValueError(f"unknown table format {self.fmt!r}")
        feed = f"{base}/{FEED_NAMES.get(name, name)}.csv"
        if self.fmt == "csv" or self.fmt is None and not path_exists(self.spark, f"{base}/{name}.parquet") and path_exists(self.spark, feed):
            return feed
        return f"{base}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The table exactly as scanned (file metadata columns available)."""
        path = self.path(name)
        return self._csv(name, path) if path.endswith(".csv") else self.spark.read.parquet(path)

    def _csv(self, name: str, path: str) -> DataFrame:
        # Headed CSV binds by header name; ids and flags are integers, the rest
        # stays text, of which missing tokens such as NA are null.
        text = read_csv_text(self.spark, path)
        kinds = dict(RAW_COLUMNS.get(name, ()))
        return text.select(
            *[
                (F.col(f"`{c}`").try_cast("long") if kinds.get(c) is False else null_if_missing(F.col(f"`{c}`"))).alias(c)
                for c in text.columns
            ]
        )

    def table(self, name: str) -> DataFrame:
        return self.raw(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def order_stores(self) -> DataFrame:
        """Which store sold each order; not one of the nine tables that are checked and cleaned."""
        return self.table("order_stores")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, base_path: str, fmt: str | None = None) -> RetailTables:
    return RetailTables(spark, base_path, fmt)
