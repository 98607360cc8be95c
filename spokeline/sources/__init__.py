"""Reading and writing the retail tables."""

from spokeline.sources.catalog import RetailTables, load_tables
from spokeline.sources.workspace import new_run_dir, shared_dir

__all__ = ["RetailTables", "load_tables", "new_run_dir", "shared_dir"]
