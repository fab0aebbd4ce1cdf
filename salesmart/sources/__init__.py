"""Source tables and the warehouse store."""

from .files import path_exists
from .store import (Store, as_store, list_tables, publish_tables, read_source, read_sources, read_warehouse,
                    store_table, write_dimension, write_fact)

__all__ = ["Store", "as_store", "list_tables", "path_exists", "publish_tables", "read_source",
           "read_sources", "read_warehouse", "store_table", "write_dimension", "write_fact"]
