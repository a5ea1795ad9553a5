"""Sources and sinks: landed CSV folders and Parquet tables."""
from lakegate.sources.tables import read_table, write_table

__all__ = [ "read_table", "write_table"]
