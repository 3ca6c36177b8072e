"""Reading stored tables and statement files."""

from ledgerspark.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
