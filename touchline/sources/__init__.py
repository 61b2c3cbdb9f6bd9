"""Where data comes from and where results go."""

from touchline.sources.tables import TABLE_NAMES, read_table, table_path

__all__ = ["TABLE_NAMES", "read_table", "table_path"]
