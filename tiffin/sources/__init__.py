"""Reading, typing, writing and auditing tables."""

from tiffin.sources.tables import load_table, load_tables, read_tables, replace_table, append_table

__all__ = ["load_table", "load_tables", "read_tables", "replace_table", "append_table"]
