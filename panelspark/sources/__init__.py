"""Reading and writing tables."""

from panelspark.sources.tables import read_table, require_columns

__all__ = [
    "read_table",
    "require_columns",
]
