"""Table readers and writers."""

from creditlens.sources.tables import read_table

__all__ = ["read_table"]
