"""Readers and writers for the stored tables."""

from quarry.sources.tables import SCHEMAS, read_csv, read_table

__all__ = ["SCHEMAS", "read_csv", "read_table"]
