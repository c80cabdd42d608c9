"""Readers and writers for the jobs' tables."""

from mediascope.sources.tables import Tables, read_table
from mediascope.sources.sinks import write_table

__all__ = ["Tables", "read_table", "write_table"]
