"""Readers with declared schemas, model storage and synthetic table generators."""

from quadmargin.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
