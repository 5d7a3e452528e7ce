"""Declared schemas and readers of the source tables."""

from recolens.sources.tables import SOURCE_SCHEMAS, read_source, read_sources, scan_date_range

__all__ = ["SOURCE_SCHEMAS", "read_source", "read_sources", "scan_date_range"]
