"""Reading and writing the workflow tables."""

from passflow.sources.tables import Tables, scan_table

__all__ = ["Tables", "scan_table"]
