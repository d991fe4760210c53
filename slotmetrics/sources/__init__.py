"""Readers and writers: raw tables, landed files, result tables and the catalog."""

from slotmetrics.sources.tables import (
    RAW_TABLES,
    read_table,
    scan_catalog_table,
    scan_parquet_if_exists,
    table_path,
    write_parquet_overwrite,
    write_partitioned_fact,
)

__all__ = [
    "RAW_TABLES",
    "read_table",
    "scan_catalog_table",
    "scan_parquet_if_exists",
    "table_path",
    "write_parquet_overwrite",
    "write_partitioned_fact",
]
