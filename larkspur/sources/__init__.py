"""Readers and writers: files (Parquet, CSV, JSON, text), message logs and databases."""

from larkspur.sources.files import (
    CSV_OPTIONS,
    read_csv,
    read_json,
    read_parquet,
    read_partitioned,
    read_text,
    table_path,
    write_csv,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "CSV_OPTIONS", "read_csv", "read_json", "read_parquet", "read_partitioned", "read_text",
    "table_path", "write_csv", "write_parquet", "write_partitioned",
]
