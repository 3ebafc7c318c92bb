"""Readers and writers: declared table schemas, Parquet tables, JSON and CSV records."""

from gavel.sources.records import (read_assignments, read_predictions, read_records, read_string_list,
                                   write_csv, write_records)
from gavel.sources.tables import SCHEMAS, TableSet, conform, load_table, load_tables, shared

__all__ = ["SCHEMAS", "TableSet", "conform", "load_table", "load_tables", "shared", "read_records",
           "read_string_list", "read_assignments", "read_predictions", "write_records", "write_csv"]
