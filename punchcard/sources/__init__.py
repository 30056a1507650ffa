"""Readers and writers of the ledger tables."""

from punchcard.sources.ledger_io import (
    MissingColumnsError,
    load_tables,
    read_changes,
    read_clean,
    read_corrections,
    read_declared,
    read_raw,
    require_columns,
    table_complete,
    table_path,
    write_table,
)

__all__ = [
    "MissingColumnsError",
    "load_tables",
    "read_changes",
    "read_clean",
    "read_corrections",
    "read_declared",
    "read_raw",
    "require_columns",
    "table_complete",
    "table_path",
    "write_table",
]
