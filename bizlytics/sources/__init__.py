"""Readers for the raw tables and sinks for derived tables."""

from bizlytics.sources.tables import SCHEMAS, read_table
from bizlytics.sources.sinks import (
    MergedTable,
    append_batch,
    overwrite_table,
    read_latest_versions,
    write_with_quarantine,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "MergedTable",
    "append_batch",
    "overwrite_table",
    "read_latest_versions",
    "write_with_quarantine",
]
