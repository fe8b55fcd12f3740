"""Readers and writers: raw clinical tables, CSV snapshots and written tables."""

from wardlens.sources.raw import (
    CLINICAL_TABLES,
    read_clinical,
    read_inferred_csv,
    read_table,
    read_typed_csv,
)
from wardlens.sources.schemas import RAW_SCHEMAS
from wardlens.sources.snapshots import (
    export_snapshot,
    file_listing,
    is_complete,
    materialize,
    read_partitioned,
    read_snapshot,
)

__all__ = ["CLINICAL_TABLES", "RAW_SCHEMAS", "export_snapshot", "file_listing", "is_complete", "materialize", "read_clinical",
           "read_inferred_csv", "read_partitioned", "read_snapshot", "read_table", "read_typed_csv"]
