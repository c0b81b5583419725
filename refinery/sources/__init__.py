"""Sources and sinks: typed ingestion, table names, staged table writes and audit rows."""

from refinery.sources.names import quote_name, quote_part
from refinery.sources.tables import (
    WriteResult,
    audit_rows,
    audit_write,
    ensure_namespace,
    ingest_typed,
    materialize_dataset,
    overwrite_partitions,
    overwrite_table,
    scan_table,
    set_description,
    table_description,
)

__all__ = [
    "WriteResult",
    "audit_rows",
    "audit_write",
    "ensure_namespace",
    "ingest_typed",
    "materialize_dataset",
    "overwrite_partitions",
    "overwrite_table",
    "quote_name",
    "quote_part",
    "scan_table",
    "set_description",
    "table_description",
]
