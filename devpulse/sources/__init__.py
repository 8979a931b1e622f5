"""Sources and sinks: landed datasets, API response pages and published tables."""

from devpulse.sources.tables import (
    ACTIVITY_TABLES,
    KEY_COLUMNS,
    RAW_SCHEMAS,
    REQUIRED_FIELDS,
    Tables,
    read_table,
    schema_of,
    table_path,
)

__all__ = [
    "ACTIVITY_TABLES",
    "KEY_COLUMNS",
    "RAW_SCHEMAS",
    "REQUIRED_FIELDS",
    "Tables",
    "read_table",
    "schema_of",
    "table_path",
]
