"""Input schemas, readers and atomically committed writers."""

from zonal.sources.readers import read_csv, read_table, read_tables, table_path
from zonal.sources.schemas import TABLES
from zonal.sources.writers import (
    current_version,
    feature_properties,
    geojson_lines,
    is_committed,
    read_committed,
    write_committed,
)

__all__ = [
    "TABLES",
    "read_csv",
    "read_table",
    "read_tables",
    "table_path",
    "current_version",
    "feature_properties",
    "geojson_lines",
    "is_committed",
    "read_committed",
    "write_committed",
]
