"""Readers and writers: parquet tables, CSV files and GeoJSON text."""

from crashlens.sources.tables import read_table
from crashlens.sources.files import (
    read_raw,
    read_incidents,
    write_incidents,
    write_report,
    write_geojson,
)

__all__ = [
    "read_table",
    "read_raw",
    "read_incidents",
    "write_incidents",
    "write_report",
    "write_geojson",
]
