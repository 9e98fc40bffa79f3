"""Readers and writers: declared table schemas, Parquet tables, the survey CSV, snapshots."""

from tally.sources.tables import SCHEMAS, Tables, read_table
from tally.sources.snapshots import shared_folder, write_snapshot

__all__ = ["SCHEMAS", "Tables", "read_table", "shared_folder", "write_snapshot"]
