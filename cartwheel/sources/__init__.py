"""Readers and writers: raw extracts in, catalog tables and files out."""

from cartwheel.sources.raw import read_csv, read_raw, raw_path
from cartwheel.sources.tables import Lakehouse, sql_preview, write_csv

__all__ = ["Lakehouse", "raw_path", "read_csv", "read_raw", "sql_preview", "write_csv"]
