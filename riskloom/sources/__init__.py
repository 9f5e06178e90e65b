"""Declared schemas, raw-table readers and CSV import/export."""

from riskloom.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from riskloom.sources.tables import RawTables, load_raw_tables, read_csv, read_table, register_raw_tables, write_csv

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "load_raw_tables", "read_csv", "read_table",
           "register_raw_tables", "write_csv"]
