"""Readers and writers for the airline tables."""

from aerolytics.sources.tables import read_table, read_tables
from aerolytics.sources.csv import read_csv, write_csv

__all__ = ["read_table", "read_tables", "read_csv", "write_csv"]
