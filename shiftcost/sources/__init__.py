"""Readers: Parquet tables by name, CSV files and raw export lines."""

from shiftcost.sources.tables import read_table, table_scan
from shiftcost.sources.csv_files import csv_scan

__all__ = ["read_table", "table_scan", "csv_scan"]
