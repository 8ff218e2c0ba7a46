"""Sinks: CSV export, and table writes (see :mod:`tidewater.warehouse`)."""

from tidewater.sinks.csv import export_csv, read_csv_text

__all__ = ["export_csv", "read_csv_text"]
