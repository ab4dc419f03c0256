"""Readers for input tables, delivered CSV files, survey documents and workbooks."""
