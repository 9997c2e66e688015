"""Readers for stored tables, landed CSV files, workbooks, fetched files and API pages."""
