"""Readers for Parquet tables, databases, workbooks, Word returns and rule files."""
