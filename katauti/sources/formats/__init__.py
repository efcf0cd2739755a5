"""Decode workbooks, Word files and CSV files from bytes into rows of strings.

This is the only ingestion step that runs in Python, and it only parses: casting, cleaning and all business rules are
Spark expressions over its output. XML is streamed, so a file's full element tree is never held in memory. This package
imports nothing from the rest of the library so that it can be shipped to executors on its own.
"""
