"""Readers for tables, folder trees, delimited text, archives, workbooks and saved responses."""
