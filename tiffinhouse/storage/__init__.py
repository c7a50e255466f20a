"""Parquet storage on a shared file system for tables, cursors, rejected rows and intermediate results."""
