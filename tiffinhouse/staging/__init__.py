"""Incremental loads from the sources into staging, and parsers that convert staged JSON to typed records."""
