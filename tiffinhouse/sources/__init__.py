"""Readers for the order system, bonus system and courier service, using live connections or exported files."""
