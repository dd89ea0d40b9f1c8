"""Readers and writers for booking folders, keyed logs, Parquet tables and shared scratch space."""
