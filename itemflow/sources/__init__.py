"""Readers and writers for Parquet tables, JSON Lines, seed documents and streaming output."""
