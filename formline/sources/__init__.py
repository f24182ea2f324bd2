"""Readers and writers: declared-schema Parquet tables and headed CSV folders."""
