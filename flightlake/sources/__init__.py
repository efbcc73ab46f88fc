"""Readers and writers: Parquet tables, the event log, raw CSV lines."""
