"""Readers and writers for tables, topics, raw history, marts and logs."""
