"""Readers and writers for tables, delimited files, raw deliveries and shared storage."""
