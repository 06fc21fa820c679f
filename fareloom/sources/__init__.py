"""Readers and writers: raw exports, stored tables, bulk-load files and SQL databases."""
