"""Idempotent batch jobs that ingest raw files and maintain the stored tables."""
