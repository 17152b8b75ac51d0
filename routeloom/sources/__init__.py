"""Readers and writers: feed files, staged CSV, catalog and database tables, shared storage."""
