"""Batch jobs that read and validate inputs, then write or overwrite tables."""
