"""Structured Streaming jobs that incrementally update tables as route data arrives."""
