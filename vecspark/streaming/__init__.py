"""Structured Streaming consumers of insert, delete, point-write and search logs."""
