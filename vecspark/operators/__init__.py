"""Operators over DataFrames of records: scans, lookups, writes, matching and exact search."""
