"""Persisted indexes that trade build time for cheaper searches."""
