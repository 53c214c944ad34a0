"""Data sources and sinks: the store, JSON Lines and vector services."""
