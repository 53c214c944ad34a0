"""Spark execution utilities that keep task sizes bounded: checkpointing, size checks, row numbering and salting."""
