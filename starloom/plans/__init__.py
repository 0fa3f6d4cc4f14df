"""Spark execution helpers for truncating lineage and running actions concurrently."""
