"""Incremental loads that update stored tables without a full rebuild. Every job is safe to interrupt and rerun."""
