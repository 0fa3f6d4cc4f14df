"""Streaming jobs that maintain tables from payment, rental and customer change events."""
