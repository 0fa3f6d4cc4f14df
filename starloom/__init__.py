"""A star-schema warehouse for a film rental chain, built and queried with PySpark."""

__version__ = "0.1.0"
