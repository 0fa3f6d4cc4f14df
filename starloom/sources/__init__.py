"""Data sources and sinks: directories, relational databases and text dumps."""
