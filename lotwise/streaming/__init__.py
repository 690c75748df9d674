"""Incremental jobs over extracts that arrive as a stream of files."""
