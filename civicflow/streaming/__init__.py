"""Structured Streaming jobs over the change feed and fetched pages."""
