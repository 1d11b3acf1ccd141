"""Readers of the raw feeds and file sinks and sources of staged feeds, exports and tables."""
