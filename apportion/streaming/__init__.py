"""Incremental processing of the site result feed with Structured Streaming."""
