"""Incremental loads with Structured Streaming: landed files in, stored tables out."""
