"""Incremental ingestion of landed feed responses with Structured Streaming."""
