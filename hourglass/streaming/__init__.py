"""Structured Streaming ingestion of landed time-entry pages."""
