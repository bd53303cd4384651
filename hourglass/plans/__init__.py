"""Composed jobs: the report catalog, write guards, syncs and publication."""
