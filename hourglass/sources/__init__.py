"""Readers: warehouse tables, landed JSON pages and the activity lookup."""
