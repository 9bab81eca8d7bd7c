"""Structured Streaming forms of the history merges."""
