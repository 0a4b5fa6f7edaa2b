"""Structured Streaming jobs that keep the collection and serving tables current."""
