"""Structured Streaming jobs over the transactions export stream."""
