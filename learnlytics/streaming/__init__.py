"""Structured Streaming jobs and the serving tables they keep current."""
