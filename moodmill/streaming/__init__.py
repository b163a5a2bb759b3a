"""Structured Streaming jobs: each takes a session and locations, and starts a query."""
