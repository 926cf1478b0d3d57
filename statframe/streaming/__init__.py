"""Structured Streaming jobs: keep current tables and counts as rows arrive."""
