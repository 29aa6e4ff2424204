"""Structured Streaming jobs that consume ride topics and landing zone files."""
