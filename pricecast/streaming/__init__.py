"""Structured Streaming jobs: scoring message streams and monitoring results."""
