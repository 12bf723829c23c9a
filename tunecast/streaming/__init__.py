"""Structured Streaming jobs: requests answered as they arrive."""
