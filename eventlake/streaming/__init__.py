"""Structured Streaming jobs: incremental loads and continuously kept reports."""
