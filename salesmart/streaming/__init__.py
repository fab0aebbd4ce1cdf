"""Structured Streaming jobs: incremental fact load and incrementally maintained report tables."""
