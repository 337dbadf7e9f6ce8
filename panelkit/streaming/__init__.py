"""Structured Streaming jobs: continuous run state, late-tolerant counts, page ingest, timeouts."""
