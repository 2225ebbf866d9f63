"""Structured Streaming jobs: incremental cleaning and live cleaning counters."""
