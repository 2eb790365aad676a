"""Structured Streaming jobs: the live monitor, the alert relay, windows and merges."""
