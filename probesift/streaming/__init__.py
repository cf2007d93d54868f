"""Structured Streaming jobs: export files and report rows arriving over time."""
