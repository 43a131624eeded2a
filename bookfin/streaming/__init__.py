"""Structured Streaming jobs: running totals and a self-updating extract."""
