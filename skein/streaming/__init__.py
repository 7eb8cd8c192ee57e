"""Structured Streaming jobs that keep degree, mean and hourly-count tables current."""
