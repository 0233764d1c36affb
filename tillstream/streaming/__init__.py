"""Structured Streaming jobs that consume topics and keep tables up to date."""
