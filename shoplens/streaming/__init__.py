"""Structured Streaming jobs, sinks and sources of the shop."""
