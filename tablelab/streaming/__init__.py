"""Structured Streaming jobs over the order feed and the run log."""
