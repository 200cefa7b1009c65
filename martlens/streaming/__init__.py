"""Structured Streaming jobs over the sales lines and the raw order batch."""
