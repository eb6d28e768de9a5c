"""Structured Streaming jobs over a growing export of invoice lines and requests."""
