"""Structured Streaming jobs over query requests and evidence."""
