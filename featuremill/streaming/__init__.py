"""Structured Streaming jobs over the arriving transaction feed."""
