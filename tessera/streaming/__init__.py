"""Structured Streaming jobs over the change log of puts and deletes."""
