"""Structured Streaming jobs over transaction drops as they land."""
