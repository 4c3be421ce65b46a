"""Structured Streaming load of operation events into the warehouse."""
