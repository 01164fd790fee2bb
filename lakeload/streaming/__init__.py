"""Structured Streaming form of an append load."""
