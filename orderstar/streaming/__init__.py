"""Structured Streaming over arriving order files."""
