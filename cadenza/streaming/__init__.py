"""Structured Streaming jobs over delivery lines."""
