"""Structured Streaming jobs over landing intake batches."""
