"""Structured Streaming jobs over the review message feed."""
