"""Structured Streaming queries over the submission feed."""
