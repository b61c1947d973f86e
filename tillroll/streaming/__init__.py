"""Structured Streaming jobs over receipt uploads and the correction feed."""
