"""Structured Streaming jobs over the sales feed and the request feed."""
