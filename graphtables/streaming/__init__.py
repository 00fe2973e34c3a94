"""Structured Streaming jobs over the follow events and raw text lines."""
