"""Streaming jobs over a growing manifest."""
