"""Readers of the input tables and text lines, and the result writers."""
